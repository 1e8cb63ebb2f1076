"""Cases where lenient parsing, large values or hot keys would change a result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import logs, ml
from strata.plans import orders
from strata.session import broadcast_within

GOOD = '{"subreddit":"a","score":1}'


def test_correlation_of_huge_sums(spark):
    big = 4 * 10**18
    rows = [("a", 1, big), ("b", 2, big + 3000), ("c", 3, big + 2000)]
    r = logs.correlation(spark.createDataFrame(rows, "h string, x long, y long"), "x", "y").first().r
    assert r == pytest.approx(0.6546536707, abs=1e-9)
    same = spark.createDataFrame([("a", 1, big), ("b", 2, big)], "h string, x long, y long")
    assert logs.correlation(same, "x", "y").first().r is None
    assert logs.correlation(same.limit(0), "x", "y").first().r is None


def test_too_large_a_broadcast_is_refused(spark):
    with pytest.raises(ValueError, match="too many to broadcast"):
        broadcast_within(spark.range(1000), max_bytes=100)


def test_an_empty_key_list_finds_no_order(spark, small_dir):
    assert orders.order_parts_lookup(spark, small_dir, keys=[]).count() == 0


def test_forecast_starts_from_the_latest_reading(spark):
    rows = [("s", dt.date(2014, 1, 1), 1.0, 2.0, 3.0, 9.0), ("s", dt.date(2014, 1, 5), 1.0, 2.0, None, 7.0),
            ("t", dt.date(2014, 1, 1), 1.0, 2.0, None, 9.0)]
    highs = spark.createDataFrame(rows, "station string, date date, latitude double, longitude double, "
                                        "elevation double, tmax double")
    found = ml.next_day_inputs(highs).select("station", "date", F.col("yesterday_tmax")).collect()
    assert [tuple(r) for r in found] == [("s", dt.date(2014, 1, 6), 7.0)]


def test_a_moved_station_is_forecast_where_it_was_last(spark):
    highs = spark.createDataFrame(
        [("a", dt.date(2014, 1, 1), 50.0, 1.0, 10.0, 3.0), ("a", dt.date(2014, 1, 2), 40.0, 2.0, 5.0, 4.0),
         ("a", dt.date(2014, 1, 3), 60.0, None, None, 7.0), ("b", dt.date(2014, 1, 3), 60.0, None, 1.0, 7.0)],
        "station string, date date, latitude double, longitude double, elevation double, tmax double")
    assert [tuple(r) for r in ml.next_day_inputs(highs).collect()] == \
        [("a", dt.date(2014, 1, 4), 40.0, 2.0, 5.0, 4, 7.0)]
