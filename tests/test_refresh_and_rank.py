"""Page ranks, refreshed orders, visits and unseen stations against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import logs, ml, orders
from strata.plans import models
from strata.plans.orders import refresh_stored_orders, tables
from tests.helpers import rows


def plain_ranks(lines: list[str]) -> dict[int, float]:
    """The ranks as the solution of a system of linear equations."""
    nodes, edges = set(), set()
    for line in lines:
        head, colon, rest = line.partition(":")
        if colon and head.strip().lstrip("-").isdigit():
            nodes.add(int(head))
            edges |= {(int(head), int(d)) for d in rest.split(" ") if d.lstrip("-").isdigit()}
    nodes = sorted(nodes | {d for _, d in edges})
    place = {n: i for i, n in enumerate(nodes)}
    flow = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        flow[place[b], place[a]] = 1
    links = flow.sum(axis=0)
    flow = np.where(links > 0, flow / np.maximum(links, 1), 1 / len(nodes))
    found = np.linalg.solve(np.eye(len(nodes)) - 0.85 * flow, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, found))


def test_refreshed_orders_equal_a_fresh_build(spark, small_dir, tmp_out):
    headers, lines, parts = tables(spark, small_dir)
    before = (headers.where("orderkey % 5 <> 0"), lines.where("linenumber <> 2"),
              parts.withColumn("name", F.when(F.col("partkey") % 50 == 0, "old").otherwise(F.col("name"))))
    today = (headers.where("orderkey % 7 <> 0"), lines.where("shipmode <> 'RAIL'"), parts.where("partkey % 31 <> 0"))
    orders.denormalize_orders(*before).write.parquet(os.path.join(tmp_out, "stored"))
    fresh = refresh_stored_orders(spark, os.path.join(tmp_out, "stored"), os.path.join(tmp_out, "new"), before, today)
    want = rows(orders.denormalize_orders(*today))
    assert rows(fresh) == want
    again = refresh_stored_orders(spark, os.path.join(tmp_out, "new"), os.path.join(tmp_out, "again"), today, today)
    assert rows(again) == want


def test_only_changed_orders_are_touched(spark):
    headers = spark.createDataFrame([(i,) for i in range(1, 7)], "orderkey long")
    lines = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 10), (4, 10), (5, 10)], "orderkey long, partkey long")
    parts = spark.createDataFrame([(10, "a"), (20, "b"), (30, None)], "partkey long, name string")
    same = (headers, lines, parts)
    assert orders.touched_orders(same, same).count() == 0
    today = (headers.where("orderkey <> 6"), lines.where("orderkey <> 5").union(lines.limit(1)),
             parts.where("partkey <> 20").union(spark.createDataFrame([(20, "c")], parts.schema)))
    assert {r.orderkey for r in orders.touched_orders(same, today).collect()} == {2, 5, 6}


def test_visits_join_at_the_gap_and_across_midnight(spark):
    times = ["2020-01-01 23:00:00", "2020-01-01 23:30:00", "2020-01-01 23:59:59", "2020-01-02 00:29:59",
             "2020-01-02 01:00:00", "2020-01-02 01:00:00", "2020-01-05 00:00:00", None]
    requests = spark.createDataFrame([("h", t, 1) for t in times], "host string, t string, bytes long") \
        .select("host", F.col("t").cast("timestamp_ntz").alias("datetime"), "bytes")
    found = sorted(tuple(r) for r in logs.host_sessions(requests).collect())
    day = dt.datetime(2020, 1, 1)
    assert found == [("h", day.replace(hour=23), dt.datetime(2020, 1, 2, 0, 29, 59), 4, 4),
                     ("h", dt.datetime(2020, 1, 2, 1), dt.datetime(2020, 1, 2, 1), 2, 2),
                     ("h", dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 5), 1, 1)]


def test_sales_of_odd_orders_match_a_plain_count(spark):
    """Orders with several months, without a date or a brand, and parts that come twice."""
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    headers = [(1, jan), (1, feb), (1, feb), (2, None), (2, jan), (3, feb), (5, jan), (None, jan)]
    lines = [(1, 1, 10), (1, 2, 20), (1, 2, 20), (2, 1, 30), (2, 2, 10), (3, 1, 30), (4, 1, 10), (5, 1, 99), (None, 1, 10)]
    parts = [(10, "A"), (20, "B"), (20, "C"), (30, None), (None, "A")]
    keys, sums = {}, Counter()
    for (order, number, part), (key, month), (catalog, brand) in product(set(lines), headers, parts):
        if order == key and part == catalog and None not in (order, part):
            for group in product((("month", month), "all"), (("brand", brand), "all")):
                keys.setdefault(group, set()).add(order)
                sums[group] += number
    want = Counter((*(None if x == "all" else x[1] for x in group), len(found), sums[group], sums[group] * 5)
                   for group, found in keys.items())
    found = orders.sales_report(
        spark.createDataFrame(headers, "orderkey long, orderdate date"),
        spark.createDataFrame([(*x, x[1]) for x in lines], "orderkey long, linenumber int, partkey long, n int")
        .select("orderkey", "linenumber", "partkey", F.col("n").cast("decimal(12,2)").alias("quantity"),
                (F.col("n") * 10).cast("decimal(12,2)").alias("extendedprice"),
                F.lit(0.5).cast("decimal(4,2)").alias("discount")),
        spark.createDataFrame(parts, "partkey long, brand string"))
    assert Counter(map(tuple, found.collect())) == want


@pytest.mark.parametrize("gap", [0, 1, 30])
def test_visits_match_a_walk_through_the_requests(spark, gap):
    draw = random.Random(gap)
    begin = dt.datetime(1969, 12, 31, 12)
    made = [(draw.choice(["crawler", "crawler", "a", None]),
             begin + dt.timedelta(seconds=draw.choice([1, 60, 1800]) * draw.randrange(60)),
             draw.choice([None, 0, 7])) for _ in range(300)]
    made.append(("quiet", begin, None))
    visits = []
    for host, at, size in sorted(made + made[:20], key=lambda r: (str(r[0]), r[1])):
        if not visits or visits[-1][0] != host or at - visits[-1][2] > dt.timedelta(minutes=gap):
            visits.append([host, at, at, 0, None])
        visit = visits[-1]
        visit[2], visit[3] = at, visit[3] + 1
        visit[4] = visit[4] if size is None else (visit[4] or 0) + size
    requests = spark.createDataFrame(made + made[:20], "host string, datetime timestamp_ntz, bytes long")
    assert Counter(map(tuple, logs.host_sessions(requests, gap).collect())) == Counter(map(tuple, visits))


def test_unseen_stations(spark):
    def highs(stations: int):
        return spark.range(stations * 20).select(
            F.concat(F.lit("s"), F.col("id") % stations).alias("station"),
            F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") / stations).cast("int")).alias("date"),
            F.lit(50.0).alias("latitude"), F.lit(8.0).alias("longitude"), F.lit(9.0).alias("elevation"),
            (F.col("id") % 13).cast("double").alias("tmax"))

    for n in (1, 2, 3, 40):
        marked = ml.mark_unseen_stations(highs(n))
        unseen = {r.station for r in marked.where("data = 'unseen'").select("station").distinct().collect()}
        assert len(unseen) == 0 if n == 1 else 0 < len(unseen) < n
        assert marked.where("data <> 'unseen'").where(F.col("station").isin(list(unseen))).count() == 0
    found = models.compare_unseen(highs(5), max_iter=2).collect()
    assert {(r.features, r.data) for r in found} == set(product(
        ("with_yesterday", "without_yesterday"), ("training", "validation", "unseen")))
    assert sum(r.n for r in found) == 2 * 5 * 19
    empty = models.compare_unseen(highs(5).limit(0), max_iter=2).collect()
    assert len(empty) == 6 and all((r.n, r.r2, r.rmse) == (0, None, None) for r in empty)
