"""Small hand-built inputs with known answers: ties, malformed lines, gaps, limits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata.operators import  logs, ml, orders, pageviews, text, weather
from strata.streaming.jobs import parse_xy, running_regression


def lines(spark, values, col="value"):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def test_word_tokens(spark):
    df = lines(spark, ["Hello, hello! World", "", "...don't a_b", "«Été» $5",
                       "tab\there nbsp　ideo\x1cfs", "   "])
    got = {r["word"]: r["count"] for r in text.word_count(df).collect()}
    assert got == {"hello": 2, "world": 1, "don": 1, "t": 1, "a": 1, "b": 1, "«été»": 1,
                   "5": 1, "tab": 1, "here": 1, "nbsp": 1, "ideo": 1, "fs": 1}


def test_approx_distinct_words_close(spark):
    df = lines(spark, [f"w{i} w{i % 7}" for i in range(20000)])
    est = text.approx_distinct_words(df).first()["distinct_words"]
    assert abs(est - 20000) / 20000 < 0.05


# Made-up comment lines for the test, including malformed ones.
COMMENT_LINES = [
    '{"subreddit": "news", "author": "a", "score": 6}',
    '{"subreddit": "news", "author": "b", "score": 0}',
    '{"subreddit": "news", "author": "c", "score": "-3"}',
    '{"subreddit": "meta", "author": "d", "score": -2}',
    '{"subreddit": "zero", "author": "e", "score": 0}',
    '{"subreddit": "ELI5", "author": "f", "score": 4}',
    "not json",
    "",
    '{"subreddit": "news", "score": 1.5}',
    '{"subreddit": 7, "score": 1}',
    '{"subreddit": null, "score": 1}',
    '{"subreddit": "news", "author": "g", "score": 2',
    '[1, 2]',
]


PAGE_LINES = [
    ("pagecounts-20160801-120000.gz", "en Main_Page 900 1"),
    ("pagecounts-20160801-120000.gz", "en Special:Search 800 1"),
    ("pagecounts-20160801-120000.gz", "de Berlin 700 1"),
    ("pagecounts-20160801-120000.gz", "en Beta 50 1"),
    ("pagecounts-20160801-120000.gz", "en Alpha 50 1"),
    ("pagecounts-20160801-130000.gz", "en main_page 60 1"),
    ("pagecounts-20160801-130000.gz", 'en "Quoted 7'),
    ("pagecounts-20160801-130000.gz", "en Bad 12k 1"),
    ("pagecounts-20160801-130000.gz", "en  Two  5 1"),
    ("pagecounts-20160801-130000.gz", "en x"),
]


def test_pageviews(spark):
    df = spark.createDataFrame(PAGE_LINES, "file_name string, value string")
    pages = pageviews.parse_pagecounts(df)
    assert pages.count() == 8
    rej = [r["value"] for r in pageviews.pagecount_rejects(df).collect()]
    assert sorted(rej) == ["en Bad 12k 1", "en x"]
    arts = pageviews.filter_articles(pages)
    top = sorted(tuple(r) for r in pageviews.top_pages(arts).collect())
    assert top == [("20160801-12", "Alpha", 50), ("20160801-12", "Beta", 50),
                   ("20160801-13", "main_page", 60)]
    joined = {r["hour"]: r["titles"] for r in pageviews.top_pages_joined(arts).collect()}
    assert joined["20160801-12"] == "Alpha ,Beta"
    hm = {r["hour"]: r["max_views"] for r in pageviews.hourly_max_views(arts).collect()}
    assert hm == {"20160801-12": 50, "20160801-13": 60}
    any_case = pageviews.filter_articles(pages, ignore_case=True)
    hm2 = {r["hour"]: r["max_views"] for r in pageviews.hourly_max_views(any_case).collect()}
    assert hm2 == {"20160801-12": 50, "20160801-13": 7}


OBS = [
    ("CA1", "20160101", "TMAX", 55, None), ("CA1", "20160101", "TMIN", -45, None),
    ("US1", "20160101", "TMAX", 200, None), ("US1", "20160101", "TMIN", 100, None),
    ("CA2", "20160101", "TMAX", 999, "X"), ("CA2", "20160101", "TMIN", 0, None),
    ("CA3", "20160102", "TMAX", -12, None),
]


def test_weather(spark):
    obs = spark.createDataFrame(OBS, "station string, date string, observation string, "
                                     "value int, qflag string")
    etl = sorted(tuple(r) for r in weather.weather_etl(obs).collect())
    assert etl == [("CA1", "20160101", 5.5), ("CA3", "20160102", -1.2)]
    want = [("20160101", "CA1", 10.0), ("20160101", "US1", 10.0)]
    assert sorted(tuple(r) for r in weather.max_temp_range(obs).collect()) == want
    assert sorted(tuple(r) for r in weather.max_temp_range_sql(spark, obs).collect()) == want


# Made-up access-log lines for the test.
LOG_LINES = [
    'a - - [01/Aug/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
    'b - - [01/Aug/1995:00:00:02 -0400] "GET /x HTTP/1.0" 200 100',
    'b - - [01/Aug/1995:00:00:03 +0200] "POST /y HTTP/1.1" 500 200',
    'c - - [01/Aug/1995:00:00:04 -0400] "GET /z HTTP/1.0" 200 50',
    'c - - [01/Aug/1995:00:00:04 -0400] "GET /z HTTP/1.0" 200 50',
    'c - - [01/Aug/1995:00:00:05 -0400] "GET /x HTTP/1.0" 200 100',
    'd - - [01/Aug/1995:00:00:06 -0400] "GET /x HTTP/1.0" 404 -',
    'e - - [31/Jun/1995:00:00:06 -0400] "GET /x HTTP/1.0" 200 5 ',
    'f - - [31/Jun/1995:00:00:06 -0400] "get /x HTTP/1.0" 200 5',
    'g - - [31/Jun/1995:00:00:06 -0400] "GET /x HTTP/1.0" 200 5',
    "",
]


def test_access_logs(spark):
    df = lines(spark, LOG_LINES)
    req = logs.parse_access_logs(df)
    assert req.count() == 7
    g = {r["host"]: r["datetime"] for r in req.where("host = 'g'").collect()}
    assert g == {"g": None}
    b = req.where("host = 'b'").orderBy("path").first()
    assert str(b["datetime"]) == "1995-08-01 00:00:02"
    assert logs.access_line_rejects(df).count() == 4
    traffic = req.where("host <> 'g'")
    ht = sorted(tuple(r) for r in logs.host_traffic(traffic).collect())
    assert ht == [("a", 1, 100), ("b", 2, 300), ("c", 3, 200)]
    s = logs.moment_sums(logs.host_traffic(traffic), "requests", "total_bytes").first()
    assert tuple(int(v) for v in s) == (3, 6, 600, 14, 140000, 1300)
    r = logs.traffic_correlation(traffic).first()
    assert math.isclose(r["r"], 0.5) and math.isclose(r["r2"], 0.25)
    one = logs.traffic_correlation(traffic.where("host = 'a'")).first()
    assert one["r"] is None and one["r2"] is None


def test_request_ids_unique(spark):
    req = logs.with_request_ids(logs.parse_access_logs(lines(spark, LOG_LINES))).cache()
    assert req.select("id").distinct().count() == req.count() == 7
    assert all(len(r["id"]) == 36 for r in req.collect())


GRAPH = ["1: 2 3", "2: 4", "3: 4 1", "4: 5", "5: 6", "6: 7", "7: 8", "8: 9", "9:", "10: 1",
         "11: x 12  13", "bad line"]


def test_orders(spark):
    o = spark.createDataFrame(
        [(1, 10, "O", "10.50", "2020-01-01"), (2, 11, "F", "7.00", "2020-01-02")],
        "orderkey bigint, custkey bigint, orderstatus string, totalprice string, d string"
    ).select("orderkey", "custkey", "orderstatus",
             F.col("totalprice").cast("decimal(12,2)").alias("totalprice"),
             F.to_date("d").alias("orderdate"), F.lit("1-URGENT").alias("order_priority"),
             F.lit("Clerk#1").alias("clerk"), F.lit(0).alias("ship_priority"),
             F.lit("c").alias("comment"))
    p = spark.createDataFrame([(1, "nut"), (2, "bolt"), (3, "nut")], "partkey bigint, name string")
    li = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 3, 2), (1, 4, 3), (3, 1, 1), (2, 1, 9)],
                               "orderkey bigint, linenumber int, partkey bigint")
    got = orders.order_parts(o, li, p, [1, 2, 99]).collect()
    assert [(r["orderkey"], r["line"]) for r in got] == [(1, "Order #1 $10.50: bolt, nut")]
    den = orders.lookup_denormalized(orders.denormalize_orders(o, li, p), [1, 2, 99]).collect()
    assert [tuple(r) for r in den] == [tuple(r) for r in got]
    assert orders.distinct_order_parts(o, li, p).count() == 2
    assert [r["orderkey"] for r in orders.orders_without_parts(o, li, p).collect()] == [2]
    orphans = sorted(tuple(r) for r in orders.order_line_orphans(o, li, p).collect())
    assert orphans == [(2, 1, 9, False, True), (3, 1, 1, True, False)]


def test_parse_xy_and_regression(spark):
    msgs = spark.createDataFrame(
        [("t", 0, i, v) for i, v in enumerate(["1 3", "2 5", "bad", "3 8", "4", "1  2",
                                               "1e0 3 extra", "nan 1", "1e999 2", "1d 2"])],
        "topic string, partition int, offset bigint, value string")
    xy = parse_xy(msgs)
    assert sorted((r["x"], r["y"]) for r in xy.collect()) == [(1.0, 3.0), (1.0, 3.0),
                                                              (2.0, 5.0), (3.0, 8.0)]
    r = running_regression(xy.where("offset < 2")).first()
    assert (r["beta"], r["alpha"], r["n"]) == (2.0, 1.0, 2)
    const = running_regression(xy.where("x = 1.0")).first()
    assert const["beta"] is None and const["n"] == 2


def test_previous_day_and_forecast_inputs(spark):
    highs = spark.createDataFrame(
        [("S", "2019-12-31", 1.0), ("S", "2020-01-01", 2.0), ("S", "2020-01-03", 3.0)],
        "station string, d string, tmax double"
    ).select("station", F.to_date("d").alias("date"), F.lit(1.0).alias("latitude"),
             F.lit(2.0).alias("longitude"), F.lit(3.0).alias("elevation"), "tmax")
    pairs = ml.previous_day_features(highs).collect()
    assert len(pairs) == 1
    assert (str(pairs[0]["date"]), pairs[0]["day_of_year"], pairs[0]["yesterday_tmax"]) == (
        "2020-01-01", 1, 1.0)
    nxt = ml.next_day_inputs(highs).first()
    assert str(nxt["date"]) == "2020-01-04" and nxt["yesterday_tmax"] == 3.0
    assert nxt["day_of_year"] == 4


def test_lab_reference_colours(spark):
    df = spark.createDataFrame([(0, 0, 0, "black"), (255, 255, 255, "white"), (255, 0, 0, "red")],
                               "R int, G int, B int, word string")
    got = {r["word"]: (r["labL"], r["labA"], r["labB"]) for r in ml.lab_features(df).collect()}
    for word, want in {"black": (0, 0, 0), "white": (100, 0, 0),
                       "red": (53.24, 80.09, 67.20)}.items():
        assert all(abs(a - b) < 0.05 for a, b in zip(got[word], want)), (word, got[word])


def test_metrics(spark):
    p = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0)],
                              "label double, prediction double")
    r = ml.weighted_f1(p).first()
    assert math.isclose(r["f1"], 0.766667, abs_tol=1e-6) and r["accuracy"] == 0.75
    reg = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "tmax double, prediction double")
    s = ml.regression_scores(reg).first()
    assert math.isclose(s["r2"], 0.5) and math.isclose(s["rmse"], 0.577350, abs_tol=1e-6)


def test_label_index_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "word string")
    got = [tuple(r) for r in ml.label_index(df).orderBy("label").collect()]
    assert got == [("c", 0, 2), ("a", 1, 1), ("b", 2, 1)]


@pytest.mark.parametrize("frac", [0.75])
def test_split_depends_on_keys_only(spark, frac):
    df = spark.range(20000).select(F.concat(F.lit("S"), (F.col("id") % 40).cast("string"))
                                   .alias("station"),
                                   F.date_add(F.lit("2012-01-01").cast("date"),
                                              (F.col("id") / 40).cast("int")).alias("date"))
    a = ml.train_validation_split(df, ["station", "date"], frac)
    b = ml.train_validation_split(df.repartition(7), ["station", "date"], frac)
    share = a.where("split = 'train'").count() / 20000
    assert abs(share - frac) < 0.02
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_nested_json_array_and_ordered_report(spark):
    from strata.functions.reports import json_array_line, ordered_report
    df = spark.createDataFrame([("news", 6, "a"), ("meta", -2, None), ("news", 1, "b")],
                               "subreddit string, score bigint, author string")
    got = [r["j"] for r in ordered_report(
        df.select("score", json_array_line("subreddit", ["score", "author"]).alias("j")),
        [F.desc("score")], limit=2).collect()]
    assert got == ['["news",[6,"a"]]', '["news",[1,"b"]]']


def test_index_labels_and_features(spark):
    df = spark.createDataFrame([(1, 2, 3, "b"), (4, 5, 6, "a"), (7, 8, 9, "b")],
                               "R int, G int, B int, word string")
    got = {r["word"]: r["label"] for r in ml.index_labels(df).collect()}
    assert got == {"b": 0.0, "a": 1.0}
    vec = ml.assemble_features(df, ["R", "G", "B"]).first()["features"]
    assert list(vec) == [1.0, 2.0, 3.0]


def test_tokenizer_matches_a_plain_python_tokenizer(spark):
    """Random lines over letters, digits, accents, ASCII punctuation, every kind of space
    and non-ASCII punctuation, against a per-line Python tokenizer."""
    import random
    import re
    import string
    rng = random.Random(7)
    alphabet = (list("abcXYZ019éÉßçİ«»¿—") + list(string.punctuation)
                + [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x1f",
                   "\x85", "\xa0", " ", " ", " ", " ", " ",
                   " ", "　", "​"])
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40)))
             for _ in range(400)]
    sep = re.compile("[" + re.escape(string.punctuation) + r"\s\x1c-\x1f]+")
    want = {}
    for t in texts:
        for w in sep.split(t.lower()):
            if w:
                want[w] = want.get(w, 0) + 1
    got = {r["word"]: r["count"] for r in text.word_count(lines(spark, texts)).collect()}
    assert got == want
