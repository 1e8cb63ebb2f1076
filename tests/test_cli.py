"""Command-line jobs over raw files written from the test tables."""

from __future__ import annotations

import glob
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import cli
from strata.session import read_table
from strata.streaming.updates import latest
from tests.helpers import rows


def run(spark, *argv):
    cli.run(cli.parser().parse_args(list(argv)), spark)


def test_word_count_reads_plain_and_gzip(spark, small_dir, tmp_out):
    src = os.path.join(tmp_out, "in")
    os.makedirs(src)
    values = [r["value"] for r in read_table(spark, small_dir, "text_lines").limit(200).collect()]
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(values[:100]) + "\n")
    with gzip.open(os.path.join(src, "b.txt.gz"), "wt", encoding="utf-8") as f:
        f.write("\n".join(values[100:]) + "\n")
    run(spark, "word-count", src, tmp_out + "/out")
    lines = [ln for p in glob.glob(tmp_out + "/out/part-*") for ln in open(p, encoding="utf-8")]
    counts = {ln.rsplit(" ", 1)[0]: int(ln.rsplit(" ", 1)[1]) for ln in lines}
    assert sum(counts.values()) > 0 and all(w == w.lower() for w in counts)


def test_shortest_path_writes_edges_rounds_and_path(spark, tmp_out):
    src = os.path.join(tmp_out, "links.txt")
    with open(src, "w") as f:
        f.write("1: 2 3\n2: 4\n3: 4 1\n4: 5\n5:\n")
    out = tmp_out + "/sp"
    run(spark, "shortest-path", src, out, "--source", "1", "--target", "5")
    assert os.path.isdir(out + "/edges") and os.path.isdir(out + "/iter-0")
    path = [int(ln.split(",")[1]) for p in sorted(glob.glob(out + "/path/part-*"))
            for ln in open(p)]
    assert path == [1, 2, 4, 5]


def test_max_temp_range_csv(spark, small_dir, tmp_out):
    obs = read_table(spark, small_dir, "weather_obs")
    obs.write.csv(tmp_out + "/obs")
    run(spark, "max-temp-range", tmp_out + "/obs", tmp_out + "/a")
    run(spark, "max-temp-range", tmp_out + "/obs", tmp_out + "/b", "--sql")
    a = spark.read.csv(tmp_out + "/a").collect()
    b = spark.read.csv(tmp_out + "/b").collect()
    assert a and sorted(a) == sorted(b)


@pytest.fixture(scope="module")
def raw_files(spark, data_root):
    """Raw input files (text, JSON lines, CSV, page-count files) made from the smallest
    tables, in the layouts the command line reads."""
    sf = os.path.join(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = lambda name: read_table(spark, sf, name)
    t("comment_lines").select("value").write.text(base + "/comments")
    t("access_lines").select("value").write.text(base + "/logs")
    t("weather_obs").write.csv(base + "/obs")
    t("daily_highs").write.csv(base + "/highs")
    t("colour_samples").write.csv(base + "/colours")
    os.makedirs(base + "/pages")
    for r in t("pagecount_lines").select("file_name").distinct().limit(3).collect():
        name = r["file_name"].removesuffix(".gz")
        rows_ = t("pagecount_lines").where(F.col("file_name") == r["file_name"]).collect()
        with open(os.path.join(base, "pages", name), "w", encoding="utf-8") as f:
            f.write("\n".join(x["value"] for x in rows_) + "\n")
    os.makedirs(base + "/orders")
    for name in ("order_headers", "order_lines", "part_catalog"):
        t(name).write.parquet(f"{base}/orders/{name}.parquet")
    t("xy_messages").write.parquet(base + "/messages")
    return base


def test_batch_jobs_write_outputs(spark, raw_files):
    b = raw_files
    run(spark, "comment-means", b + "/comments", b + "/o/means")
    run(spark, "comment-sign-split", b + "/comments", b + "/o/split")
    run(spark, "relative-score", b + "/comments", b + "/o/rel", "--broadcast")
    run(spark, "weather-etl", b + "/obs", b + "/o/etl")
    run(spark, "top-page-per-hour", b + "/pages", b + "/o/top")
    run(spark, "top-page-per-hour", b + "/pages", b + "/o/topj", "--joined")
    run(spark, "log-correlation", b + "/logs", b + "/o/corr")
    run(spark, "load-logs", b + "/logs", b + "/o/requests")
    run(spark, "stored-log-correlation", b + "/o/requests", b + "/o/corr2")
    run(spark, "denormalize-orders", b + "/orders", b + "/o/denorm")
    run(spark, "order-lookup", b + "/orders", b + "/o/lookup", "--keys", "1,2,3")
    run(spark, "order-lookup-denorm", b + "/o/denorm", b + "/o/lookup2", "--keys", "1,2,3")
    assert sorted(glob.glob(b + "/o/split/polarity=*")) == [b + "/o/split/polarity=negative",
                                                            b + "/o/split/polarity=positive"]
    assert glob.glob(b + "/o/etl/*.json.gz")
    c1 = spark.read.json(b + "/o/corr").first()
    c2 = spark.read.json(b + "/o/corr2").first()
    assert c1["n"] == c2["n"] and abs(c1["r"] - c2["r"]) < 1e-12
    l1 = spark.read.text(b + "/o/lookup").collect()
    l2 = spark.read.text(b + "/o/lookup2").collect()
    assert l1 == l2 and all(r["value"].startswith("Order #") for r in l1)
    assert spark.read.json(b + "/o/top").count() > 0


def test_rankings_visits_and_refresh(spark, raw_files, tmp_out):
    b, out = raw_files, tmp_out
    with open(out + "/links.txt", "w") as f:
        f.write("1: 2\n2: 1 3\n4:\n")
    run(spark, "page-rank", out + "/links.txt", out + "/rank")
    assert abs(sum(r["rank"] for r in spark.read.json(out + "/rank").collect()) - 1) < 1e-3
    run(spark, "trending-articles", b + "/pages", out + "/trend", "--k", "3")
    run(spark, "host-sessions", b + "/logs", out + "/long", "--gap", "600")
    run(spark, "host-sessions", b + "/logs", out + "/short", "--gap", "1")
    long, short = (spark.read.json(f"{out}/{x}").agg(F.count("*"), F.sum("requests")).first()
                   for x in ("long", "short"))
    assert long[0] < short[0] and long[1] == short[1]
    run(spark, "word-weights", b + "/pages", out + "/words")
    assert spark.read.json(out + "/words").select("file_name").distinct().count() == 3
    run(spark, "parts-together", b + "/orders", out + "/pairs")
    assert spark.read.json(out + "/pairs").where("part_a >= part_b").count() == 0
    run(spark, "denormalize-orders", b + "/orders", out + "/stored", "--table-format", "orc")
    run(spark, "refresh-orders", b + "/orders", out + "/new", "--stored", out + "/stored",
        "--before", b + "/orders", "--table-format", "orc")
    assert rows(spark.read.orc(out + "/new")) == rows(spark.read.orc(out + "/stored"))
    run(spark, "fill-highs", b + "/highs", out + "/filled")
    assert spark.read.json(out + "/filled").count() >= spark.read.csv(b + "/highs").count()
    run(spark, "tmax-unseen", b + "/highs", out + "/unseen", "--max-iter", "2")
    assert spark.read.json(out + "/unseen").count() == 6


def test_stream_and_model_jobs_wiring(spark, raw_files):
    """Wiring only (few iterations); model quality is checked elsewhere."""
    b = raw_files
    run(spark, "stream-regression", b + "/messages", b + "/o/updates", "--format", "parquet",
        "--checkpoint", b + "/o/ck", "--timeout", "20")
    assert latest(spark, b + "/o/updates", []).first()["n"] > 0
    run(spark, "colour-lab-model", b + "/colours", b + "/o/colour", "--max-iter", "5")
    run(spark, "tmax-train", b + "/highs", b + "/o/tmax", "--max-iter", "3")
    run(spark, "tmax-forecast", b + "/highs", b + "/o/fc", "--model", b + "/o/tmax")
    assert spark.read.json(b + "/o/fc").count() > 0


def test_new_log_lines_are_added_to_stored_daily_hosts(spark, tmp_out):
    # Made-up log lines.
    line = '{} - - [{}/Jun/2023:10:00:0{} +0000] "GET {} HTTP/1.1" 200 5\n'
    for name, rows_ in (("one", [("a", "01", 0, "/x"), ("a", "01", 1, "/y")]), ("two", [("b", "01", 0, "/x"), ("a", "02", 0, "/x")])):
        with open(f"{tmp_out}/{name}.txt", "w") as f:
            f.writelines(line.format(*r) for r in rows_)
        run(spark, "distinct-hosts", f"{tmp_out}/{name}.txt", f"{tmp_out}/{name}-ranges", "--stored", tmp_out + "/days")
    found = spark.read.json(tmp_out + "/two-ranges").orderBy("first_day", "last_day").collect()
    assert [(r.first_day[-2:], r.last_day[-2:], round(r.hosts)) for r in found] == \
        [("01", "01", 2), ("01", "02", 2), ("02", "02", 1)]
    run(spark, "page-transitions", tmp_out + "/one.txt", tmp_out + "/steps")
    assert [tuple(r) for r in spark.read.json(tmp_out + "/steps").select("from_path", "to_path", "steps").collect()] == \
        [("/x", "/y", 1)]


def test_reports_over_order_comment_and_link_files(spark, small_dir, tmp_out):
    run(spark, "sales-report", small_dir, tmp_out + "/sales")
    assert spark.read.json(tmp_out + "/sales").where("month is null and brand is null").count() == 1
    with open(tmp_out + "/links.txt", "w") as f:
        f.write("1: 2 3\n2: 3\n4: 1\n")
    run(spark, "link-cores", tmp_out + "/links.txt", tmp_out + "/cores")
    assert {r.node: r.core for r in spark.read.json(tmp_out + "/cores").collect()} == {1: 2, 2: 2, 3: 2, 4: 1}
    with open(tmp_out + "/comments.json", "w") as f:
        f.write('{"author":"a","created_utc":"0"}\n{"author":"a","created_utc":700000}\n')
    run(spark, "author-retention", tmp_out + "/comments.json", tmp_out + "/weeks")
    assert sorted((r.week, r.share) for r in spark.read.json(tmp_out + "/weeks").collect()) == \
        [("1969-12-29", 1.0), ("1970-01-05", 1.0)]


def test_record_orders_and_read_them_as_of_a_date(spark, small_dir, tmp_out):
    for day in ("2024-01-30", "2024-01-31"):
        run(spark, "record-orders", small_dir, tmp_out + "/history", "--date", day)
    run(spark, "orders-as-of", tmp_out + "/history", tmp_out + "/out", "--date", "2024-01-30")
    assert spark.read.json(tmp_out + "/out").count() == read_table(spark, small_dir, "order_headers").count()


def test_link_components_and_host_windows_jobs(spark, small_dir, tmp_out):
    os.makedirs(tmp_out + "/links")
    with open(tmp_out + "/links/a.txt", "w") as f:
        f.write("1: 2\n2: 1 3\n")
    run(spark, "link-components", tmp_out + "/links", tmp_out + "/groups")
    found = {(r.node, r.component) for r in spark.read.json(tmp_out + "/groups").collect()}
    assert found == {(1, 1), (2, 1), (3, 3)}
    read_table(spark, small_dir, "access_lines").write.text(tmp_out + "/logs")
    run(spark, "stream-host-windows", tmp_out + "/logs", tmp_out + "/windows", "--checkpoint", tmp_out + "/c")
    assert spark.read.json(tmp_out + "/windows/result").count() > 0
