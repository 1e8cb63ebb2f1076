"""Keyed tables in several formats, running results of streams, and numbers kept as written."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from strata import cli
from strata.operators.pageviews import top_pages
from strata.session import read_table
from strata.sources import tables
from strata.streaming.updates import run_merged_stream


def run(spark, *argv):
    cli.run(cli.parser().parse_args(list(argv)), spark)


def test_files_of_a_keyed_table_hold_separate_key_ranges(spark, tmp_out):
    spark.range(5000).select(F.pmod(F.col("id") * 7919, F.lit(5000)).alias("k")) \
        .write.parquet(tmp_out + "/in")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.write_keyed_table(spark.read.parquet(tmp_out + "/in"), tmp_out + "/t", ["k"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spans = sorted(tuple(r) for r in spark.read.parquet(tmp_out + "/t")
                   .groupBy(F.input_file_name()).agg(F.min("k").alias("a"), F.max("k").alias("b"))
                   .select("a", "b").collect())
    assert len(spans) > 4
    assert all(one[1] < two[0] for one, two in zip(spans, spans[1:]))


def test_orders_and_logs_through_another_table_format(spark, small_dir, tmp_out, capsys):
    orc = ["--table-format", "orc", "--table-option", "compression=zlib"]
    run(spark, "denormalize-orders", small_dir, tmp_out + "/orders", "--append", *orc)
    assert glob.glob(tmp_out + "/orders/*.zlib.orc")
    run(spark, "order-lookup-denorm", tmp_out + "/orders", tmp_out + "/found", "--keys", "1,2,3", *orc)
    found = capsys.readouterr().out
    run(spark, "order-lookup", small_dir, tmp_out + "/joined", "--keys", "1,2,3")
    assert found and found == capsys.readouterr().out
    read_table(spark, small_dir, "access_lines").select("value").write.text(tmp_out + "/log")
    run(spark, "load-logs", tmp_out + "/log", tmp_out + "/requests", *orc)
    run(spark, "stored-log-correlation", tmp_out + "/requests", tmp_out + "/r", *orc)
    stored = capsys.readouterr().out
    run(spark, "log-correlation", tmp_out + "/log", tmp_out + "/r2")
    assert stored and stored == capsys.readouterr().out


def test_append_refuses_a_repeated_key(spark, tmp_out):
    with pytest.raises(tables.DuplicateKeyError):
        tables.append_by_key(spark.createDataFrame([(1,), (1,)], "k int"), tmp_out + "/t", ["k"], "orc")
    assert not glob.glob(tmp_out + "/t")


def test_running_best_rows_survive_batching_ties_and_restart(spark, tmp_out):
    schema = "hour string, title string, views long"
    first = [("h1", "a", 5), ("h1", "b", 5), ("h2", "c", 1)]
    late = [("h1", "a", 5), ("h2", "d", 9), (None, "e", 2), ("h1", "z", 4)]

    def go(rows_):
        spark.createDataFrame(rows_, schema).coalesce(1).write.mode("append").parquet(tmp_out + "/in")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(tmp_out + "/in")
        return run_merged_stream(stream, top_pages, tmp_out + "/out", tmp_out + "/ck", show=True)

    def plain(rows_):
        return sorted((r for r in rows_ if r[2] == max(x[2] for x in rows_ if x[0] == r[0])), key=str)

    assert sorted(map(tuple, go(first).collect()), key=str) == plain(first)
    assert sorted(map(tuple, go(late).collect()), key=str) == plain(first + late)


def test_stream_regression_on_the_console(spark, tmp_out):
    spark.createDataFrame([("1 2",), ("2 4",), ("3 6",)], "value string").write.text(tmp_out + "/in")
    run(spark, "stream-regression", tmp_out + "/in", tmp_out + "/none", "--format", "text",
        "--checkpoint", tmp_out + "/ck", "--timeout", "25", "--console")
    assert glob.glob(tmp_out + "/ck/commits/0")  # Spark's JVM prints the rows itself
    assert not glob.glob(tmp_out + "/none")
