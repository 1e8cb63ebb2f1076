"""Requests per host in ten-minute windows of a live log, with late lines kept apart.

A window closes when a line came in that is newer than its end by the delay. Each micro-batch adds
its lines to the open windows of the batch before it and writes them to ``<out>/windows/epoch=<id>``,
open and closed ones in folders of their own, so closed windows are not carried on. Lines of windows
that were closed before the batch go unchanged to ``<out>/late/epoch=<id>``, and are added to their
windows when the result is read. A replayed batch overwrites its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.logs import parse_access_logs
from strata.streaming.updates import run_batches

WINDOW = dt.timedelta(minutes=10)
DELAY = dt.timedelta(days=1)
KEYS = "host string, window_start timestamp_ntz"
WINDOWS = f"{KEYS}, requests long, total_bytes long"


def counted_requests(lines: DataFrame) -> DataFrame:
    """``(value, host, datetime, bytes, window_start)`` of log lines with a real time."""
    start = F.window("datetime", f"{int(WINDOW.total_seconds())} seconds")["start"]
    return parse_access_logs(lines, keep=["value"]).where("datetime is not null") \
        .select("value", "host", "datetime", "bytes", start.alias("window_start"))


def _sums(requests: DataFrame) -> DataFrame:
    return requests.groupBy("host", "window_start").agg(
        F.sum("requests").alias("requests"), F.sum("total_bytes").cast("long").alias("total_bytes"))


def _ones(requests: DataFrame) -> DataFrame:
    return requests.select("host", "window_start", F.lit(1).cast("long").alias("requests"),
                           F.col("bytes").alias("total_bytes"))


def run_host_windows(lines: DataFrame, out_dir: str, checkpoint_dir: str, delay: dt.timedelta = DELAY,
                     timeout: float | None = None, available_now: bool = True) -> None:
    """Count the log lines of a stream by host and window under ``out_dir``; a restart with the
    same folders goes on where the last run ended."""
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        requests = counted_requests(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            newest = spark.read.parquet(f"{out_dir}/newest/epoch={epoch - 1}").first()[0]
            carried = spark.read.schema(WINDOWS + ", open boolean") \
                .parquet(f"{out_dir}/windows/epoch={epoch - 1}").where("open").drop("open")

            def closed(newest: dt.datetime | None):
                return F.lit(False) if newest is None else F.col("window_start") <= F.lit(newest - delay - WINDOW)

            late = closed(newest)
            requests.where(late).select("value").write.mode("overwrite").parquet(f"{out_dir}/late/epoch={epoch}")
            last = requests.agg(F.max("datetime")).first()[0]
            newest = max((t for t in (newest, last) if t is not None), default=None)
            _sums(carried.union(_ones(requests.where(~late)))).withColumn("open", ~closed(newest)) \
                .write.mode("overwrite").partitionBy("open").parquet(f"{out_dir}/windows/epoch={epoch}")
            spark.createDataFrame([(newest,)], "newest timestamp_ntz") \
                .write.mode("overwrite").parquet(f"{out_dir}/newest/epoch={epoch}")
        finally:
            requests.unpersist()

    # What the first batch goes on from; left alone on a restart.
    spark = lines.sparkSession
    for name, parts, rows in (("late", [], spark.createDataFrame([], "value string")),
                              ("windows", ["open"], spark.createDataFrame([], WINDOWS + ", open boolean")),
                              ("newest", [], spark.createDataFrame([(None,)], "newest timestamp_ntz"))):
        rows.write.mode("ignore").partitionBy(*parts).parquet(f"{out_dir}/{name}/epoch=-1")
    run_batches(lines, write, checkpoint_dir, timeout, available_now)


def host_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(host, window_start, requests, total_bytes, late_requests)`` as of the last whole batch."""
    last = spark.read.parquet(f"{out_dir}/newest").agg(F.max("epoch")).first()[0]
    done = F.col("epoch") <= last
    windows = spark.read.schema(WINDOWS + ", epoch int, open boolean").parquet(f"{out_dir}/windows") \
        .where(done & (~F.col("open") | (F.col("epoch") == last)))
    late = counted_requests(spark.read.schema("value string, epoch int").parquet(f"{out_dir}/late").where(done))
    both = windows.select("host", "window_start", "requests", "total_bytes", F.lit(0).cast("long").alias("late")) \
        .union(_ones(late).withColumn("late", F.lit(1).cast("long")))
    return both.groupBy("host", "window_start").agg(
        F.sum("requests").alias("requests"), F.sum("total_bytes").cast("long").alias("total_bytes"),
        F.sum("late").alias("late_requests"))
