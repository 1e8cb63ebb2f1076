"""Streaming jobs over tables read incrementally: messages, text, logs and comments.

Each job reads its table as a stream of new files, keeps a running aggregate in a
checkpointed streaming query, writes the revised rows after every micro-batch and, once
the available input is processed, returns the current result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators.pageviews import filter_articles, parse_pagecounts, top_pages
from strata.session import scratch_path, table_path
from strata.sources.streams import read_message_stream, read_table_stream, table_stream_location
from strata.streaming import jobs
from strata.streaming.updates import latest, run_merged_stream, run_update_stream
from strata.streaming.windows import DELAY, host_windows, run_host_windows

# DuckDB: complete (x, y) pairs of the message table.
XY_CTE = r"""
WITH msg AS (
  SELECT topic, "partition", "offset", string_split(decode(value), ' ') AS p FROM xy_messages
), xy AS (
  SELECT topic, "partition", "offset",
    CASE WHEN regexp_full_match(p[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(p[1] AS DOUBLE) END AS x,
    CASE WHEN regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(p[2] AS DOUBLE) END AS y
  FROM msg
), pairs AS (
  SELECT * FROM xy WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
)
"""

READ_MESSAGE_STREAM_SQL = (
    'SELECT topic, "partition", "offset", decode(value) AS value FROM xy_messages')

PARSE_XY_MESSAGES_SQL = XY_CTE + 'SELECT topic, "partition", "offset", x, y FROM pairs'

STREAM_REGRESSION_SQL = XY_CTE + """
SELECT regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha, regr_count(y, x) AS n
FROM pairs
"""


def _schema(spark: SparkSession, data_dir: str, table: str):
    return spark.read.parquet(table_path(data_dir, table)).schema


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table through the message-stream reader, as a file source."""
    path, options = table_stream_location(spark, data_dir, "xy_messages")
    return read_message_stream(spark, "parquet", schema=_schema(spark, data_dir, "xy_messages"),
                               path=path, **options)


def read_message_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message table read as a stream; the decoded messages are written by
    an exactly-once file sink and returned as a scan of it."""
    out = scratch_path(spark, "messages")
    q = (_messages(spark, data_dir).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", out + "-checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out)


def parse_xy_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch parse of the message table into ``(topic, partition, offset, x, y)``."""
    raw = spark.read.parquet(table_path(data_dir, "xy_messages"))
    return jobs.parse_xy(raw.selectExpr("topic", "partition", "offset",
                                        "CAST(value AS STRING) AS value"))


def _run(spark: SparkSession, agg: DataFrame, name: str, keys: list[str],
         timeout: float | None = None) -> DataFrame:
    out = scratch_path(spark, name)
    run_update_stream(agg, out, out + "-checkpoint", timeout=timeout, keys=keys)
    return latest(spark, out, keys)


def stream_regression(spark: SparkSession, data_dir: str,
                      timeout: float | None = None) -> DataFrame:
    """Running least-squares line over the message stream; final ``(beta, alpha, n)``."""
    agg = jobs.running_regression(jobs.parse_xy(_messages(spark, data_dir)))
    return _run(spark, agg, "stream-regression", [], timeout)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table_stream(spark, data_dir, "text_lines", _schema(spark, data_dir, "text_lines"))
    return _run(spark, jobs.stream_word_count(lines), "stream-word-count", ["word"])


def stream_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table_stream(spark, data_dir, "access_lines",
                              _schema(spark, data_dir, "access_lines"))
    return _run(spark, jobs.stream_host_traffic(lines), "stream-host-traffic", ["host"])


def stream_host_windows(spark: SparkSession, data_dir: str, delay: dt.timedelta = DELAY) -> DataFrame:
    """Requests and bytes per host and ten minutes; lines later than ``delay`` are kept apart and
    correct their windows."""
    lines = read_table_stream(spark, data_dir, "access_lines", _schema(spark, data_dir, "access_lines"))
    out = scratch_path(spark, "host-windows")
    run_host_windows(lines, out, out + "-checkpoint", delay)
    return host_windows(spark, out)


def stream_comment_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table_stream(spark, data_dir, "comment_lines",
                              _schema(spark, data_dir, "comment_lines"))
    return _run(spark, jobs.stream_comment_mean_score(lines), "stream-comment-means",
                ["subreddit"])


def stream_top_page_per_hour(spark: SparkSession, data_dir: str, show: bool = False) -> DataFrame:
    """Most-viewed English article per hour, ties kept, revised as page-count files arrive.

    Only the leading rows of each hour are carried from one micro-batch to the next, so late
    lines count like others. ``show`` prints each revision.
    """
    lines = read_table_stream(spark, data_dir, "pagecount_lines",
                              _schema(spark, data_dir, "pagecount_lines"))
    articles = filter_articles(parse_pagecounts(lines)).select("hour", "title", "views")
    out = scratch_path(spark, "stream-top-pages")
    return run_merged_stream(articles, top_pages, out, out + "-checkpoint", show=show)
