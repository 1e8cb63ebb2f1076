"""Streaming jobs: word counts, host traffic, community means and the running regression.

Each job turns a streaming DataFrame into a running aggregate with the same operators
as the batch job, so the final result equals the batch result over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import strict_double
from strata.operators.comments import average_score, parse_comments
from strata.operators.logs import host_traffic, parse_access_logs
from strata.operators.text import word_count


def parse_xy(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(…, x, y)`` from ``"x y"`` text messages (batch or streaming).

    The text is split at each single space; x and y are the first two pieces read as
    decimal numbers. Messages without two finite numbers are dropped; later pieces are
    ignored.
    """
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    parts = F.split(F.col("value"), " ")
    return (messages.select(*keep, strict_double(F.get(parts, 0)).alias("x"),
                            strict_double(F.get(parts, 1)).alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def running_regression(xy: DataFrame) -> DataFrame:
    """One row ``(beta, alpha, n)``: least-squares line of y on x over all rows so far.

    The built-in regression aggregates keep mergeable moments (counts, means and
    co-moments), so the state is one small row and the result does not depend on
    how the messages were batched. beta and alpha are null with fewer than two points
    or constant x.
    """
    return xy.agg(F.regr_slope("y", "x").alias("beta"),
                  F.regr_intercept("y", "x").alias("alpha"),
                  F.regr_count("y", "x").alias("n"))


def stream_word_count(lines: DataFrame) -> DataFrame:
    return word_count(lines)


def stream_host_traffic(lines: DataFrame) -> DataFrame:
    return host_traffic(parse_access_logs(lines))


def stream_comment_mean_score(lines: DataFrame) -> DataFrame:
    return average_score(parse_comments(lines))
