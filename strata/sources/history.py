"""Histories of keyed tables: every version of a row with the dates it was valid.

A history is a Parquet table of changes that only grows. A snapshot adds one row for each version
that begins (all columns, ``valid_from``) and one for each that ends (its keys, ``valid_from`` and
``valid_to``), in one write; rows that stay as they were add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import stored
from strata.sources.tables import assert_unique_keys


def read_history(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """All versions: the table's columns, ``valid_from``, and ``valid_to``, the date from which a
    version no longer held, or null."""
    changes = spark.read.parquet(path)
    ends = changes.where("valid_to is not null").select(*keys, "valid_from", "valid_to")
    return changes.where("valid_to is null").drop("valid_to").join(ends, [*keys, "valid_from"], "left") \
        .select(changes.columns)


def as_of(history: DataFrame, date: dt.date) -> DataFrame:
    """The table as it was on ``date``."""
    ended = F.col("valid_to") <= F.lit(date)
    return history.where((F.col("valid_from") <= F.lit(date)) & ~F.coalesce(ended, F.lit(False))) \
        .drop("valid_from", "valid_to")


def record_snapshot(snapshot: DataFrame, path: str, keys: list[str], date: dt.date) -> None:
    """Bring the history at ``path`` up to ``date``, when the table read like ``snapshot``.

    A row is the same as before if all its columns are equal, nulls included. Keys must be filled
    and unique. Recording the latest snapshot again changes nothing; other rows for the latest
    date, or an earlier date, are refused.
    """
    spark = snapshot.sparkSession
    assert_unique_keys(snapshot, keys)
    row = F.struct(snapshot.columns)
    now = snapshot.select(*keys, row.alias("now"))
    try:
        versions, latest = read_history(spark, path, keys), spark.read.parquet(path).agg(
            F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        versions, latest = spark.createDataFrame([], snapshot.schema).selectExpr(
            "*", "date(null) valid_from", "date(null) valid_to"), None
    if latest and date < latest:
        raise ValueError(f"the history already goes to {latest}")
    open_ = versions.where("valid_to is null").select(*keys, row.alias("before"), "valid_from")
    changed = stored(open_.join(now, keys, "full").where(~F.col("before").eqNullSafe(F.col("now"))), "changes")
    if latest and changed.isEmpty():
        return
    if date == latest:
        raise ValueError(f"other rows are already recorded for {date}")
    begun = changed.where("now is not null").select(
        "now.*", F.lit(date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    ended = changed.where("before is not null").select(*keys, "valid_from", F.lit(date).alias("valid_to"))
    begun.unionByName(ended, allowMissingColumns=True).write.mode("append").parquet(path)
