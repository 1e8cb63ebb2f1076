"""Readers and writers for line-oriented files: text, JSON lines, CSV and page counts.

Every reader takes a declared schema (no inference pass over the data); every writer
replaces earlier output unless asked to append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import COMMENT_SCHEMA


def read_text(spark: SparkSession, path: str | list[str], with_file_name: bool = False) -> DataFrame:
    """One row per line of the files under ``path``; gzip files are decompressed.

    ``with_file_name`` adds the name of each line's file (from the scan's hidden
    ``_metadata`` column, no per-row Python).
    """
    df = spark.read.text(path)
    if with_file_name:
        df = df.select(F.col("_metadata.file_name").alias("file_name"), "value")
    return df


def read_json_lines(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """JSON lines under a fixed, nullable schema; malformed fields become null."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | str,
             **options: str) -> DataFrame:
    """Headerless CSV with a declared schema."""
    return spark.read.schema(schema).options(header="false", **options).csv(path)


def read_pagecount_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Page-count files as ``(file_name, value)`` lines; parse with ``parse_pagecounts``.

    The files are read as text, not CSV, so a title starting with a double quote cannot
    swallow the rest of the file and runs of spaces count as one separator.
    """
    return read_text(spark, path, with_file_name=True)


def write_text(df: DataFrame, path: str, line: str = "value", single_file: bool = False,
               compression: str | None = None) -> None:
    """One line per row from the string column ``line``, replacing earlier output.

    ``single_file`` funnels the rows through one task; use it only for small outputs.
    """
    out = df.select(F.col(line).alias("value"))
    if single_file:
        out = out.coalesce(1)
    w = out.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_json(df: DataFrame, path: str, compression: str | None = None,
               partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """JSON lines, optionally compressed and split into ``column=value`` folders."""
    w = df.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV, replacing earlier output."""
    df.write.mode(mode).option("header", "false").csv(path)


def rebalance_files(df: DataFrame, path: str, n: int = 8) -> None:
    """Rewrite the lines of ``df`` as exactly ``n`` text files of about equal size.

    A round-robin repartition spreads the lines evenly whatever the input layout: a
    single huge gzip file (which cannot be split) becomes ``n`` splittable parts, one
    per partition (with fewer than ``n`` lines some partitions are empty and write no
    file).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    df.select("value").repartition(n).write.mode("overwrite").text(path)


def read_comments(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Comment JSON lines under the fixed, nullable 21-field schema (no inference)."""
    return read_json_lines(spark, path, COMMENT_SCHEMA)
