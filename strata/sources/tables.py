"""Keyed tables: scan with pushdown, append, and replace-by-key (upsert).

A keyed table here is any DataFrame source (Parquet by default; any connector by
``format`` and ``options``) whose rows are identified by key columns. Files are written
with a key range each and sorted inside, so a lookup by key opens one file and reads only
the row groups whose key range can hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpointed


class DuplicateKeyError(ValueError):
    """A batch for a keyed table holds the same key more than once."""


def read_keyed_table(spark: SparkSession, path: str | None = None, format: str = "parquet",
                     columns: list[str] | None = None, keys: dict[str, list] | None = None,
                     **options: str) -> DataFrame:
    """Scan a table, reading only ``columns`` and, with ``keys`` (column -> values),
    only rows whose key is listed; both reach the source as pruning and pushed filters."""
    reader = spark.read.format(format).options(**options)
    df = reader.load(path) if path is not None else reader.load()
    for col, values in (keys or {}).items():
        df = df.where(F.col(col).isin(list(values)))
    return df.select(*columns) if columns else df


def write_keyed_table(df: DataFrame, path: str | None, keys: list[str], mode: str = "overwrite",
                      format: str = "parquet", **options: str) -> None:
    """Write ``df`` split into key ranges that do not overlap, sorted by ``keys``.

    A connector that finds its table through ``options`` takes no ``path``.
    """
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(mode).format(format)
       .options(**options).save(path))


def append_by_key(batch: DataFrame, path: str | None, keys: list[str], format: str,
                  **options: str) -> None:
    """Upsert into a store that itself replaces rows by key: the batch is appended, and the
    rows already stored are not read. A key that occurs twice in the batch is refused."""
    batch = checkpointed(batch)
    assert_unique_keys(batch, keys)
    write_keyed_table(batch, path, keys, "append", format, **options)


def assert_unique_keys(batch: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` if a key occurs twice in ``batch``.

    The check is a distributed aggregation; only one offending key reaches the driver.
    """
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch holds key {dup[0].asDict()} more than once")


def merge_by_key(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Every batch row plus every existing row whose key is not in the batch."""
    kept = existing.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch)


def upsert_keyed_table(spark: SparkSession, existing_path: str, batch: DataFrame,
                       keys: list[str], out_path: str, format: str = "parquet",
                       **options: str) -> DataFrame:
    """Insert ``batch`` into the table at ``existing_path``, replacing rows by key.

    The merged table is written to ``out_path`` (a new path, so a failed run never
    leaves a half-written table where the old one was) and returned as a fresh scan of
    what was written. Applying the same batch again yields the same rows.
    """
    existing = read_keyed_table(spark, existing_path, format, **options)
    batch = checkpointed(batch.select(*existing.columns))  # read three times below
    assert_unique_keys(batch, keys)
    merged = merge_by_key(existing, batch, keys)
    write_keyed_table(merged, out_path, keys, format=format, **options)
    return read_keyed_table(spark, out_path, format, **options)
