"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every document gets a 64-bit fingerprint of its word shingles. For each distinct
fingerprint the Hamming distances to many reference fingerprints are computed once. By the
triangle inequality two fingerprints within ``k`` bits differ by at most ``k`` in each of
these coordinates, so pairs with a larger coordinate difference are discarded, and only
survivors are verified bit by bit. The pairs to look at share at least two of ``k + 2``
blocks of bits, as any two fingerprints within ``k`` bits do, so no pair is missed and no
group of all documents is ever paired. Both tests run inside the join.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import add_columns
from strata.llm.components import connected_components
from strata.llm.shingles import shingle_hashes
from strata.session import checkpointed, read_table

PIVOTS = 16
#: Shingles whose bits are counted at once.
CHUNK = 1 << 15


def _fingerprint(text: bytes | None, width: int) -> int:
    ones, size = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, width):
        size += len(hashes)
        for k in range(0, len(hashes), CHUNK):
            bits = np.unpackbits(hashes[k:k + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > size, bitorder="little").view(np.int64)[0])


def add_fingerprint(df: DataFrame, text: str = "text", width: int = 3,
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``fp``: bit i is 1 if bit i is set in over half of the XXH64 hashes (seed 42) of
    the text's ``width``-word shingles, repeats included. Fewer words make one shingle; a
    text without words, or null, has fingerprint 0."""
    def start():
        return lambda values: [pa.array(
            [_fingerprint(t, width) for t in values.cast(pa.binary()).to_pylist()], pa.int64())]

    return add_columns(df, text, "fp long", start, keep)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of the distinct values in ``fp`` that differ in at most
    ``max_distance`` bits; a pair may come several times."""
    edges = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    pivots = [_signed(xxhash.xxh64_intdigest(f"reference {i}")) for i in range(PIVOTS)]
    table = fingerprints.select(
        "fp", *[F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).cast("byte").alias(f"d{i}")
                for i, p in enumerate(pivots)],
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("band"),
                     F.col("fp").bitwiseAND(F.lit(_signed(x | y))).alias("bits"))
            for i, (x, y) in enumerate(combinations(blocks, 2))])).alias("key"))
    table = table.select("*", "key.band", "key.bits").drop("key")
    a, b = table.alias("a"), table.alias("b")
    apart = F.greatest(*[F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) for i in range(PIVOTS)])
    return a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bits") == F.col("b.bits"))
                  & (F.col("a.fp") < F.col("b.fp")) & (apart <= max_distance)
                  & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_distance)
                  ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def label_near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id",
                          keep: tuple[str, ...] = ("doc_id",), width: int = 3,
                          max_distance: int = 2) -> DataFrame:
    """The columns ``keep`` of every row with its fingerprint ``fp``, the ``label`` of its group
    (a fingerprint in it) and the group's smallest ``key`` as ``component_id``."""
    rows = checkpointed(add_fingerprint(df, text, width, keep=[*keep]))
    distinct = checkpointed(rows.groupBy("fp").agg(F.min(key).alias("least")))
    labels = connected_components(close_pairs(distinct, max_distance))
    named = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left") \
        .withColumn("label", F.coalesce("label", "fp"))
    groups = checkpointed(named.join(
        named.groupBy("label").agg(F.min("least").alias("component_id")), "label")
        .select("fp", "label", "component_id"))
    return rows.join(groups, "fp").select(*keep, "fp", "label", "component_id")


def group_near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id",
                          width: int = 3, max_distance: int = 2) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``df``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest key reachable by links, the row's own included. Rows
    with a null key link like others but name no group (null if a group has no other).
    Repeated rows stay.
    """
    return label_near_duplicates(df, text, key, (key,), width, max_distance).select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents (3-word shingles, 2 bits)."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
