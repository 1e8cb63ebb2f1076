"""Reproducible shuffle into shards by a Feistel permutation of global row numbers.

Rows are numbered from 0 to N - 1 by a hash of their key, and a keyed permutation moves each
number to another. Its network works on pairs ``(left, right)`` that cover slightly more
than N numbers; a result outside is permuted again until it falls inside (cycle walking).
The permuted number gives the shard and the slot in it, so either can be computed from a row
number alone, shard sizes differ by at most one, and texts are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import read_table

SHARDS = 40
SEED = 7
ROUNDS = 4
#: Buckets in which rows are numbered side by side.
BUCKETS = 4096
#: Walks outside the range that are followed. Fewer than sqrt(N) + 1 numbers lie outside, so
#: this suffices for every N up to 4,096, and beyond it a longer walk has odds below 1e-100.
WALKS = 64


def _network(number: Column, rows: Column, seed: int) -> Column:
    """One pass through the network: a permutation of the numbers below ``a * b``."""
    a = F.ceil(F.sqrt(rows.cast("double")))
    b = F.floor((rows + a - 1) / a)
    left, right = F.floor(number / b), F.pmod(number, b)
    for i in range(0, ROUNDS, 2):
        left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), a), a)
        right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i + 1)), b), b)
    return left * b + right


def permuted(number: Column, rows: Column, seed: int = SEED) -> Column:
    """Where the row ``number`` of ``rows`` rows goes (0 to rows - 1)."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), _network(number, rows, seed),
                       lambda at, _: F.when(at < rows, at).otherwise(_network(at, rows, seed)))


def number_rows(df: DataFrame, key: str) -> DataFrame:
    """Add ``number``, from 0 by the hash of ``key`` (then by all columns), and ``rows``."""
    hashed = df.withColumn("hash", F.xxhash64(key)) \
        .withColumn("bucket", F.pmod("hash", F.lit(BUCKETS)))
    counts = hashed.groupBy("bucket").agg(F.count("*").alias("n"))
    before = counts.select(
        "bucket", F.sum("n").over(Window.orderBy("bucket")).alias("upto"), "n",
        F.sum("n").over(Window.partitionBy(F.lit(0))).alias("rows"))
    inside = F.row_number().over(Window.partitionBy("bucket").orderBy("hash", *df.columns))
    return hashed.withColumn("inside", inside).join(F.broadcast(before), "bucket") \
        .withColumn("number", F.col("upto") - F.col("n") + F.col("inside") - 1) \
        .select(*df.columns, "number", "rows")


def shard_rows(df: DataFrame, key: str = "doc_id", shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    The same rows and seed give the same places whatever the partitioning. ``df`` should hold
    only what is needed beside the key, as its columns are sorted along. Rows with equal or
    null keys are told apart by their other columns; wholly equal rows take their places in
    any order.
    """
    rest = df.select(*[c for c in df.columns if c not in ("number", "rows", "shard", "slot")])
    placed = number_rows(rest, key).withColumn("at", permuted(F.col("number"), F.col("rows"), seed))
    return placed.select(*rest.columns, F.pmod("at", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("at") / shards).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size (UTF-8 bytes and 16 more) and the
    CRC-32 of its text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shard_rows(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                                   "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
