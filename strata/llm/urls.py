"""URL filters: lists of allowed and blocked sites and paths in Bloom filter cascades.

The first level of a cascade is a Bloom filter of the listed keys, the second one of the
unlisted keys that the first lets through by mistake, the third one of listed keys that the
second lets through, and so on until a level makes no mistake. As the levels are built over
every key that the corpus can ask for, membership is exact for all of them, and pages are
tested against a few megabytes of bits without a join.

A page asks for the ends of its host together with the beginnings of its path, in the few
shapes (number of host labels, length of path) that the lists have, and for its whole address.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpointed, read_table

BITS_PER_KEY = 8
HASHES = 4
MAX_FILTER_BYTES = 256 << 20
#: Shapes of keys that the lists may have; every page is tested in each.
MAX_SHAPES = 1000


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"),
         Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"),
         Rule("block", "net", "/fr/")]
#: Addresses whose pages all have fewer visible characters are not worth another visit.
LEAST_VISIBLE = 500
BLOCKED_SITES = ["cheap-pills.example.com", "spam-farm.example.org"]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host, up to a query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _positions(one: np.ndarray, two: np.ndarray, level: int, bits: int) -> np.ndarray:
    """``HASHES`` bit positions a key, from its two hashes and the level."""
    mixed = (one ^ np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    steps = np.arange(HASHES, dtype=np.uint64)[:, None]
    return (mixed + steps * (two | np.uint64(1))) % np.uint64(bits)


def _passes(filled: np.ndarray, one: np.ndarray, two: np.ndarray, level: int) -> np.ndarray:
    at = _positions(one, two, level, 64 * len(filled))
    return ((filled[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def _hashes(*columns: pa.Array | pd.Series) -> list[np.ndarray]:
    return [c.to_numpy().astype(np.int64).view(np.uint64) for c in columns]


def _fill(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """The bits of a filter for ``keys``: each task sets its own words, Spark joins them."""
    words = max(1, -(-count * BITS_PER_KEY // 64))
    if 8 * words > MAX_FILTER_BYTES:
        raise ValueError(f"{count} keys need a filter of over {MAX_FILTER_BYTES} bytes")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _positions(*_hashes(*batch.columns), level, 64 * words).ravel()
            order = np.argsort(at)
            word, first = np.unique(at[order] >> np.uint64(6), return_index=True)
            if len(word):
                mask = np.bitwise_or.reduceat(np.uint64(1) << (at[order] & np.uint64(63)), first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(mask.view(np.int64))],
                    names=["word", "mask"])

    made = (keys.select("one", "two").mapInArrow(mark, "word long, mask long")
            .groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow())
    filled = np.zeros(words, np.uint64)
    filled[made["word"].to_numpy()] = made["mask"].to_numpy().view(np.uint64)
    return filled


def _test(levels: list[np.ndarray], spark: SparkSession):
    """A column function of lists of keys, given by their two hashes: which are listed?"""
    shared = spark.sparkContext.broadcast(levels)

    @F.pandas_udf("array<boolean>")
    def listed(one: pd.Series, two: pd.Series) -> pd.Series:
        ends = np.cumsum([0, *map(len, one)])
        a, b = _hashes(*(pd.Series(np.concatenate([np.zeros(0, np.int64), *x])) for x in (one, two)))
        answer = np.full(len(a), len(shared.value) % 2 == 1)
        open_ = np.ones(len(a), bool)
        for level, filled in enumerate(shared.value):
            stops = open_ & ~_passes(filled, a, b, level)
            answer[stops] = level % 2 == 1
            open_ &= ~stops
        return pd.Series([answer[i:j] for i, j in zip(ends, ends[1:])])

    return listed


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("one"), F.xxhash64(key, F.lit("second")).alias("two")]


def _all_hashed(keys: Column) -> list[Column]:
    return [F.transform(keys, lambda k: _hashed(k)[0]), F.transform(keys, lambda k: _hashed(k)[1])]


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """The levels for distinct ``key`` values, each ``listed`` or not. No listed key: none.

    Each level's filter has a size bound (``MAX_FILTER_BYTES``) and is refused beyond it.
    """
    keys = checkpointed(keys.select(*_hashed(F.col("key")), "listed"))
    inside, outside = keys.where("listed"), keys.where("not listed")
    levels: list[np.ndarray] = []
    while count := inside.count():
        levels.append(_fill(inside, len(levels), count))
        only = _test_level(levels[-1], len(levels) - 1, keys.sparkSession)
        inside, outside = checkpointed(outside.where(only("one", "two"))), inside
    return levels


def _test_level(filled: np.ndarray, level: int, spark: SparkSession):
    shared = spark.sparkContext.broadcast(filled)

    @F.pandas_udf("boolean")
    def passes(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series(_passes(shared.value, *_hashes(one, two), level))

    return passes


def url_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """What a page may be listed under: for each shape, the last labels of its host with the
    first characters of its path. A shape that asks for more than there is gives no key."""
    keys = F.array(*[
        F.when((F.size(F.split(host, r"\.")) >= labels) & (F.length(path) >= length),
               F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))
        for labels, length in shapes]) if shapes else F.array().cast("array<string>")
    return F.array_compact(keys)


def listed_entries(spark: SparkSession, rules: list[Rule], sites: DataFrame) -> DataFrame:
    """Distinct ``(key, verdict, labels, length)`` of the rules and of the blocked sites."""
    ruled = spark.createDataFrame(rules, "verdict string, host string, path string")
    both = ruled.unionByName(sites.where("site is not null").select(
        F.lit("block").alias("verdict"), F.col("site").alias("host"), F.lit("").alias("path")))
    return both.select(F.concat("host", "path").alias("key"), "verdict",
                       F.size(F.split("host", r"\.")).alias("labels"),
                       F.length("path").alias("length")).distinct()


def thin_addresses(pages: DataFrame, url: str = "url", html: str = "html",
                   least: int = LEAST_VISIBLE) -> DataFrame:
    """The distinct ``address`` (host and path) of pages that were almost empty each time they were
    read: tags, scripts and styles left out and white space taken together, none of them has
    ``least`` characters. A null page is empty; one without a host is not listed."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    visible = F.length(F.trim(F.regexp_replace(bare, r"\s+", " ")))
    host = url_host(F.col(url))
    return pages.select(host.alias("host"), F.concat(host, url_path(F.col(url))).alias("address"),
                        F.coalesce(visible, F.lit(0)).alias("visible")) \
        .where("host <> ''").groupBy("address").agg(F.max("visible").alias("visible")) \
        .where(F.col("visible") < least).select("address")


def _whole(address: Column) -> Column:
    """The key of a whole address: no host or path has a ``#``."""
    return F.concat(address, F.lit("#"))


def filter_urls(pages: DataFrame, sites: DataFrame, rules: list[Rule] = RULES,
                url: str = "url", addresses: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The longest fitting rule decides (``rule`` is its host and path, the path beginning with
    a slash; of equally long ones that with the longer host). Without one, a page is blocked
    if its host is on the list of ``sites`` (``site``) or below one of them, or if its host and
    path are on that of ``addresses`` (``address``). A null url, or one without ``://``, has an empty host and path and is allowed.
    """
    spark = pages.sparkSession
    made = ["host", "path", "rule", "verdict"]
    rest = [c for c in pages.columns if c not in made]
    split = pages.select(*rest, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    entries = checkpointed(listed_entries(spark, rules, sites))
    shapes = [tuple(r) for r in entries.select("labels", "length").distinct().limit(MAX_SHAPES + 1).collect()]
    if len(shapes) > MAX_SHAPES:
        raise ValueError(f"the lists have more than {MAX_SHAPES} shapes of keys")
    keys = url_keys(F.col("host"), F.col("path"), sorted(shapes))
    listed = entries.select("key", "verdict")
    if addresses is not None:
        keys = F.array_append(keys, _whole(F.concat("host", "path")))
        listed = listed.union(addresses.where("address is not null")
                              .select(_whole(F.col("address")), F.lit("block")))
    verdicts = listed.groupBy("key").agg(F.bool_or(F.col("verdict") == "allow").alias("allow"),
                                          F.bool_or(F.col("verdict") == "block").alias("block"))
    universe = checkpointed(split.select(F.explode(keys).alias("key")).distinct()
                            .join(verdicts, "key", "left").na.fill(False))
    allowed, blocked = (_test(build_cascade(universe.select("key", F.col(v).alias("listed"))), spark)
                        for v in ("allow", "block"))
    tested = split.withColumn("_keys", keys).select(
        "*", allowed(*_all_hashed(F.col("_keys"))).alias("_allow"),
        blocked(*_all_hashed(F.col("_keys"))).alias("_block"))
    hits = F.filter(F.arrays_zip("_keys", "_allow", "_block"), lambda k: k["_allow"] | k["_block"])
    best = F.array_max(F.transform(hits, lambda k: F.struct(
        (F.contains(k["_keys"], F.lit("/")) & ~F.endswith(k["_keys"], F.lit("#"))).alias("ruled"), F.length(k["_keys"]).alias("long"),
        F.instr(k["_keys"], "/").alias("host"), k["_keys"].alias("key"), k["_block"].alias("block"))))
    return tested.withColumn("_best", best).select(
        *rest, "host", "path", F.when(F.col("_best.ruled"), F.col("_best.key")).alias("rule"),
        F.when(F.col("_best.block"), "block").otherwise("allow").alias("verdict"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all pages by the default rules, the blocked sites and the addresses whose
    stored pages are almost empty."""
    sites = spark.createDataFrame([(s,) for s in BLOCKED_SITES], "site string")
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages.select("page_id", "url"), sites, addresses=thin_addresses(pages)).drop("url")
