"""Mix sources to target weights by entropy balancing.

Documents get rates, their expected numbers of copies, that stay as close to 1 as possible
(in relative entropy) while the words of each source sum up to its target. The solution is
an exponential tilt, ``rate = exp(tilt * size / mean size)``, never above a bound; the tilts
solve a convex dual problem by Newton steps. The sums that a step needs come from a table of
document sizes per source, far smaller than the corpus. Rates are then rounded into copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpointed, read_table

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Sources a mixture may have; their sums are kept on the driver.
MAX_SOURCES = 100_000
#: Rows of equal source and size are ranked in groups of about so many, while the number of
#: groups stays within its bound.
RANKED = 64
MAX_GROUPS = 4096


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    spaced = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    return F.when(F.length(spaced) > 0, F.length(spaced) - F.length(F.replace(spaced, F.lit(" "))) + 1) \
        .otherwise(0).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Iterable[int] = WEIGHTS,
                   bound: float = MAX_COPIES) -> dict[str | None, float]:
    """Share the sum of all sizes by weight. Sources take the weights in turn, by code point
    with null last; what exceeds ``bound`` times a source's size goes to the others."""
    weights = list(weights)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    free, left = set(order), float(sum(sizes.values()))
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= bound * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        targets |= {s: float(bound * sizes[s]) for s in full}
        left = max(0.0, left - sum(bound * sizes[s] for s in full))
        free -= full
    return targets


def _rate(tilt: Column, size: Column, mean: Column, bound: float) -> Column:
    return F.exp(F.least(tilt * size / mean, F.lit(math.log(bound))))


def solve_tilts(bins: DataFrame, sources: dict[int, tuple[float, float]], bound: float,
                tolerance: float = 1e-4, steps: int = 60) -> dict[int, float]:
    """Tilts by source number for ``bins`` ``(source, size, n)`` and ``sources``, their mean
    size and target. Newton steps that leave the bracket around a solution are halved."""
    tilts = dict.fromkeys(sources, 0.0)
    low, high = dict.fromkeys(sources, -math.inf), dict.fromkeys(sources, math.inf)
    open_ = set(sources)
    spark = bins.sparkSession
    for _ in range(steps):
        if not open_:
            break
        now = spark.createDataFrame([(s, tilts[s], sources[s][0]) for s in open_],
                                    "source int, tilt double, mean double")
        words = F.col("n") * F.col("size") * _rate(F.col("tilt"), F.col("size"), F.col("mean"), bound)
        inner = F.col("tilt") * F.col("size") / F.col("mean") < math.log(bound)
        sums = bins.join(F.broadcast(now), "source").groupBy("source").agg(
            F.sum(words), F.sum(F.when(inner, words * F.col("size") / F.col("mean")).otherwise(0.0)))
        for s, total, slope in sums.collect():
            target = sources[s][1]
            if abs(total - target) <= tolerance * target:
                open_.discard(s)
                continue
            (low if total < target else high)[s] = tilts[s]
            step = tilts[s] + (target - total) / slope if slope > 0 else math.inf
            if not low[s] < step < high[s]:
                a = low[s] if math.isfinite(low[s]) else 2 * min(high[s], 0.0) - 1
                b = high[s] if math.isfinite(high[s]) else 2 * max(low[s], 0.0) + 1
                step = (a + b) / 2 if math.isfinite(low[s]) and math.isfinite(high[s]) else \
                    (b if math.isfinite(low[s]) else a)
            tilts[s] = step
    return tilts


def _round_source(bins: pd.DataFrame) -> pd.DataFrame:
    """Copies for each size of a source: from the longest texts down, each size takes the
    number that brings the words so far closest to what the rates ask for."""
    bins = bins.sort_values("size", ascending=False)
    owed, copies = 0.0, []
    for size, n, rate, most in bins[["size", "n", "rate", "most"]].itertuples(index=False):
        owed += size * n * rate
        copies.append(int(np.clip(round(owed / size), 0, most * n)))
        owed -= copies[-1] * size
    return bins.assign(copies=copies)[["source", "size", "n", "copies"]]


def mix_sources(df: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: Iterable[int] = WEIGHTS, bound: int = MAX_COPIES) -> DataFrame:
    """``(key, size, source_size, target, copies)`` for every row: its words, the words and
    target of its source, and how often the mix takes it (0 to ``bound``).

    Which of several texts of equal size get an extra copy follows from a hash of ``key``, so
    reruns agree. A null text has no words and a source without words takes none; null is a
    source of its own.
    """
    rows = checkpointed(df.select(F.col(key).alias("key"), F.col(source).alias("name"),
                                  count_words(F.col(text)).alias("size"), F.xxhash64(key).alias("draw")))
    totals = rows.groupBy("name").agg(F.sum("size"), F.count_if(F.col("size") > 0)) \
        .limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    targets = source_targets({name: size for name, size, _ in totals}, weights, bound)
    spark = df.sparkSession
    known = spark.createDataFrame(
        [(i, name, size, targets[name]) for i, (name, size, _) in enumerate(totals)],
        "source int, called string, source_size long, target double")
    bins = checkpointed(rows.groupBy("name", "size").agg(F.count("*").alias("n"))
                        .join(F.broadcast(known), F.col("name").eqNullSafe(F.col("called")))
                        .select("source", "size", "n"))
    full = {i: targets[name] >= bound * size for i, (name, size, _) in enumerate(totals)}
    tilts = solve_tilts(bins.where("size > 0"),
                        {i: (size / n, targets[name]) for i, (name, size, n) in enumerate(totals)
                         if size and not full[i]}, bound)
    tilted = spark.createDataFrame(
        [(i, tilts.get(i, math.inf), size / max(1, n)) for i, (_, size, n) in enumerate(totals)],
        "source int, tilt double, mean double")
    rates = bins.where("size > 0").join(F.broadcast(tilted), "source").select(
        "source", "size", "n", F.lit(bound).alias("most"),
        _rate(F.col("tilt"), F.col("size"), F.col("mean"), bound).alias("rate"))
    taken = checkpointed(rates.groupBy("source").applyInPandas(
        _round_source, "source int, size long, n long, copies long"))
    groups = F.least(F.ceil(F.col("n") / RANKED), F.lit(MAX_GROUPS))
    # Stored before it is dealt by group, so that a common size need not stay in one task.
    placed = checkpointed(
        rows.join(F.broadcast(known), F.col("name").eqNullSafe(F.col("called")))
        .join(taken, ["source", "size"], "left").drop("name", "called")
        .withColumn("group", F.floor(F.pmod("draw", F.lit(1 << 20)) * groups / (1 << 20))))
    # A text's rank among all of its size is its place in its group after the earlier groups.
    earlier = Window.partitionBy("source", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.where(F.col("n") > RANKED).groupBy("source", "size", "group").agg(F.count("*").alias("of")) \
        .select("source", "size", "group", F.sum("of").over(earlier).alias("before"))
    place = F.row_number().over(Window.partitionBy("source", "size", "group").orderBy("draw", "key"))
    return placed.withColumn("place", place).join(before, ["source", "size", "group"], "left") \
        .select(F.col("key").alias(key), "size", "source_size", "target", F.coalesce(
            F.floor(F.col("copies") / F.col("n"))
            + (F.col("place") + F.coalesce("before", F.lit(0)) <= F.col("copies") % F.col("n")).cast("long"),
            F.lit(0)).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
