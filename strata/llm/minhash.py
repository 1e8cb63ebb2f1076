"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has ``CHUNKS`` chunks of ``WIDTH`` 16-bit MinHash values. By the pigeonhole principle,
two signatures that differ in fewer than ``2 * CHUNKS`` values have a chunk with at most one
difference. Each chunk is therefore indexed once for every value that may be wrong, by its other
values, and all such pairs meet under an equal key. At a similarity of 0.8 a pair is missed with
a chance of about 2 in 100,000, and less above. Links are confirmed on the full sets.

Equal sets are one node. Where many documents share keys, they are not all paired: each first
meets the hub of its key, the one with the fewest shingles of its own, and those then in one group
need not meet any more. Documents of different groups meet under their rarest shingles only: two
similar sets have one in common among the few that either can miss, so no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import add_columns
from strata.llm.components import connected_components
from strata.llm.shingles import shingle_hashes
from strata.session import checkpointed, read_table

CHUNKS = 8
WIDTH = 5
VALUES = CHUNKS * WIDTH
#: Signatures that differ in more values are not compared: with a similarity of 0.8, one in
#: 50,000 pairs does.
MOST_DIFFERENT = 19
#: Hashes that are mixed at once.
TOGETHER = 1 << 14
_MIX = np.array([[xxhash.xxh64_intdigest(f"{kind} {i}") for i in range(VALUES)] for kind in ("xor", "times")],
                np.uint64)[:, :, None] | np.uint64(1)
KEY = ["chunk", "bits"]
#: Pairs of different groups under equal keys for each row of the index, on average; where there
#: are more, other hubs are tried.
PAIRS = 128
#: Hubs are tried again only if they linked at least one in so many of the pairs that met.
WORTHWHILE = 20


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    parts = [np.unique(part) for part in shingle_hashes(text, width)]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _signature(hashes: np.ndarray) -> np.ndarray:
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(hashes), TOGETHER):
        least = np.minimum(least, ((hashes[k:k + TOGETHER] ^ _MIX[0]) * _MIX[1]).min(axis=1))
    return (least & np.uint64(0xFFFF)).astype(np.uint16)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.concatenate([np.zeros(0, kind.to_pandas_dtype()), *rows])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))


def add_signatures(df: DataFrame, text: str, width: int, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``n_shingles``, the size of the text's set of shingles, ``node``,
    a hash of the set (null if it is empty), and its ``signature``."""
    def start():
        def compute(values: pa.Array) -> list[pa.Array]:
            sets = [shingle_set(t.as_py(), width) for t in values.cast(pa.binary())]
            return [pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(np.uint64(xxhash.xxh64_intdigest(s.tobytes())).astype(np.int64)) if len(s) else None
                              for s in sets], pa.int64()),
                    _lists([_signature(s).view(np.int16) if len(s) else np.zeros(0, np.int16) for s in sets], pa.int16())]

        return compute

    return add_columns(df, text, "n_shingles long, node long, signature array<short>", start, keep)


def _index(nodes: DataFrame) -> DataFrame:
    """``(chunk, bits, node)``: every chunk of a signature without each of its values in turn.
    The number of the chunk also tells which value is left out."""
    def bits(chunk: int, wrong: int) -> Column:
        packed = F.lit(0).cast("long")
        for i in range(WIDTH):
            if i != wrong:
                value = F.get("signature", F.lit(chunk * WIDTH + i)).cast("long").bitwiseAND(F.lit(0xFFFF))
                packed = F.shiftleft(packed, 16).bitwiseOR(value)
        return packed

    return nodes.select("node", F.posexplode(F.array(
        *[bits(c, w) for c in range(CHUNKS) for w in range(WIDTH)])).alias(*KEY))


class _Sets:
    """Tells which pairs of nodes are similar enough."""

    def __init__(self, nodes: DataFrame, sets: DataFrame, percent: int):
        self.nodes, self.sets, self.percent = nodes.select("node", "n_shingles", "signature"), sets, percent

    def _with(self, pairs: DataFrame, table: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("node").alias(side), *[
                F.col(c).alias(f"{c}_{side}") for c in table.columns if c != "node"]), side)
        return pairs

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """The linked ones of the pairs ``(a, b)``, by size and signature, then by full sets."""
        a, b = F.col("n_shingles_a"), F.col("n_shingles_b")
        apart = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x != y), lambda x: x))
        likely = self._with(pairs.distinct(), self.nodes) \
            .where((100 * F.least(a, b) >= self.percent * F.greatest(a, b)) & (apart <= MOST_DIFFERENT)) \
            .select("a", "b", (a + b).alias("sizes"))
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return checkpointed(self._with(likely, self.sets.drop("size")).where(
            100 * common >= self.percent * (F.col("sizes") - common)).select("a", "b"))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _between_groups(rows: DataFrame) -> DataFrame:
    """The keys of ``rows`` under which several groups meet, with the ``main`` group, the smallest
    label, which is likely that of the largest, and the ``size`` of the key."""
    return rows.groupBy(*KEY).agg(F.min("label").alias("main"), F.max("label").alias("hi"),
                                  F.count("*").alias("size")).where("main < hi").drop("hi")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``(shingle, node, size, rest)``: the rarest shingles of every set that several sets have.

    Shingles are ordered from the rarest to the most frequent; ``rest`` counts the set's shared
    ones from this on. What two sets have in common lies in both from their first common shingle
    on, so rows with too small a rest are left out, and sets that can be similar to none with them.
    """
    each = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = each.join(often, "shingle").groupBy("node", "size") \
        .agg(F.count("*").alias("all"), F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    return checkpointed(
        shared.select("node", "size", "all", F.posexplode("shared").alias("at", "one"))
        .select("one.shingle", "node", "size", (F.col("all") - F.col("at")).alias("rest"))
        .where(100 * F.col("rest") >= percent * F.col("size")))


def _rare_pairs(rare: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes with different labels that may be similar: those with enough
    shared shingles from a common one on."""
    first = checkpointed(rare.join(groups, "node"))
    # Of two nodes with different labels, one has not the main label of their shingle.
    mains = first.groupBy("shingle").agg(F.min("label").alias("main"), F.max("label").alias("hi")).where("main < hi")
    a, b = first.join(mains, "shingle").where("label != main").alias("a"), first.alias("b")
    return a.join(b, "shingle").where(
        (F.col("a.label") != F.col("b.label"))
        & ((F.col("b.label") == F.col("a.main")) | (F.col("a.node") < F.col("b.node")))
        & ((100 + percent) * F.least("a.rest", "b.rest") >= percent * (F.col("a.size") + F.col("b.size")))
    ).select(*_pair("a.node", "b.node"))


def _find_links(members: DataFrame, sets: _Sets) -> DataFrame:
    """Links that join all nodes which similar pairs under any key of ``members`` join."""
    links = members.sparkSession.createDataFrame([], "a long, b long")
    rare = _rare_shingles(sets.sets, sets.percent)
    shares = rare.groupBy("node").agg((F.max("rest") / F.max("size")).alias("share"))
    rows = checkpointed(members.join(shares, "node").withColumn("label", F.col("node")))
    total, turn = rows.count(), 0
    while True:
        order = F.xxhash64("node", F.lit(turn)) if turn else F.col("share")
        hubs = rows.groupBy(*KEY).agg(F.max(F.struct(order.alias("order"), "node", "label")).alias("hub"))
        met = checkpointed(rows.join(hubs, KEY).where("label != hub.label")
                           .select(*_pair("node", "hub.node")).distinct())
        found = sets.confirm(met)
        links = checkpointed(links.union(found))
        rows = checkpointed(rows.drop("label").join(connected_components(links), "node", "left")
                            .withColumn("label", F.coalesce("label", "node")))
        mixed = rows.join(_between_groups(rows), KEY)
        work = mixed.where("label != main").agg(F.sum("size")).first()[0] or 0
        if work <= PAIRS * total or WORTHWHILE * found.count() < met.count():
            break
        turn += 1
    if not work:
        return links
    groups = checkpointed(mixed.select("node", "label").distinct())
    return links.union(sets.confirm(_rare_pairs(rare, groups, sets.percent)))


def group_similar(df: DataFrame, text: str = "text", key: str = "doc_id", width: int = 2,
                  percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row of ``df``.

    A document's set holds its distinct ``width``-word shingles, or all its words if they are
    fewer. Documents are linked if their sets' intersection is at least ``percent`` of their
    union (80 or more); ``component_id`` is the smallest key reachable by links, the row's own
    included, and ``kept`` tells whether it is the row's own. A document without words, or a null
    text, is linked with nothing. Rows with a null key link like others but name no group (null if
    a group has no other; they are then kept). Repeated rows stay.
    """
    known = df.select(key, text, F.xxhash64(text).alias("_content"))
    rows = checkpointed(add_signatures(known, text, width, [key, "_content"]))
    nodes = checkpointed(rows.where("node is not null").dropDuplicates(["node"]).drop(key))
    index = _index(nodes)
    shared = index.groupBy(*KEY).agg(F.count("*").alias("n")).where("n > 1").select(*KEY)
    members = checkpointed(index.join(shared, KEY).select(*KEY, "node"))
    asked = nodes.join(members.select("node").distinct(), "node").select("node", "_content")
    texts = known.select("_content", text).dropDuplicates(["_content"]).join(asked, "_content")

    def start():
        def compute(values: pa.Array) -> list[pa.Array]:
            made = [shingle_set(t.as_py(), width).view(np.int64) for t in values.cast(pa.binary())]
            return [pa.array([len(s) for s in made], pa.int64()), _lists(made, pa.int64())]

        return compute

    sets = checkpointed(add_columns(texts, text, "size long, shingles array<long>", start, ["node"]))
    labels = connected_components(_find_links(members, _Sets(nodes, sets, percent)))
    least = rows.where("node is not null").groupBy("node").agg(F.min(key).alias("least")) \
        .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = checkpointed(least.select("node", "label").join(
        least.groupBy("label").agg(F.min("least").alias("component_id")), "label").drop("label"))
    own = F.when(F.col("node").isNull(), F.col(key)).otherwise(F.col("component_id"))
    return rows.join(groups, "node", "left").select(key, "n_shingles", own.alias("component_id")) \
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents (2-word shingles, similarity 0.8)."""
    return group_similar(read_table(spark, data_dir, "documents"))
