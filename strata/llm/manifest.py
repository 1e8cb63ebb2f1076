"""Merkle manifest of a table: one root for all rows, and a proof for each.

Rows are hashed to leaves, which form one tree per group; the groups' roots form a last tree.
Every ``FANOUT`` consecutive nodes are hashed to the next one, the last run with what is left.
Leaves are numbered by a range partitioning, so that a group of any size is spread out, and cut
into aligned blocks of ``FANOUT ** levels``. Each block is hashed in one task; above, the blocks
exchange roots as in a butterfly network: in every round a block meets those blocks that stand
at its own place in the neighbouring subtrees, takes over their roots, and works out the next
ancestor itself. After the last round each block knows all its ancestors' siblings, so that no
pass from the root down is needed. A round moves one short row per block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import checkpointed

FANOUT = 3
#: Levels of the tree that are hashed within one block.
LEVELS = 7


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 (lower-case hex) of the columns' texts, each after its length in UTF-8 bytes and a
    colon; a null is ``-``. Different rows have different inputs."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that follows from a leaf and its proof: at every level the digests of the
    siblings before it and behind it, put together."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf,
                       lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _numbered(leaves: DataFrame, order: list[str], levels: int) -> DataFrame:
    """Add ``number``, the place of a row in its ``group`` from 0, its ``block``, and ``rows``, the
    group's size."""
    laid = checkpointed(
        leaves.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
        .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    runs = laid.groupBy("group", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    group = Window.partitionBy("group")
    upto = F.sum("n").over(group.orderBy("part"))
    places = runs.select("group", "part", (upto - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(group).alias("rows"))
    return laid.join(places, ["group", "part"]) \
        .withColumn("number", F.col("row") + F.col("shift")).drop("part", "row", "shift") \
        .withColumn("block", F.floor(F.col("number") / FANOUT ** levels))


def _tree(nodes: list[str], rows: int, levels: int) -> list[list[str]]:
    """The levels of one block, leaves first; a group within one block ends with its root."""
    made = [nodes]
    while len(made) <= levels and (len(made[-1]) > 1 or rows > FANOUT ** levels):
        last = made[-1]
        made.append([hashlib.sha256("".join(last[i:i + FANOUT]).encode()).hexdigest()
                     for i in range(0, len(last), FANOUT)])
    return made


def _in_order(block: pa.Table) -> pa.Table:
    return block.take(np.argsort(block["number"].to_numpy(), kind="stable"))


def _upper_proofs(numbered: DataFrame, levels: int) -> DataFrame:
    """``(group, block, node, before, after)``: for every block the root of its group, and the
    siblings of the block's root and of its ancestors."""
    def block_root(block: pa.Table) -> pa.Table:
        rows = block["rows"][0].as_py()
        root = _tree(_in_order(block)["leaf"].to_pylist(), rows, levels)[-1][0]
        return pa.table({"group": block["group"][:1], "block": block["block"][:1],
                         "blocks": pa.array([-(-rows // FANOUT ** levels)], pa.int64()), "node": [root]})

    none = F.array().cast("array<string>")
    state = checkpointed(
        numbered.select("group", "block", "number", "rows", "leaf").groupBy("group", "block")
        .applyInArrow(block_root, "group string, block long, blocks long, node string")
        .select("*", none.alias("before"), none.alias("after")))
    most = state.agg(F.max("blocks")).first()[0] or 0
    width = 1  # blocks under each node of this level
    while width < most:
        place = F.floor(F.col("block") / width)
        state = state.withColumns({"lane": F.col("block") % width, "digit": place % FANOUT,
                                   "parent": F.floor(place / FANOUT)})
        # The last block stands in for those that its subtree lacks.
        upto = F.when(F.col("block") == F.col("blocks") - 1, width - 1).otherwise(F.col("lane"))
        met = state.where(F.col("blocks") > width).select(
            "group", "parent", F.explode(F.sequence("lane", upto)).alias("lane"), F.struct("digit", "node").alias("one")) \
            .groupBy("group", "parent", "lane").agg(F.sort_array(F.collect_list("one")).alias("run"))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("run", keep), lambda one: one["node"]), "")

        swapped = F.col("run").isNotNull()
        state = checkpointed(state.join(met, ["group", "parent", "lane"], "left").select(
            "group", "block", "blocks",
            F.when(swapped, F.sha2(joined(lambda one: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
            *[F.when(swapped, F.concat(name, F.array(joined(keep)))).otherwise(F.col(name)).alias(name)
              for name, keep in (("before", lambda one: one["digit"] < F.col("digit")),
                                 ("after", lambda one: one["digit"] > F.col("digit")))]))
        width *= FANOUT
    return state.drop("blocks")


def _with_proofs(numbered: DataFrame, upper: DataFrame, levels: int) -> DataFrame:
    """The rows of ``numbered`` with their whole proofs and the columns of their block's row in
    ``upper``."""
    own = [c for c in numbered.columns if c not in ("group", "block", "number", "rows")]
    added = [c for c in upper.columns if c not in ("group", "block", "before", "after")]
    schema = StructType([numbered.schema[c] for c in ["group", *own]] + [upper.schema[c] for c in added]
                        + StructType.fromDDL("before array<string>, after array<string>").fields)

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = _in_order(block)
        tree = _tree(block["leaf"].to_pylist(), block["rows"][0].as_py(), levels)[:-1]
        proofs: dict[str, list] = {"before": [], "after": []}
        top = {name: above[name][0].as_py() for name in proofs}
        for i in range(len(block)):
            before, after = [], []
            for nodes in tree:
                start = i - i % FANOUT
                before.append("".join(nodes[start:i]))
                after.append("".join(nodes[i + 1:start + FANOUT]))
                i //= FANOUT
            proofs["before"].append(before + top["before"])
            proofs["after"].append(after + top["after"])
        made = block.select(["group", *own])
        for name in added:
            made = made.append_column(name, pa.array([above[name][0].as_py()] * len(block), pa.string()))
        for name, proof in proofs.items():
            made = made.append_column(name, pa.array(proof, pa.list_(pa.string())))
        return made

    return numbered.groupBy("group", "block").cogroup(upper.groupBy("group", "block")) \
        .applyInArrow(prove, schema)


def build_manifest(df: DataFrame, fields: list[str], group: str, order: str,
                   keep: list[str] | None = None, levels: int = LEVELS) -> DataFrame:
    """The columns ``keep`` (default: ``order``) of every row with its ``leaf`` (the digest of
    ``fields``), the root of its group (``subroot``), that of all rows (``root``), and its proof:
    ``before`` and ``after`` for ``fold``.

    A group's leaves stand in the order of ``order``, nulls first, equal ones by their leaf;
    groups by their text's bytes, null first. Blocks have ``FANOUT ** levels`` leaves. Repeated rows are leaves of their own. No rows
    give no rows.
    """
    kept = [order] if keep is None else keep
    # A null group comes first, before that of an empty text.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    inner = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(kept)]
    leaves = checkpointed(df.select(name.alias("group"), F.col(order).alias("place"),
                                    record_digest(*fields).alias("leaf"), *inner))
    numbered = checkpointed(_numbered(leaves, ["place", "leaf"], levels).drop("place"))
    upper = _upper_proofs(numbered, levels).withColumnRenamed("node", "subroot")
    groups = upper.where("block = 0").select(
        F.lit("").alias("group"), F.col("group").alias("name"), F.col("subroot").alias("leaf"))
    listed = checkpointed(_numbered(groups, ["name"], levels))
    last = _with_proofs(listed, _upper_proofs(listed, levels).withColumnRenamed("node", "root"), levels).select(
        F.col("name").alias("group"), "root", F.col("before").alias("_b"), F.col("after").alias("_a"))
    whole = upper.join(last, "group").select(
        "group", "block", "subroot", "root", F.concat("before", "_b").alias("before"), F.concat("after", "_a").alias("after"))
    return _with_proofs(numbered, whole, levels).select(
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(kept)], "leaf", "subroot", "root", "before", "after")
