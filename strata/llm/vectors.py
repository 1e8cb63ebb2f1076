"""Approximate nearest neighbours by cosine over sharded, robust-pruned directed graphs.

Vectors are spread over shards of bounded size by a hash of their id. Each shard builds one
graph in a task: new vectors search it greedily for neighbours, and pruning drops a
candidate if a kept neighbour is clearly closer to it than the new vector is, which leaves
short and long edges. Queries walk the graph of every shard with a beam, in blocks, and the
best results of all shards are merged. Equal vectors share one node, and everything is
computed in double precision on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpointed, read_table

#: A search computes about 1,500 distances in a shard, so larger shards save more of them; a graph
#: of this size is built in some 10 seconds.
SHARD_ROWS = 8192
DEGREE = 32
BUILD_BEAM = 48
BEAM = 64
RELAXED = 1.2
#: Vectors inserted or queried at once.
BLOCK = 256


def _nearest(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, entry: int,
             beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search for all queries side by side: the ``beam`` closest nodes found (-1: none)
    and their squared distances, closest first."""
    rows = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf)
    done = np.ones((len(queries), beam), bool)
    nodes[:, 0], done[:, 0] = entry, False
    far[:, 0] = ((queries - points[entry]) ** 2).sum(axis=1)
    seen = np.zeros((len(queries), len(points) + 1), bool)  # the last column stands for -1
    seen[:, entry] = seen[:, -1] = True
    while len(active := rows[~done.all(axis=1)]):
        pick = np.argmin(done[active], axis=1)  # the closest that is not expanded
        done[active, pick] = True
        near = edges[nodes[active, pick]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        apart = np.where(fresh, 2 - 2 * np.matmul(points[near], queries[active][:, :, None])[..., 0],
                         np.inf)
        all_far = np.concatenate([far[active], apart], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, best, axis=1)
        nodes[active] = np.take_along_axis(
            np.concatenate([nodes[active], np.where(fresh, near, -1)], axis=1), best, axis=1)
        done[active] = np.take_along_axis(
            np.concatenate([done[active], ~fresh], axis=1), best, axis=1)
    return nodes, far


def _prune(points: np.ndarray, own: np.ndarray, options: np.ndarray, far: np.ndarray,
           degree: int) -> np.ndarray:
    """Up to ``degree`` neighbours for each node in ``own`` from its ``options`` (-1: none)
    at squared distances ``far``: the closest first, then only those that no chosen one is
    ``RELAXED`` times closer to."""
    far = np.where((options < 0) | (options == own[:, None]), np.inf, far)
    vectors = points[options]
    chosen = np.full((len(own), degree), -1)
    rows = np.arange(len(own))
    for k in range(degree):
        best = far.argmin(axis=1)
        live = np.isfinite(far[rows, best])
        if not live.any():
            break
        chosen[live, k] = options[rows, best][live]
        between = 2 - 2 * np.matmul(vectors, vectors[rows, best][:, :, None])[..., 0]
        drop = (RELAXED ** 2 * between <= far) | (options == options[rows, best][:, None])
        far = np.where(drop, np.inf, far)
    return chosen


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> tuple[np.ndarray, int]:
    """Edges (``degree`` a node, -1: none) and entry node for distinct unit vectors. Nodes come
    in blocks: first, in growing steps, those that begin the graph, then all others."""
    entry = int((points @ points.mean(axis=0)).argmax())
    order = np.r_[entry, np.delete(np.arange(len(points)), entry)]
    edges = np.full((len(points), degree), -1)
    at = 1
    while at < len(points):
        new = order[at:at + min(BLOCK, at)]
        at += len(new)
        found, far = _nearest(points, edges, points[new], entry, beam)
        edges[new] = _prune(points, new, found, far, degree)
        source, target = np.repeat(new, degree), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        changed, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(changed), count.max(initial=0)), -1)
        back[np.repeat(np.arange(len(changed)), count),
             np.arange(len(target)) - np.repeat(first, count)] = source
        options = np.concatenate([edges[changed], back], axis=1)
        full = (options >= 0).sum(axis=1) > degree
        packed = np.take_along_axis(options, np.argsort(options < 0, axis=1, kind="stable"), axis=1)
        edges[changed[~full]] = packed[~full, :degree]
        for k in range(0, int(full.sum()), BLOCK):
            own, some = changed[full][k:k + BLOCK], options[full][k:k + BLOCK]
            apart = 2 - 2 * np.matmul(points[some], points[own][:, :, None])[..., 0]
            edges[own] = _prune(points, own, some, apart, degree)
    return edges, entry


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _array(blob: bytes, kind: type, width: int = 0) -> np.ndarray:
    flat = np.frombuffer(blob, kind)
    return flat.reshape(-1, width) if width else flat


def usable_vectors(df: DataFrame, vector: str, key: str) -> DataFrame:
    """``(key, vector)`` as doubles, without null keys and vectors that are null, empty or all
    zero, or hold a null or non-finite component. Rows with the same key are one: the one with the
    smallest vector counts."""
    infinite = float("inf")
    good = F.forall("vector", lambda x: F.coalesce(F.abs(x) < infinite, F.lit(False))) \
        & F.exists("vector", lambda x: x != 0)
    return df.select(F.col(key).cast("long").alias("key"),
                     F.col(vector).cast("array<double>").alias("vector")) \
        .where(F.col("key").isNotNull() & F.coalesce(good, F.lit(False))) \
        .groupBy("key").agg(F.min("vector").alias("vector"))


def build_index(vectors: DataFrame, neighbours: int) -> DataFrame:
    """One row per shard and dimension of ``(key, vector)``: its graph, its distinct vectors,
    and for each of them the smallest ``neighbours`` + 1 keys."""
    shards = max(1, -(-vectors.count() // SHARD_ROWS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        points = np.stack(rows["vector"].to_numpy())
        distinct, node = np.unique(points, axis=0, return_inverse=True)
        node = node.ravel()
        by_node = np.argsort(node, kind="stable")
        first = np.searchsorted(node[by_node], np.arange(len(distinct)))
        place = np.arange(len(node)) - first[node[by_node]]
        keep = place <= neighbours
        edges, entry = build_graph(_unit(distinct))
        return pd.DataFrame([{
            "shard": rows["shard"].iat[0], "width": points.shape[1], "entry": entry,
            "vectors": distinct.tobytes(), "edges": edges.astype(np.int32).tobytes(),
            "keys": rows["key"].to_numpy()[by_node][keep].tobytes(),
            "nodes": node[by_node][keep].astype(np.int32).tobytes()}])

    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")
    return checkpointed(
        vectors.select("key", "vector", shard.alias("shard"), F.size("vector").alias("width"))
        .groupBy("shard", "width").applyInPandas(
            build, "shard int, width int, entry int, vectors binary, edges binary, "
                   "keys binary, nodes binary"))


def search_index(index: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each ``(key, vector)`` of ``queries`` the
    ``neighbours`` rows of the index closest by cosine, itself left out, ties by key."""
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                keys, vectors = (c.to_pylist() for c in batch.slice(k, BLOCK).columns)
                for width in sorted({len(v) for v in vectors}):
                    own = [i for i, v in enumerate(vectors) if len(v) == width]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([width], pa.int32()),
                        pa.array([np.array([keys[i] for i in own], np.int64).tobytes()]),
                        pa.array([np.array([vectors[i] for i in own]).tobytes()])],
                        names=["width", "queries", "sought"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                asked, sought = _array(row["queries"], np.int64), _array(row["sought"], float, width)
                vectors, edges = _array(row["vectors"], float, width), _array(row["edges"], np.int32, DEGREE)
                keys, nodes = _array(row["keys"], np.int64), _array(row["nodes"], np.int32)
                found, _ = _nearest(_unit(vectors), edges, _unit(sought), row["entry"],
                                    max(BEAM, 2 * neighbours))
                query, place = np.nonzero(found >= 0)
                node = found[query, place]
                one, two = sought[query], vectors[node]
                score = (one * two).sum(axis=1) / (np.sqrt((one * one).sum(axis=1))
                                                   * np.sqrt((two * two).sum(axis=1)))
                first, last = (np.searchsorted(nodes, node, side) for side in ("left", "right"))
                size = last - first
                at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
                out = pd.DataFrame({"query_id": np.repeat(asked[query], size), "vec_id": keys[at],
                                    "score": np.repeat(score, size)})
                out = out[out["query_id"] != out["vec_id"]].sort_values(
                    ["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield pa.RecordBatch.from_pandas(out.groupby("query_id").head(neighbours),
                                                 preserve_index=False)

    blocks = queries.select("key", "vector").mapInArrow(
        block, "width int, queries binary, sought binary")
    pairs = blocks.join(index.groupBy("width").agg(F.collect_list("shard").alias("shards")), "width") \
        .select("width", "queries", "sought", F.explode("shards").alias("shard")) \
        .join(index, ["width", "shard"])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(search, "query_id long, vec_id long, score double") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest rows to every embedding whose id is divisible by 50."""
    vectors = checkpointed(usable_vectors(read_table(spark, data_dir, "embeddings"), "embedding", "vec_id"))
    return search_index(build_index(vectors, 5), vectors.where(F.col("key") % 50 == 0), 5)
