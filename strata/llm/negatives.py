"""Hard negatives for contrastive training: other labels' vectors that score close to a positive.

Rows are dealt into blocks, and every anchor is sent to each block, where scores are matrix
products. A task holds one block, its vectors packed, while the anchors stream past it a few at a
time, so its memory does not grow with the table. A block passes on only what may be among an
anchor's first: its best positives, and, once the anchor's positives are known,
the first negatives in the score window of each. These pairs are then put in order by a secondary
sort: partitioned by anchor, and sorted within partitions by anchor, falling score and id. One
pass over each partition opens a window at every positive and gives out the negatives that fall
in it, so no anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpointed

BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 64


def _rows(df: DataFrame, anchors: Column, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """One usable row per id with whole-number components."""
    x = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * scale).cast("double"))
    finite = F.forall(F.col(vector).cast("array<double>"), lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite).groupBy(
        F.col(key).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label).cast("long").alias("label"), x.alias("vector"), anchors.alias("asks"))).alias("r")) \
        .select("id", "r.*", F.size("r.vector").alias("width"))


def _matrix(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors = (rows.column(c) for c in ("id", "label", "vector"))
    return ids.to_numpy(), labels.to_numpy(), vectors.flatten().to_numpy().reshape(len(rows), -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond what doubles hold exactly, of Python's whole numbers."""
    if 100 * a.shape[1] * np.abs(a).max() * np.abs(b).max() < 2.0 ** 53:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return whole(a) @ whole(b).T


def _first(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest allowed scores in each row, of equal ones the first."""
    left, chosen, at = np.where(allowed, scores, -np.inf), np.zeros(scores.shape, bool), np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        best = left.argmax(axis=1)
        chosen[at, best] |= left[at, best] > -np.inf
        left[at, best] = -np.inf
    return chosen


def mine_negatives(df: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of two vectors whose components were multiplied by ``scale`` and
    rounded down; higher ones come first, ties by id. For every row that fulfils ``anchors`` and
    each of its first ``positives`` other rows of the same label, the first ``negatives`` rows of
    other labels whose score is within ``window``, in percent of the positive's, are ranked from
    1. Fewer are returned where there are no more.

    Rows without id or label, and vectors that are null, empty or hold a null or non-finite
    component, take no part. Only vectors of one length meet. Of rows with the same id, the
    smallest by label and vector counts. Scores must fit 64 bits.
    """
    rows = checkpointed(_rows(df, anchors, key, vector, label, scale))
    count = max(1, -(-rows.count() // block_rows))
    kinds = ["block", "width", "asking"]
    pair = "anchor_id long, score long, is_negative boolean, id long"

    def score(asked: DataFrame, windows: bool) -> DataFrame:
        """What each block contributes: positives, or the negatives in the known windows."""
        def contribution(part: pa.RecordBatch, other: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            (anchor, anchor_label, a), (ids, labels, b) = _matrix(part), other
            scores = _scores(a, b)
            same = anchor_label[:, None] == labels
            if windows:
                chosen = np.zeros(scores.shape, bool)
                known = part.column("scores").to_pylist()
                for k in range(positives):
                    p = np.array([[s[k] if k < len(s) else np.nan] for s in known], scores.dtype)
                    inside = ~same & (window[0] * p <= 100 * scores) & (100 * scores <= window[1] * p)
                    chosen |= _first(scores, inside.astype(bool), negatives)
            else:
                chosen = _first(scores, same & (anchor[:, None] != ids), positives)
            one, two = np.nonzero(chosen)
            return pa.RecordBatch.from_arrays(
                [pa.array(anchor[one]), pa.array([int(s) for s in scores[one, two]], pa.int64()),
                 pa.array(np.full(len(one), windows)), pa.array(ids[two])],
                names=["anchor_id", "score", "is_negative", "id"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, parts = None, []
            for batch in batches:
                kind = np.stack([batch.column(k).cast(pa.int64()).to_numpy() for k in kinds])
                cuts = np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(axis=0)) + 1
                for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                    *block, asks = kind[:, start].tolist()
                    if block != current:
                        current, parts = block, []
                    if not asks:
                        parts.append(_matrix(batch.slice(start, end - start)))
                        continue
                    if len(parts) > 1:
                        parts = [tuple(np.concatenate(c) for c in zip(*parts))]
                    for at in range(start, end, BLOCK_ANCHORS) if parts else ():
                        yield contribution(batch.slice(at, min(BLOCK_ANCHORS, end - at)), parts[0])

        own = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        values = ["width", "id", "label", "vector"]
        held = rows.select(own.alias("block"), *values, F.lit(False).alias("asking"),
                           F.lit(None).cast("array<long>").alias("scores"))
        sent = asked.select(every.alias("block"), *values, F.lit(True).alias("asking"),
                            F.col("scores") if windows else F.lit(None).cast("array<long>").alias("scores"))
        return held.union(sent).repartitionById(count, "block") \
            .sortWithinPartitions(*kinds, "id").mapInArrow(run, pair)

    asking = rows.where("asks")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    first = checkpointed(score(asking, False).withColumn("place", F.row_number().over(best))
                         .where(F.col("place") <= positives).drop("place"))
    known = first.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("scores"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, opened = None, []
        for batch in batches:
            found = []
            for anchor, value, is_negative, other in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, opened = anchor, []
                if not is_negative:
                    opened.append([other, value, 0])
                    continue
                for place in opened:
                    positive, high, given = place
                    if given < negatives and window[0] * high <= 100 * value <= window[1] * high:
                        place[2] += 1
                        found.append((anchor, positive, given + 1, other, high, value))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 6, out.types)], schema=out)

    out = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()),
                     ("negative_id", pa.int64()), ("positive_score", pa.int64()), ("negative_score", pa.int64())])
    # Positives come before negatives of the same score, as their windows may hold them.
    return first.union(score(asking.join(known, "id"), True)) \
        .repartition("anchor_id") \
        .sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "id") \
        .mapInArrow(emit, "anchor_id long, positive_id long, rank int, negative_id long, "
                          "positive_score long, negative_score long")
