from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm.vectors import BEAM, _nearest, build_graph, build_index, search_index, usable_vectors

KIND = "vec_id long, embedding array<float>, label int"


def brute_force(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> dict:
    found = {}
    for q in queries:
        a = vectors[q]
        scored = [(-float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))), i)
                  for i, b in vectors.items() if i != q and len(b) == len(a)]
        found[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return found


def search(df, k: int = 5, step: int = 50):
    vectors = usable_vectors(df, "embedding", "vec_id")
    rows = search_index(build_index(vectors, k), vectors.where(F.col("key") % step == 0), k).collect()
    found: dict = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_recall_over_several_shards(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 48))
    made = (centres[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 48))).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(made)], KIND)
    found = search(df)
    assert len(found) == 120
    unit = made / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    cosine = unit[list(found)] @ unit.T
    cosine[np.arange(len(found)), list(found)] = -2
    best = np.argsort(-cosine, axis=1)[:, :5]
    hits = sum(len({i for i, _ in x} & set(b)) for x, b in zip(found.values(), best.tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert all(abs(row[i] - s) < 1e-12 for row, x in zip(cosine, found.values()) for i, s in x)


def test_ties_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(3000)] + [(3000, [2.0, 1.0]), (3050, [0.0, -1.0])]
    odd = [(4000, None), (4050, []), (4100, [0.0, 0.0]), (4150, [nan, 1.0]), (4200, [inf, 1.0]),
           (4250, [None, 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], KIND)
    found = search(df)
    assert set(found) == set(range(0, 3001, 50)) | {3050}
    want = brute_force({i: np.array(v) for i, v in rows}, [0, 50, 2950, 3000, 3050], 5)
    for q, expected in want.items():
        assert [i for i, _ in found[q]] == [i for i, _ in expected]


def test_few_rows_and_none(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.5, 0.5], 0)], KIND)
    assert [i for i, _ in search(two)[0]] == [1]
    assert search(two.where("vec_id = 0")) == {}
    assert search(two.limit(0)) == {}


def test_rows_with_the_same_key_count_once(spark):
    rows = [(i, [1.0, float(i)], 0) for i in range(20)]
    once, more = (search(spark.createDataFrame(r, KIND)) for r in (rows, rows * 2 + rows[:1] * 3 + [(3, [9.0, 9.0], 0)]))
    assert once == more
    assert len({i for i, _ in more[0]}) == 5


def test_a_search_looks_at_a_small_part_of_a_graph():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 32))[rng.integers(0, 40, 8000)] + rng.normal(size=(8000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    edges, entry = build_graph(points)
    found, _ = _nearest(points, edges, points[:200], entry, BEAM)
    best = np.argsort(-(points[:200] @ points.T), axis=1)[:, :6]
    assert sum(len(set(a) & set(b[:6])) for a, b in zip(best.tolist(), found.tolist())) >= 0.9 * best.size
    assert np.mean([len(set(edges[nodes].ravel())) for nodes in found]) < 0.25 * len(points)
