from __future__ import annotations

import math
import random
import re

import pytest

from strata.llm.negatives import mine_negatives

KIND = "vec_id long, embedding array<float>, label int, score string"


def plain(rows: list[tuple], every: int) -> set[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
              if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor, (label, v) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items()
                        if i != anchor and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            found |= {(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(near[:3], 1)}
    return found


def mined(spark, rows: list[tuple], every: int, **options) -> list[tuple]:
    df = spark.createDataFrame(rows, KIND).repartition(3)
    return list(map(tuple, mine_negatives(df, df["vec_id"] % every == 0, **options).collect()))


@pytest.mark.parametrize("block_rows", [40, 16_384])
def test_equals_brute_force(spark, block_rows):
    rng = random.Random(block_rows)
    # Few different components give many ties, zeros and negative scores.
    rows = [(i, [rng.choice([-0.5, -0.01, 0.0, 0.0, 0.25, 0.3, 1.0]) for _ in range(rng.choice([3, 3, 3, 2]))],
             rng.randrange(4), "x") for i in range(300)]
    rows += [(300, None, 1, ""), (310, [], 1, ""), (320, [1.0, None, 0.0], 1, ""), (330, [float("nan"), 1.0, 1.0], 1, ""),
             (340, [float("inf"), 1.0, 1.0], 1, ""), (350, [1.0, 1.0, 1.0], None, ""), (360, [0.0, 0.0, 0.0], 2, "")]
    want = plain(rows, 10)
    found = mined(spark, rows, 10, block_rows=block_rows)
    assert len(found) == len(want) > 100
    assert set(found) == want


def test_repeated_rows_large_numbers_and_none(spark):
    rows = [(10, [1.0, 2.0], 1, ""), (1, [1.0, 1.5], 1, ""), (2, [1.0, 1.0], 2, ""), (3, [0.9, 1.0], 2, "")]
    assert set(mined(spark, rows * 3, 10)) == plain(rows, 10)
    assert len(mined(spark, rows * 3, 10)) == len(plain(rows, 10))
    large = [(i, [x * 1e5 for x in v], label, "") for i, v, label, _ in rows]
    assert set(mined(spark, large, 10)) == plain(large, 10)
    assert mined(spark, rows[:1], 10) == []
    assert mined(spark, [(None, None, None, None)], 10) == []


def test_no_row_holds_the_vectors_of_many(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i)], i % 2, "") for i in range(20)], KIND)
    plan = mine_negatives(rows, rows["vec_id"] % 10 == 0)._jdf.queryExecution().optimizedPlan().toString()
    assert "vector" in plan and not re.search(r"collect_(list|set)\([^)]*vector", plan)
