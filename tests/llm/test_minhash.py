from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Row

from strata.llm import minhash
from strata.llm.minhash import group_similar
from strata.llm.shingles import shingle_hashes


def plain_set(text: str | None) -> frozenset[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(" ".join(words[i:i + 2]) for i in range(max(1, len(words) - 1))) if words else frozenset()


def plain_groups(texts: dict[int, str | None]) -> dict[int, tuple]:
    sets = {i: plain_set(t) for i, t in texts.items()}
    label = {i: i for i in sets}

    def top(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, two = sorted((top(a), top(b)))
                label[two] = one
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def found(df) -> dict[int, tuple]:
    rows = group_similar(df).collect()
    made = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert len(made) == len(rows)
    return made


def test_groups_equal_brute_force(docs, texts):
    assert found(docs) == plain_groups(texts)


def test_a_large_group_of_copies_that_are_only_partly_similar(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    base = rng.choices(words, k=100)
    texts = [" ".join(rng.choice(words) if rng.random() < 0.06 else w for w in base) for _ in range(300)]
    texts += [" ".join(rng.choices(words, k=100)) for _ in range(50)] + texts[:20]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    want = plain_groups(dict(enumerate(texts)))
    assert len({c for _, c, _ in want.values()}) > 51
    assert found(df) == want


def test_few_pairs_are_compared_in_a_large_group_of_near_copies(spark, monkeypatch):
    rng = random.Random(7)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base)]
    for i in range(250):  # copies made up for the test, each with one to eight words of its own
        words = list(base)
        for at in rng.sample(range(100), 1 + i % 8):
            words[at] = f"own{i}at{at}"
        texts.append(" ".join(words))
    compared = []
    confirm = minhash._Sets.confirm

    def counted(self, pairs):
        compared.append(pairs.distinct().count())
        return confirm(self, pairs)

    monkeypatch.setattr(minhash._Sets, "confirm", counted)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert found(df) == plain_groups(dict(enumerate(texts)))
    assert sum(compared) < 4 * len(texts)


@pytest.mark.parametrize("window", [1, 5, 64])
def test_shingles_do_not_depend_on_the_window(texts, window):
    for text in texts.values():
        data = (text or "")[:3000].encode()
        for width in (1, 2, 3):
            whole, parts = ([h for part in shingle_hashes(data, width, w) for h in part] for w in (1 << 20, window))
            assert whole == parts


def test_null_and_repeated_keys_and_none(spark, docs):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "A b  c d"), (None, "other words here now"), (4, None), (5, "")]
    made = group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kind = Row("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(str, made)) == sorted(map(str, [
        kind(None, 3, 3, False), kind(3, 3, 3, True), kind(3, 3, 3, True), kind(None, 3, None, True),
        kind(4, 0, 4, True), kind(5, 0, 5, True)]))
    assert group_similar(docs.limit(0)).count() == 0
