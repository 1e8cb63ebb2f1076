"""The jobs over the whole documents table against plain versions of what they promise."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from strata.llm.language import predict_languages
from strata.llm.mixing import mixed_documents
from strata.llm.sharding import document_shards


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return {r.doc_id: r for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}


def plain_targets(sizes: dict) -> dict:
    """Words for each source: weights 5, 2, 1 in turn, at most three times what the source has; what
    is over goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        unit = left / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and unit * weight[s] > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else unit * weight[s] for s in order}
        full |= over


def test_mixture(spark, small_dir, rows):
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in rows.items()}
    sizes: dict = defaultdict(int)
    for i, r in rows.items():
        sizes[r.source] += words[i]
    targets, taken = plain_targets(sizes), Counter()
    found = mixed_documents(spark, small_dir).collect()
    assert sorted(r.doc_id for r in found) == sorted(rows)
    for r in found:
        source = rows[r.doc_id].source
        assert (r["size"], r.source_size) == (words[r.doc_id], sizes[source])
        assert r.target == pytest.approx(targets[source])
        assert r.taken <= 3 * r["size"] and r.taken % max(1, r["size"]) == 0
        taken[source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.03)


def test_shards(spark, small_dir, rows):
    slots = defaultdict(list)
    for r in document_shards(spark, small_dir).collect():
        text = (rows[r.doc_id].text or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, crc32(text))
        assert r.law == "rows" and r.grown_shard is None
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40)) and sum(map(len, slots.values())) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_languages(spark, small_dir, rows):
    found = {r.doc_id: r for r in predict_languages(spark, small_dir).collect()}
    assert set(found) == set(rows)
    right = []
    for i, r in found.items():
        letters = any(c.isalpha() for c in rows[i].text or "")
        assert r.held_out == (crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not letters)
        if r.held_out and letters and rows[i].lang:
            right.append(r.lang_pred == rows[i].lang)
    assert sum(right) >= 0.95 * len(right) > 0
