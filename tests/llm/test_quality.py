from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import quality
from strata.llm.quality import judge_quality, train_quality_model, training_sample
from tests.helpers import shuffled


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def labelled(docs, seed: int):
    """Made-up labels: half of the longer texts are spoiled with signs and called bad."""
    bad = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2)) == 0
    return docs.where("lang is not null").withColumn("quality", F.when(bad, 0).otherwise(1)) \
        .withColumn("text", F.when(bad, F.replace("text", F.lit(" "), F.lit("*** "))).otherwise(F.col("text")))


def test_counts_equal_brute_force(docs, texts):
    model = train_quality_model(labelled(docs, 1))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = judge_quality(docs, model)
    assert {r.doc_id: tuple(r[n] for n in names) for r in found.collect()} == \
        {i: plain(t) for i, t in texts.items()}
    assert found.where("base_failed and kept").count() == 0
    assert judge_quality(docs.limit(0), model).count() == 0


def test_held_out_quality(make_docs):
    model = train_quality_model(labelled(make_docs(400, 3), 1))
    found = judge_quality(labelled(make_docs(200, 4), 2), model).where("n_words > 10").collect()
    assert sum((r.quality_score >= 0.5) == bool(r.quality) for r in found) >= 0.95 * len(found)


def test_without_two_classes_only_the_fixed_rules_count(docs):
    none = docs.withColumn("quality", F.lit(None).cast("int"))
    for rows in (none, none.limit(0), docs.withColumn("quality", F.lit(1))):
        found = judge_quality(docs, train_quality_model(rows))
        assert found.where("kept = base_failed").count() == 0


def test_only_texts_with_a_drawn_label_are_shuffled(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.col("id").cast("string"), 500).alias("text"))
    labels = spark.range(0, 2000, 40).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only an explicit one counts
    try:
        sample = training_sample(docs.join(labels, "doc_id"), "text", "quality", "doc_id", 12_000)
        assert {r.text for r in sample.collect()} == {str(i) * 500 for i in range(0, 2000, 40)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(shuffled(sample, "dataSize")) < 300_000  # all texts: 3.4 MB


def test_rows_without_a_key_and_repeated_keys_are_drawn_as_others(spark):
    made = [(None, "a", 1), (None, "b", 0), (1, "c", 1), (1, "c", 1), (1, None, 0), (2, "d", None), (3, "e", 2)]
    rows = spark.createDataFrame(made, "doc_id long, text string, quality int")
    sample = training_sample(rows, "text", "quality", "doc_id", 12_000).collect()
    assert Counter((r.text, r.label) for r in sample) == Counter((t, q) for _, t, q in made if q in (0, 1))


def test_odd_text_order_does_not_matter(docs):
    rng = random.Random(5)
    model = train_quality_model(labelled(docs, 1))
    one = judge_quality(docs, model, keep=["doc_id"]).collect()
    two = judge_quality(docs.repartition(rng.randint(2, 9)), model, keep=["doc_id"]).collect()
    assert {r.doc_id: (r.kept, round(r.quality_score, 9)) for r in one} == \
        {r.doc_id: (r.kept, round(r.quality_score, 9)) for r in two}


@pytest.mark.parametrize("text", ["", "a", "abcd", "one two", "no-space" * 40, "\n\n x\ny\n x\ny" * 30,
                                  "é ü\x0b*$ naïve word\n" * 9 + "other words follow here to end it " * 3])
def test_pieces_of_a_long_text_count_as_the_whole(monkeypatch, text):
    one = quality.Texts(pa.array([text]))
    whole = np.zeros(2 * quality.BUCKETS)
    for bucket, _ in one.grams():
        whole += np.bincount(bucket, minlength=len(whole)) / max(1, len(bucket))
    for piece in (5, 16, 1000):
        monkeypatch.setattr(quality, "PIECE", piece)
        pieces = quality.LongText(text.encode())
        assert pieces.base() == [int(x[0]) for x in one.base()] == list(plain(text)[:5])
        assert np.allclose(pieces.shares(), whole)


def test_long_texts_stand_among_others(monkeypatch):
    values = pa.array(["short one", "long text " * 9, None, "the end", "another long text " * 5])
    whole = quality._features(values)
    monkeypatch.setattr(quality, "PIECE", 40)
    assert quality._features(values)[0].to_pylist() == whole[0].to_pylist()
    assert np.allclose(quality._features(values)[1].flatten(), whole[1].flatten())
