"""Quality rules: fixed limits, then a logistic regression over hashed n-grams.

Features are the shares of hashed words, word pairs and byte 3- and 4-grams in a text.
Spark ML fits the regression on labelled documents and calibrates its probabilities on
others (Platt scaling). Whole texts are scored in Arrow batches and kept from a fixed
probability on.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import add_columns
from strata.session import checkpointed, read_table

#: Buckets for each of the two kinds of n-grams: words and bytes.
BUCKETS = 1 << 16
WINDOW = 5
KEEP_FROM = 0.5
#: Bytes of text whose n-grams are in memory at once; they take about 100 times as much.
SLICE_BYTES = 256 << 10
#: Texts with more bytes than this are worked through in pieces of this size.
PIECE = 1 << 20
#: Parts of the bounded training sample; each sends a gradient of all weights a step.
PARTS = 4
SPACE, NEW_LINE = re.compile(rb"[ \t-\r]"), re.compile(rb"\n")
SYMBOLS = b"#*$%&|<>"
BASE_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class QualityModel(NamedTuple):
    """Weights by bucket, then the calibrated probability's slope and offset."""

    weights: np.ndarray
    slope: float
    offset: float


@cache
def _bytes_in(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, given by their own hashes."""
    n = max(0, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _word_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _byte_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the 3- and of the 4-gram at each byte that three more follow."""
    a, b, c, d = (data[k:len(data) - 3 + k].astype(np.uint32) for k in range(4))
    three = a * np.uint32(2654435761) + b * np.uint32(2246822519) + c * np.uint32(3266489917)
    four = three ^ (d + np.uint32(1)) * np.uint32(668265263)
    return tuple(x.astype(np.int64) // BUCKETS + BUCKETS for x in (three, four))


class Texts:
    """The texts of a batch as one array of bytes and one of word hashes."""

    def __init__(self, values: pa.Array):
        self.raw = [t or b"" for t in values.cast(pa.binary()).to_pylist()]
        self.bytes = np.frombuffer(b"".join(self.raw) + b"\0\0\0", np.uint8)
        self.ends = np.cumsum([0, *map(len, self.raw)])
        words: list[bytes] = []
        ends = [0]
        for text in self.raw:
            words.extend(text.split())  # of bytes: ASCII white space only
            ends.append(len(words))
        self.word_ends = np.array(ends)
        self.words = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and the text that each word starts in; a run
        that leaves its text has text -1."""
        owner = np.repeat(np.arange(len(self.raw)), np.diff(self.word_ends))
        mixed = _runs(self.words, size)
        n = len(mixed)
        return mixed, np.where(owner[:n] == owner[size - 1:size - 1 + n], owner[:n], -1)

    def grams(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For words and for bytes: the buckets of all n-grams, and their texts."""
        pairs, owner = self.windows(2)
        single = np.repeat(np.arange(len(self.raw)), np.diff(self.word_ends))
        inside = owner >= 0
        text = np.repeat(np.arange(len(self.raw) + 1), [*np.diff(self.ends), 3])
        whole = text[:-3] == text[3:]
        text = text[:-3][whole]
        return [(_word_buckets(np.concatenate([self.words, pairs[inside]])),
                 np.concatenate([single, owner[inside]])),
                (np.concatenate([x[whole] for x in _byte_buckets(self.bytes)]), np.concatenate([text, text]))]

    def base(self) -> list[np.ndarray]:
        """The counts named in ``BASE_FIELDS``."""
        def total(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])

        data = self.bytes[:self.ends[-1]]
        character = ((data & 0xC0) != 0x80) & ~_bytes_in(b" \t\n\v\f\r")[data]
        lines = [[x for x in t.split(b"\n") if x.strip()] for t in self.raw]
        runs, owner = self.windows(WINDOW)
        key = runs ^ owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        order = np.argsort(key)
        same = (key[order][1:] == key[order][:-1]) & (owner[order][1:] >= 0)
        repeated = np.zeros(len(self.words), bool)
        for part in (order[1:][same], order[:-1][same]):
            for k in range(WINDOW):
                repeated[part + k] = True
        return [np.diff(self.word_ends), total(character, self.ends),
                total(_bytes_in(SYMBOLS)[data], self.ends),
                np.array([len(x) - len(set(x)) for x in lines], np.int64),
                total(repeated, self.word_ends)]


class LongText:
    """One text, worked through in pieces: beside the text, only 8 bytes for every word and line
    are in memory. Counts and n-grams are those of ``Texts``."""

    def __init__(self, text: bytes):
        self.data = np.frombuffer(text, np.uint8)
        self.words = self._hashes(text, SPACE, bytes.split)
        self.lines = self._hashes(text, NEW_LINE, lambda part: [x for x in part.split(b"\n") if x.strip()])

    @staticmethod
    def _hashes(text: bytes, end: re.Pattern, split: Callable[[bytes], list[bytes]]) -> np.ndarray:
        made, at = [np.zeros(0, np.uint64)], 0
        while at < len(text):
            cut = end.search(text, at + PIECE)
            stop = cut.end() if cut else len(text)
            parts = split(text[at:stop])
            made.append(np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts)))
            at = stop
        return np.concatenate(made)

    def shares(self) -> np.ndarray:
        """How much of the text's n-grams each bucket holds, for words and for bytes."""
        counts = np.zeros(2 * BUCKETS)
        for k in range(0, len(self.words), PIECE):
            part = self.words[k:k + PIECE + 1]
            for hashes in (part[:PIECE], _runs(part, 2)):
                counts += np.bincount(_word_buckets(hashes), minlength=2 * BUCKETS)
        for k in range(0, len(self.data) - 3, PIECE):
            for buckets in _byte_buckets(self.data[k:k + PIECE + 3]):
                counts += np.bincount(buckets, minlength=2 * BUCKETS)
        kinds = counts.reshape(2, BUCKETS)
        return (kinds / np.maximum(1, kinds.sum(axis=1, keepdims=True))).ravel()

    def base(self) -> list[int]:
        characters = symbols = 0
        for k in range(0, len(self.data), PIECE):
            part = self.data[k:k + PIECE]
            characters += int((((part & 0xC0) != 0x80) & ~_bytes_in(b" \t\n\v\f\r")[part]).sum())
            symbols += int(_bytes_in(SYMBOLS)[part].sum())
        runs = _runs(self.words, WINDOW)
        ordered = np.sort(runs)
        often = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        repeated = np.zeros(len(self.words), bool)
        for k in range(0, len(runs) if len(often) else 0, PIECE):
            part = runs[k:k + PIECE]
            found = k + np.flatnonzero(often[np.searchsorted(often, part).clip(max=len(often) - 1)] == part)
            for i in range(WINDOW):
                repeated[found + i] = True
        return [len(self.words), characters, symbols, len(self.lines) - len(np.unique(self.lines)),
                int(repeated.sum())]


def _split_long(values: pa.Array) -> tuple[pa.Array, dict[int, LongText]]:
    """The values without those of over ``PIECE`` bytes, and these by their places."""
    values = values.cast(pa.binary())
    places = np.flatnonzero(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False) > PIECE)
    if not len(places):
        return values, {}
    mask = np.zeros(len(values), bool)
    mask[places] = True
    return (pc.if_else(pa.array(mask), pa.scalar(None, pa.binary()), values),
            {int(i): LongText(values[int(i)].as_py()) for i in places})


def _features(values: pa.Array) -> list[pa.Array]:
    """Sparse shares for training: buckets and how much of a text's n-grams each holds."""
    values, long = _split_long(values)
    texts = Texts(values)
    bucket, text = (np.concatenate(x) for x in zip(*texts.grams()))
    key, count = np.unique(text * (2 * BUCKETS) + bucket, return_counts=True)
    text, bucket = np.divmod(key, 2 * BUCKETS)
    kind = text * 2 + bucket // BUCKETS
    share = count / np.bincount(kind, count, 2 * len(values))[kind]
    for place, one in long.items():
        shares = one.shares()
        at, held = np.searchsorted(text, place), np.flatnonzero(shares)
        text, bucket, share = (np.insert(old, at, new) for old, new in (
            (text, np.full(len(held), place)), (bucket, held), (share, shares[held])))
    lists = pa.array(np.searchsorted(text, np.arange(len(values) + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(lists, bucket.astype(np.int32)),
            pa.ListArray.from_arrays(lists, share)]


def training_sample(labelled: DataFrame, text: str, quality: str, key: str, rows: int) -> DataFrame:
    """``(text, label, fold)`` of about ``rows`` rows with quality 0 or 1, drawn by a hash of ``key``.

    The drawn keys are found without any text and broadcast; there are about ``rows`` at most,
    however large the input is. Where ``labelled`` joins documents to their labels, Spark applies
    the keys to the documents first, so that no other text is shuffled.
    """
    labelled = labelled.where(F.col(quality).isin(0, 1))
    count = labelled.count()
    place = F.pmod(F.xxhash64(F.lit("quality sample"), F.col(key)), F.lit(1 << 32)) / (1 << 32)
    drawn = labelled.where(place * count < rows)
    keys = F.broadcast(drawn.select(F.col(key).alias("drawn_key")).distinct())
    return (drawn.join(keys, F.col(key).eqNullSafe(F.col("drawn_key")), "left_semi")
            .select(text, F.col(quality).cast("double").alias("label"),
                    F.pmod(F.xxhash64(F.lit("fold"), F.col(key)), F.lit(4)).alias("fold")))


def train_quality_model(labelled: DataFrame, text: str = "text", quality: str = "quality",
                        key: str = "doc_id", rows: int = 12_000) -> QualityModel:
    """Fit on about ``rows`` labelled rows (quality 1 good, 0 bad), drawn by a hash of
    ``key``; a quarter of them only calibrates. Rows without a label do not count, and with
    fewer than two classes the model gives every text probability 1."""
    sample = training_sample(labelled, text, quality, key, rows)
    vector = F.udf(lambda i, v: Vectors.sparse(2 * BUCKETS, i, v), VectorUDT())
    # The vectors are made after the checkpoint, so no task has two Python workers at once;
    # the regression keeps its own copy of the rows, so they are not cached here.
    shares = checkpointed(add_columns(sample, text, "i array<int>, v array<double>",
                                      lambda: _features, ["label", "fold"], SLICE_BYTES))
    vectors = shares.coalesce(PARTS).select("label", "fold", vector("i", "v").alias("features"))
    fit, rest = vectors.where("fold > 0"), vectors.where("fold = 0")
    if min(x.select("label").distinct().count() for x in (fit, rest)) < 2:
        return QualityModel(np.zeros(2 * BUCKETS), 0.0, np.inf)
    model = LogisticRegression(regParam=1e-5, standardization=False, maxIter=60).fit(fit)
    margin = array_to_vector(F.array(vector_to_array("rawPrediction")[1]))
    scored = model.transform(rest).select("label", margin.alias("features"))
    scale = LogisticRegression(regParam=1e-3).fit(scored)
    slope = float(scale.coefficients[0])
    return QualityModel(model.coefficients.toArray(), slope,
                        slope * model.intercept + scale.intercept)


def judge_quality(df: DataFrame, model: QualityModel, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add the counts of the fixed rules, ``base_failed``, ``quality_score`` and ``kept``.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line; ``n_repeat_words`` words in runs of five that the text
    holds twice or more. Under 10 words, or over 20% repeated ones, fail; the others are
    kept if the model gives them ``KEEP_FROM`` or more. A null text has no words.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        weights, slope, offset = shared.value

        def judge(values: pa.Array) -> list[pa.Array]:
            values, long = _split_long(values)
            texts = Texts(values)
            margin = np.zeros(len(values))
            for bucket, text in texts.grams():
                margin += (np.bincount(text, weights[bucket], len(values))
                           / np.maximum(1, np.bincount(text, minlength=len(values))))
            base = texts.base()
            for place, one in long.items():
                margin[place] = one.shares() @ weights
                for counts, count in zip(base, one.base()):
                    counts[place] = count
            with np.errstate(over="ignore"):
                score = 1 / (1 + np.exp(-(slope * margin + offset)))
            return [*map(pa.array, base), pa.array(score)]

        return judge

    scored = add_columns(df, text, BASE_FIELDS + ", quality_score double", start, keep, SLICE_BYTES)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= KEEP_FROM))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all documents, by a model trained on those with quality labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = train_quality_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return judge_quality(docs, model, keep=["doc_id"])
