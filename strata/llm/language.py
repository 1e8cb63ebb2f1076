"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a word boundary, and the 1-, 2- and
3-grams are hashed into 65,536 buckets. Training counts them per language in Arrow tasks;
the resulting matrix of log-probabilities is broadcast, and batches of texts are scored in
numpy by looking up only the buckets that occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import add_columns, slices
from strata.session import read_table

BUCKETS = 1 << 16
UNDETERMINED = "und"
#: Languages a model may hold; it bounds the broadcast matrix to 260 MB.
MAX_LANGUAGES = 500
#: Long texts are hashed in pieces of so many characters.
PIECE = 1 << 20


class LanguageModel(NamedTuple):
    """Languages in code-point order, log priors and log-probabilities by bucket."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def hashed_grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the 1-, 2- and 3-grams of all texts in one array each, where each text
    starts in them, and whether it has a letter. Bucket 0 holds grams without letters."""
    padded = ["  " + t.lower() for t in texts]
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    codes = np.frombuffer(("".join(padded) + "  ").encode("utf-32-le"), np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(0))
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    u = np.uint32
    grams = [(a * u(2654435761)) >> u(16),
             (a * u(2246822519) + b * u(3266489917)) >> u(16),
             (a * u(668265263) + b * u(374761393) + c * u(2654435769)) >> u(16)]
    return grams, starts, np.maximum.reduceat(a, starts) > 0


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         key: str = "doc_id", rows_per_language: int = 5000,
                         smoothing: float = 0.1) -> LanguageModel:
    """Learn from rows with a text and a language.

    About ``rows_per_language`` rows of each language, drawn by a hash of ``key``, are
    read for n-gram counts; priors come from all rows. Without any labelled row the model
    knows no language and finds every text undetermined.
    """
    labelled = labelled.where(F.col(lang).isNotNull())
    rows = {r[0]: r[1] for r in labelled.groupBy(lang).count()
            .limit(MAX_LANGUAGES + 1).collect()}
    languages = sorted(rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, rows_per_language / rows[k])])
    drawn = F.pmod(F.xxhash64(F.lit("language sample"), F.col(key)), F.lit(1 << 32)) / (1 << 32)
    sample = labelled.where(drawn < share[F.col(lang)]).select(lang, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, 1):
                labels, texts = (c.to_pylist() for c in part.columns)
                for label in set(labels):
                    own = [t[k:k + PIECE] for t, x in zip(texts, labels) if t and x == label
                           for k in range(0, len(t), PIECE)]
                    for gram in hashed_grams(own)[0] if own else ():
                        total = totals.setdefault(label, np.zeros(BUCKETS, np.int64))
                        total += np.bincount(gram, minlength=BUCKETS)
        for label, total in totals.items():
            bucket = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(bucket), pa.string()), pa.array(bucket.astype(np.int32)),
                 pa.array(total[bucket])], names=["lang", "bucket", "n"])

    counts = (sample.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros((len(languages), BUCKETS))
    row = {k: i for i, k in enumerate(languages)}
    table[[row[x] for x in counts["lang"].to_pylist()], counts["bucket"].to_numpy()] = \
        counts["n"].to_numpy()
    table[:, 0] = 0
    weights = np.log((table + smoothing) / (table.sum(axis=1, keepdims=True) + smoothing * BUCKETS))
    weights[:, 0] = 0
    priors = np.log([rows[k] / sum(rows.values()) for k in languages])
    return LanguageModel(languages, priors, weights)


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the model's probability of that language.

    A null text, one without a letter, or any text if the model knows no language gives
    ``und`` with score 0. Equally likely languages: the first by code point.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        languages, priors, weights = shared.value

        def score(values: pa.Array) -> list[pa.Array]:
            texts = [t or "" for t in values.to_pylist()]
            pieces = [(i, t[k:k + PIECE]) for i, t in enumerate(texts)
                      for k in range(0, max(1, len(t)), PIECE)]
            grams, starts, lettered = hashed_grams([p for _, p in pieces])
            owner = np.array([i for i, _ in pieces])
            known = np.zeros(len(texts), bool)
            known[owner[lettered]] = bool(languages)
            total = np.zeros((len(texts), max(1, len(languages))))
            total[:, :len(languages)] = priors
            for k, weight in enumerate(weights):
                np.add.at(total[:, k], owner,
                          sum(np.add.reduceat(weight[g], starts) for g in grams))
            best = total.argmax(axis=1)
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            return [pa.array([languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                             pa.string()),
                    pa.array(np.where(known, chance, 0.0))]

        return score

    return add_columns(df, text, "lang_pred string, score double", start, keep)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them: rows whose
    key's CRC-32 leaves 2 when divided by 4 are held out (``held_out``)."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model, keep=["doc_id", "held_out"])
