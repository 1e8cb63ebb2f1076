"""Word tokens and word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import word_array
from strata.session import checkpointed


def tokenize(lines: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``.

    Tokens are the lower-cased text split at runs of separators, empty tokens dropped.
    """
    keep = keep or []
    return (lines.select(*keep, F.explode(word_array(text)).alias("word"))
                 .where(F.col("word") != ""))


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """``(word, count)`` over all lines.

    The count is a built-in aggregate, so each task pre-aggregates its words before the
    shuffle: a very frequent word costs one row per task, not one row per occurrence.
    """
    return tokenize(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def approx_distinct_words(lines: DataFrame, text: str = "value", rsd: float = 0.01) -> DataFrame:
    """One row: an estimate of the number of distinct words (HyperLogLog++).

    Each task keeps a fixed-size sketch, so the memory and the shuffle are independent of
    the vocabulary size. ``rsd`` is the target relative standard deviation.
    """
    return tokenize(lines, text).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def line_file_name_words(lines: DataFrame) -> DataFrame:
    """``(file_name, word)`` per token occurrence of a ``(file_name, value)`` table."""
    return tokenize(lines, "value", keep=["file_name"])


def file_word_weights(lines: DataFrame) -> DataFrame:
    """``(file_name, word, count, files, weight)``: how much each word says about its file.

    ``weight`` is ``count * ln(all files / files with the word)``. Files without words count
    among all files. Counts are stored before they meet the words' file numbers, so that
    Spark can split a word that occurs in very many files.
    """
    counts = checkpointed(tokenize(lines, keep=["file_name"]).groupBy("file_name", "word")
                          .agg(F.count(F.lit(1)).alias("count")))
    spread = checkpointed(counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")))
    total = lines.select("file_name").distinct().count()
    return counts.join(spread, "word").select(
        "file_name", "word", "count", "files",
        (F.col("count") * F.log(F.lit(total) / F.col("files"))).alias("weight"))
