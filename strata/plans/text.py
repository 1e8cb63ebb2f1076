"""Text jobs over the ``text_lines`` table (``file_name, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import text as ops
from strata.session import read_table, scratch_path
from strata.sources.files import rebalance_files

# DuckDB: the separator class written with RE2 classes (ASCII punctuation, ASCII and
# Unicode spaces, NEL and U+001C..U+001F).
DUCKDB_SEPARATORS = r"[[:punct:][:space:]\p{Z}\x{85}\x{1c}-\x{1f}]+"

TOKENS_SQL = f"""
SELECT file_name, word FROM (
  SELECT file_name, unnest(regexp_split_to_array(lower(value), '{DUCKDB_SEPARATORS}')) AS word
  FROM text_lines
) WHERE word <> ''
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word
"""

FILE_WORD_WEIGHTS_SQL = f"""
WITH counts AS (
  SELECT file_name, word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY file_name, word
), spread AS (
  SELECT word, count(*) AS files FROM counts GROUP BY word
)
SELECT file_name, word, count, files,
       count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files) AS weight
FROM counts JOIN spread USING (word)
"""

REBALANCE_SQL = "SELECT value FROM text_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, count)`` over every line of ``text_lines``."""
    return ops.word_count(_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, word)``: one row per token occurrence."""
    return ops.line_file_name_words(_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``distinct_words``: an estimate within a few percent."""
    return ops.approx_distinct_words(_lines(spark, data_dir))


def file_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file's words, weighed by use in the file and rarity among files."""
    return ops.file_word_weights(_lines(spark, data_dir))


def rebalance_text_files(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Rewrite all lines as ``n`` even text files; returns a scan of the written files."""
    out = scratch_path(spark, "rebalanced-text")
    rebalance_files(_lines(spark, data_dir), out, n)
    return spark.read.text(out, lineSep="\n")  # a carriage return is part of its line
