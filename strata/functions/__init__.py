"""Column expressions shared by several jobs. Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation on the executors."""

from strata.functions.parsing import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    LOG_LINE_PATTERN,
    strict_double,
    strict_long,
)
from strata.functions.text import WORD_SEPARATORS, word_array

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "LOG_LINE_PATTERN",
    "WORD_SEPARATORS",
    "strict_double",
    "strict_long",
    "word_array",
]
