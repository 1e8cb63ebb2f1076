"""Formatting of report lines as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_line(orderkey: str = "orderkey", price: str = "totalprice",
               names: str = "part_names") -> Column:
    """``Order #<key> $<price, two decimals>: <names joined by ', '>``.

    The price goes through ``decimal(18,2)`` and a string cast, which always prints
    exactly two decimals (``format_string('%.2f')`` does not accept decimals).
    """
    return F.concat(
        F.lit("Order #"),
        F.col(orderkey).cast("string"),
        F.lit(" $"),
        F.col(price).cast("decimal(18,2)").cast("string"),
        F.lit(": "),
        F.array_join(F.col(names), ", "),
    )


def _json_array(fields) -> Column:
    items = [_json_array(f) if isinstance(f, (list, tuple)) else F.col(f).cast("variant")
             for f in fields]
    return F.array(*items).cast("variant")


def json_array_line(*fields) -> Column:
    """A positional JSON array text of the given columns; a list nests an inner array.

    ``json_array_line("subreddit", "avg_score")`` gives ``["news",1.5]`` and
    ``json_array_line("subreddit", ["score", "author"])`` gives ``["news",[6,"a"]]``.
    """
    return F.to_json(_json_array(fields))


def ordered_report(df: DataFrame, by: list[Column | str], limit: int | None = None) -> DataFrame:
    """Rows in a total order (ascending names, or columns such as ``F.desc("x")``),
    optionally only the first ``limit``; with a limit Spark keeps a top-k per task."""
    out = df.orderBy(*by)
    return out.limit(limit) if limit is not None else out


def json_array_report(df: DataFrame, fields: list) -> DataFrame:
    """``(line)``: each row as a positional JSON array of ``fields`` (lists nest)."""
    return df.select(json_array_line(*fields).alias("line"))
