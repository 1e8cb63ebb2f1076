"""Hourly page-view counts: parsing, article filter and the most-viewed page per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.parsing import require, strict_long
from strata.session import broadcast_within, checkpointed

HOUR_PREFIX = "pagecounts-"
DAY = "yyyyMMdd"


def hour_from_file_name(file_name: Column | str = "file_name") -> Column:
    """The 11 characters (``YYYYMMDD-HH``) after ``pagecounts-`` in the file name."""
    fn = F.col(file_name) if isinstance(file_name, str) else file_name
    pos = F.instr(fn, HOUR_PREFIX)
    return F.when(pos > 0, F.substring(fn, pos + len(HOUR_PREFIX), 11))


def _fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), " +")
    n = F.size(parts)
    views = strict_long(F.get(parts, 2))
    return lines.select(
        "*",
        F.get(parts, 0).alias("language"),
        F.get(parts, 1).alias("title"),
        views.alias("views"),
        F.when(n == 4, strict_long(F.get(parts, 3))).alias("bytes"),
        (n.isin(3, 4) & views.isNotNull()).alias("_usable"),
    )


def parse_pagecounts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(hour, language, title, views, bytes)`` from ``(file_name, value)`` lines.

    ``value`` is split at runs of spaces, with no quoting. A line counts when it has
    three or four fields and the third is a 64-bit integer; ``bytes`` is null when absent
    or not an integer. With ``strict`` an unusable line fails the job instead.
    """
    fields = _fields(lines)
    if strict:
        fields = fields.where(require("_usable", "page-count line"))
    return (fields.where(F.col("_usable"))
            .select(hour_from_file_name().alias("hour"), "language", "title", "views", "bytes"))


def pagecount_rejects(lines: DataFrame) -> DataFrame:
    """``(file_name, value)`` of the lines ``parse_pagecounts`` cannot use."""
    return _fields(lines).where(~F.col("_usable")).select("file_name", "value")


def filter_articles(pages: DataFrame, language: str = "en", ignore_case: bool = False) -> DataFrame:
    """Article rows of one language: not the main page, not a ``Special:`` page.

    With ``ignore_case`` the main page is recognised in any letter case.
    """
    title = F.col("title")
    main = (F.lower(title) != "main_page") if ignore_case else (title != "Main_Page")
    return pages.where((F.col("language") == language) & main & ~title.startswith("Special:"))


def hourly_max_views(articles: DataFrame) -> DataFrame:
    """``(hour, max_views)``: the largest single-row view count per hour."""
    return articles.groupBy("hour").agg(F.max("views").alias("max_views"))


def top_pages(articles: DataFrame) -> DataFrame:
    """``(hour, title, views)``: every article row reaching its hour's maximum.

    ``rank() == 1`` per hour plans with a per-task group limit before the shuffle:
    each task ships only its local leaders of each hour, so an hour with a huge number
    of rows never has to be sorted in one task.
    """
    w = Window.partitionBy("hour").orderBy(F.col("views").desc())
    return (articles.where(F.col("views").isNotNull())
            .select("hour", "title", "views", F.rank().over(w).alias("_rank"))
            .where(F.col("_rank") == 1).drop("_rank"))


def top_pages_joined(articles: DataFrame) -> DataFrame:
    """``(hour, views, titles)``: tied titles sorted and joined by ``' ,'``."""
    return (top_pages(articles).groupBy("hour")
            .agg(F.max("views").alias("views"),
                 F.array_join(F.array_sort(F.collect_list("title")), " ,").alias("titles")))


def top_pages_join_back(articles: DataFrame, strategy: str = "broadcast") -> DataFrame:
    """``top_pages`` computed as per-hour maxima joined back to the article rows.

    ``strategy='broadcast'`` ships the maxima (one row per hour, computed once and
    refused if too large) to every task; ``'merge'`` forces a sort-merge
    join that shuffles the articles. Both read the articles twice, which is why
    ``top_pages`` ranks in one pass instead; they exist to compare join strategies.
    """
    maxes = hourly_max_views(articles).withColumnRenamed("hour", "_hour")
    if strategy == "broadcast":
        right = broadcast_within(checkpointed(maxes))
    elif strategy == "merge":
        right = maxes.hint("merge")
    else:
        raise ValueError(f"unknown join strategy {strategy}")
    cond = (F.col("hour") == F.col("_hour")) & (F.col("views") == F.col("max_views"))
    return articles.join(right, cond).select("hour", "title", "views")


def trending_articles(articles: DataFrame, k: int = 10) -> DataFrame:
    """``(day, title, views, previous_views, rise)``: the ``k`` titles of each day whose views
    rose most against the day before, ties at the last place kept.

    Every line counts for its own day and, as previous views, for the next one, so one
    aggregation compares the two days without a join. Days that follow a day without any
    line are left out.
    """
    day = F.substring("hour", 1, 8)
    following = F.date_format(F.date_add(F.try_to_timestamp(day, F.lit(DAY)).cast("date"), 1), DAY)
    nothing = F.lit(0).cast("bigint")
    dated = articles.select(day.alias("day"), following.alias("following"), "title", "views")
    both = dated.select("title", F.explode(F.array(
        F.struct("day", "views", nothing.alias("previous_views"), F.lit(True).alias("own")),
        F.struct(F.col("following").alias("day"), nothing.alias("views"),
                 F.col("views").alias("previous_views"), F.lit(False).alias("own")))).alias("d"))
    compared = (both.select("title", "d.*").groupBy("day", "title")
                .agg(F.sum("views").alias("views"), F.sum("previous_views").alias("previous_views"),
                     F.bool_or("own").alias("own"))
                .withColumn("rise", F.col("views") - F.col("previous_views"))
                .where(F.col("own") & (F.col("rise") > 0)))
    place = F.rank().over(Window.partitionBy("day").orderBy(F.desc("rise")))
    return (compared.withColumn("_place", place).where(F.col("_place") <= k)
            .join(dated.select(F.col("following").alias("day")).distinct(), "day", "left_semi")
            .select("day", "title", "views", "previous_views", "rise"))
