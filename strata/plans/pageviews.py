"""Page-view jobs over the ``pagecount_lines`` table (``file_name, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import pageviews as ops
from strata.session import read_table, scratch_path

# DuckDB: typed rows of the usable lines, then the English articles.
PARSED_CTE = """
WITH split AS (
  SELECT file_name, value, string_split_regex(value, ' +') AS f FROM pagecount_lines
), fields AS (
  SELECT file_name, value, f, len(f) AS n,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS views,
    CASE WHEN len(f) = 4 AND regexp_full_match(f[4], '[+-]?[0-9]+')
         THEN TRY_CAST(f[4] AS BIGINT) END AS bytes
  FROM split
), pages AS (
  SELECT CASE WHEN strpos(file_name, 'pagecounts-') > 0
              THEN substr(file_name, strpos(file_name, 'pagecounts-') + 11, 11) END AS hour,
         f[1] AS language, f[2] AS title, views, bytes
  FROM fields WHERE n IN (3, 4) AND views IS NOT NULL
), articles AS (
  SELECT * FROM pages
  WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
), top AS (
  SELECT hour, title, views FROM articles
  QUALIFY rank() OVER (PARTITION BY hour ORDER BY views DESC) = 1
)
"""

PARSE_PAGECOUNT_LINES_SQL = PARSED_CTE + "SELECT hour, language, title, views, bytes FROM pages"

PAGECOUNT_LINE_REJECTS_SQL = PARSED_CTE + (
    "SELECT file_name, value FROM fields WHERE NOT (n IN (3, 4) AND views IS NOT NULL)")

FILTER_ARTICLES_SQL = PARSED_CTE + "SELECT hour, title, views, bytes FROM articles"

HOURLY_MAX_VIEWS_SQL = PARSED_CTE + (
    "SELECT hour, max(views) AS max_views FROM articles GROUP BY hour")

HOURLY_MAX_VIEWS_ANY_CASE_SQL = PARSED_CTE + """
SELECT hour, max(views) AS max_views FROM pages
WHERE language = 'en' AND lower(title) <> 'main_page' AND NOT starts_with(title, 'Special:')
GROUP BY hour
"""

TOP_PAGE_PER_HOUR_SQL = PARSED_CTE + "SELECT hour, title, views FROM top"

TOP_PAGE_PER_HOUR_JOINED_SQL = PARSED_CTE + """
SELECT hour, max(views) AS views, array_to_string(list_sort(list(title)), ' ,') AS titles
FROM top GROUP BY hour
"""

TRENDING_ARTICLES_SQL = PARSED_CTE + """
, daily AS (
  SELECT substr(hour, 1, 8) AS day, title, sum(views) AS views FROM articles GROUP BY ALL
), compared AS (
  SELECT d.day, d.title, d.views, coalesce(p.views, 0) AS previous_views,
         d.views - coalesce(p.views, 0) AS rise
  FROM daily d LEFT JOIN daily p ON p.title = d.title
    AND try_strptime(p.day, '%Y%m%d') + INTERVAL 1 DAY = try_strptime(d.day, '%Y%m%d')
  WHERE try_strptime(d.day, '%Y%m%d') IN (
    SELECT try_strptime(day, '%Y%m%d') + INTERVAL 1 DAY FROM daily)
)
SELECT day, title, CAST(views AS BIGINT) AS views, CAST(previous_views AS BIGINT) AS previous_views,
       CAST(rise AS BIGINT) AS rise
FROM compared WHERE rise > 0
QUALIFY rank() OVER (PARTITION BY day ORDER BY rise DESC) <= 10
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pagecount_lines")


def _articles(spark: SparkSession, data_dir: str, ignore_case: bool = False) -> DataFrame:
    return ops.filter_articles(ops.parse_pagecounts(_lines(spark, data_dir)),
                               ignore_case=ignore_case)


def parse_pagecount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_pagecounts(_lines(spark, data_dir))


def pagecount_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: unusable lines are written to their own folder and returned."""
    out = scratch_path(spark, "pagecount-rejects")
    ops.pagecount_rejects(_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def filter_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _articles(spark, data_dir).select("hour", "title", "views", "bytes")


def hourly_max_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_max_views(_articles(spark, data_dir))


def hourly_max_views_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_max_views(_articles(spark, data_dir, ignore_case=True))


def top_page_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_pages(_articles(spark, data_dir))


def top_page_per_hour_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_pages_joined(_articles(spark, data_dir))


def top_page_per_hour_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top page per hour by joining the broadcast per-hour maxima back to the articles."""
    return ops.top_pages_join_back(_articles(spark, data_dir), "broadcast")


def top_page_per_hour_sortmerge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top page per hour by a sort-merge join of the per-hour maxima and the articles."""
    return ops.top_pages_join_back(_articles(spark, data_dir), "merge")


def trending_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """English articles whose daily views rose most against the day before."""
    return ops.trending_articles(_articles(spark, data_dir), k)
