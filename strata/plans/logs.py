"""Access-log jobs over the ``access_lines`` table (one raw log line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import logs as ops
from strata.session import read_table, scratch_path
from strata.sources.tables import read_keyed_table, write_keyed_table

# DuckDB (RE2) form of the log-line pattern; regexp_full_match anchors it to the line.
DUCKDB_LOG_PATTERN = (
    r'(\S+) - - \[(\S+) [+-][0-9]+\] "([A-Z]+) (\S+) HTTP/[0-9]\.[0-9]" ([0-9]+) ([0-9]+)'
)

REQUESTS_CTE = f"""
WITH requests AS (
  SELECT regexp_extract(value, '{DUCKDB_LOG_PATTERN}', 1) AS host,
         try_strptime(regexp_extract(value, '{DUCKDB_LOG_PATTERN}', 2),
                      '%d/%b/%Y:%H:%M:%S') AS datetime,
         regexp_extract(value, '{DUCKDB_LOG_PATTERN}', 4) AS path,
         TRY_CAST(regexp_extract(value, '{DUCKDB_LOG_PATTERN}', 6) AS BIGINT) AS bytes
  FROM access_lines WHERE regexp_full_match(value, '{DUCKDB_LOG_PATTERN}')
), traffic AS (
  SELECT host, count(*) AS requests, sum(bytes) AS total_bytes FROM requests GROUP BY host
), sums AS (
  SELECT count(*) AS n,
         CAST(sum(CAST(requests AS HUGEINT)) AS DECIMAL(38,0)) AS sum_x,
         CAST(sum(CAST(total_bytes AS HUGEINT)) AS DECIMAL(38,0)) AS sum_y,
         CAST(sum(CAST(requests AS HUGEINT) * requests) AS DECIMAL(38,0)) AS sum_x2,
         CAST(sum(CAST(total_bytes AS HUGEINT) * total_bytes) AS DECIMAL(38,0)) AS sum_y2,
         CAST(sum(CAST(requests AS HUGEINT) * total_bytes) AS DECIMAL(38,0)) AS sum_xy
  FROM traffic
), corr AS (
  SELECT CASE WHEN n >= 2 AND n * sum_x2 - sum_x * sum_x > 0 AND n * sum_y2 - sum_y * sum_y > 0
         THEN CAST(n * sum_xy - sum_x * sum_y AS DOUBLE)
              / (sqrt(CAST(n * sum_x2 - sum_x * sum_x AS DOUBLE))
                 * sqrt(CAST(n * sum_y2 - sum_y * sum_y AS DOUBLE))) END AS r
  FROM sums
)
"""

PARSE_ACCESS_LINES_SQL = REQUESTS_CTE + "SELECT host, datetime, path, bytes FROM requests"

ACCESS_LINE_REJECTS_SQL = (
    f"SELECT value FROM access_lines WHERE NOT regexp_full_match(value, '{DUCKDB_LOG_PATTERN}')")

HOST_TRAFFIC_SQL = REQUESTS_CTE + (
    "SELECT host, requests, CAST(total_bytes AS BIGINT) AS total_bytes FROM traffic")

HOST_HOURLY_TRAFFIC_SQL = REQUESTS_CTE + (
    "SELECT host, date_trunc('hour', datetime) AS hour, count(*) AS requests, "
    "CAST(sum(bytes) AS BIGINT) AS total_bytes FROM requests GROUP BY ALL")

# Read at once, no line is late.
HOST_WINDOWS_SQL = REQUESTS_CTE + (
    "SELECT host, time_bucket(INTERVAL 10 MINUTE, datetime) AS window_start, count(*) AS requests, "
    "CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(0 AS BIGINT) AS late_requests "
    "FROM requests WHERE datetime IS NOT NULL GROUP BY ALL")

HOST_SESSIONS_SQL = REQUESTS_CTE + """
, begun AS (
  SELECT *, coalesce(datetime > lag(datetime) OVER (PARTITION BY host ORDER BY datetime)
                                + INTERVAL 30 MINUTE, true) AS begins
  FROM requests WHERE datetime IS NOT NULL
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY host ORDER BY datetime) AS visit FROM begun
)
SELECT host, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY host, visit
"""

PAGE_TRANSITIONS_SQL = REQUESTS_CTE + """
, following AS (
  SELECT datetime, path, lead(datetime) OVER ahead AS next_time, lead(path) OVER ahead AS next_path
  FROM requests WHERE datetime IS NOT NULL WINDOW ahead AS (PARTITION BY host ORDER BY datetime, path)
), steps AS (
  SELECT path AS from_path, next_path AS to_path, count(*) AS steps FROM following
  WHERE next_time <= datetime + INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT *, steps / sum(steps) OVER (PARTITION BY from_path) AS share FROM steps
"""

MOMENT_SUMS_SQL = REQUESTS_CTE + "SELECT * FROM sums"

LOG_CORRELATION_SQL = REQUESTS_CTE + "SELECT r, r * r AS r2 FROM corr"

STORED_LOG_CORRELATION_SQL = LOG_CORRELATION_SQL


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_access_logs(_lines(spark, data_dir))


def access_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: unusable lines are written to their own folder and returned."""
    out = scratch_path(spark, "access-rejects")
    ops.access_line_rejects(_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.host_traffic(ops.parse_access_logs(_lines(spark, data_dir)))


def host_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per host and hour."""
    return ops.host_hourly_traffic(ops.parse_access_logs(_lines(spark, data_dir)))


def moment_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    traffic = ops.host_traffic(ops.parse_access_logs(_lines(spark, data_dir)))
    return ops.moment_sums(traffic, "requests", "total_bytes")


def log_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_correlation(ops.parse_access_logs(_lines(spark, data_dir)))


def store_requests(lines: DataFrame, table: str | None, format: str = "parquet",
                   **options: str) -> None:
    """Append parsed requests with fresh ids to the table at ``table``, keyed by
    ``(host, id)``; ``format`` and ``options`` name another store than Parquet files."""
    write_keyed_table(ops.with_request_ids(ops.parse_access_logs(lines)), table,
                      ["host", "id"], "append", format, **options)


def load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log lines into a fresh stored table and return a scan of it."""
    table = scratch_path(spark, "request-table")
    store_requests(_lines(spark, data_dir), table)
    return spark.read.parquet(table).select("host", "id", "datetime", "path", "bytes")


def stored_log_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host correlation from the stored request table, reading only host and bytes."""
    table = scratch_path(spark, "request-table")
    store_requests(_lines(spark, data_dir), table)
    stored = read_keyed_table(spark, table, columns=["host", "bytes"])
    return ops.traffic_correlation(stored)


def host_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of every host: begin, end, requests and bytes."""
    return ops.host_sessions(ops.parse_access_logs(_lines(spark, data_dir)), gap_minutes)


def page_transitions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Steps from page to page within the visits of all hosts."""
    return ops.page_transitions(ops.parse_access_logs(_lines(spark, data_dir)), gap_minutes)


def store_daily_hosts(lines: DataFrame, table: str) -> None:
    """Add the daily host sketches of new log lines to the Parquet table at ``table``."""
    ops.daily_host_sketches(ops.parse_access_logs(lines)).write.mode("append").parquet(table)


def distinct_hosts_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different hosts in every range of days, from the stored daily sketches alone."""
    table = scratch_path(spark, "daily-hosts")
    store_daily_hosts(_lines(spark, data_dir), table)
    return ops.distinct_hosts_by_range(spark.read.parquet(table))
