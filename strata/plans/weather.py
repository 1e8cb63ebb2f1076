"""Weather jobs over the ``weather_obs`` table (daily station observations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import weather as ops
from strata.session import read_table

WEATHER_ETL_SQL = """
SELECT station, date, value / 10 AS tmax FROM weather_obs
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""

RANGES_CTE = """
WITH readings AS (
  SELECT station, date, observation, value FROM weather_obs
  WHERE qflag IS NULL AND value IS NOT NULL
), ranges AS (
  SELECT x.date, x.station, (x.value - n.value) / 10 AS range
  FROM readings x JOIN readings n ON x.station = n.station AND x.date = n.date
  WHERE x.observation = 'TMAX' AND n.observation = 'TMIN'
)
"""

DAILY_TEMP_RANGE_SQL = RANGES_CTE + "SELECT date, station, range FROM ranges"

MAX_TEMP_RANGE_SQL = RANGES_CTE + """
SELECT date, station, range FROM ranges
QUALIFY rank() OVER (PARTITION BY date ORDER BY range DESC) = 1
"""


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def weather_etl(spark: SparkSession, data_dir: str, prefix: str = "CA") -> DataFrame:
    return ops.weather_etl(_obs(spark, data_dir), prefix)


def daily_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_temp_range(_obs(spark, data_dir))


def max_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.max_temp_range(_obs(spark, data_dir))


def max_temp_range_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.max_temp_range_sql(spark, _obs(spark, data_dir))
