"""Station observations: ETL to degrees, daily temperature ranges and the widest range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Headerless observation CSV: station, date (yyyyMMdd), element, value in tenths, flags.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obstime", T.StringType()),
])


def weather_etl(obs: DataFrame, prefix: str = "CA") -> DataFrame:
    """``(station, date, tmax)``: unflagged daily highs of stations starting ``prefix``,
    converted from tenths to degrees."""
    return (obs.where(F.col("qflag").isNull() & F.col("station").startswith(prefix)
                      & (F.col("observation") == "TMAX"))
            .select("station", "date", (F.col("value") / 10).cast("double").alias("tmax")))


def _readings(obs: DataFrame, element: str, name: str) -> DataFrame:
    return (obs.where(F.col("qflag").isNull() & F.col("value").isNotNull()
                      & (F.col("observation") == element))
            .select("station", "date", F.col("value").alias(name)))


def daily_temp_range(obs: DataFrame) -> DataFrame:
    """``(date, station, range)``: every unflagged TMAX paired with every unflagged TMIN of
    the same station and date; range in degrees.

    This stays a join, not a pivot: repeated or re-issued readings multiply and unpaired
    readings vanish, which a pivot would hide.
    """
    tmax = _readings(obs, "TMAX", "tmax")
    tmin = _readings(obs, "TMIN", "tmin")
    return (tmax.join(tmin, ["station", "date"])
            .select("date", "station", ((F.col("tmax") - F.col("tmin")) / 10).cast("double")
                    .alias("range")))


def max_temp_range(obs: DataFrame) -> DataFrame:
    """``(date, station, range)``: the widest ranges of each date, ties kept.

    Ranked with ``rank() == 1`` per date, which Spark plans with a per-task group limit
    before the shuffle.
    """
    w = Window.partitionBy("date").orderBy(F.col("range").desc())
    return (daily_temp_range(obs).select("*", F.rank().over(w).alias("_rank"))
            .where(F.col("_rank") == 1).drop("_rank"))


# The same job as one SQL statement; ``{observations}`` names the observation view.
MAX_TEMP_RANGE_STATEMENT = """
WITH readings AS (
  SELECT station, date, observation, value FROM {observations}
  WHERE qflag IS NULL AND value IS NOT NULL
), ranges AS (
  SELECT x.date, x.station, CAST((x.value - n.value) / 10 AS DOUBLE) AS range
  FROM readings x JOIN readings n
    ON x.station = n.station AND x.date = n.date
  WHERE x.observation = 'TMAX' AND n.observation = 'TMIN'
), ranked AS (
  SELECT date, station, range, RANK() OVER (PARTITION BY date ORDER BY range DESC) AS r
  FROM ranges
)
SELECT date, station, range FROM ranked WHERE r = 1
"""


def max_temp_range_sql(spark: SparkSession, obs: DataFrame) -> DataFrame:
    """``max_temp_range`` stated as a single SQL statement over a named view."""
    return spark.sql(MAX_TEMP_RANGE_STATEMENT, observations=obs)
