"""Model jobs: colour names from RGB/LAB and next-day highs from station data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.colour import lab_sql
from strata.operators import ml
from strata.session import checkpointed, read_table, scratch_path

COLOUR_RULE_F1_SQL = """
WITH p AS (
  SELECT word AS l,
         CASE WHEN greatest(R, G, B) < 80 THEN 'black' WHEN least(R, G, B) > 175 THEN 'white'
              WHEN R >= G AND R >= B THEN 'red' WHEN G >= B THEN 'green' ELSE 'blue' END AS p
  FROM colour_samples
), per AS (
  SELECT l, count(*) AS support, sum(CASE WHEN l = p THEN 1 ELSE 0 END) AS tp,
         (SELECT count(*) FROM p q WHERE q.p = p.l) AS predicted
  FROM p GROUP BY l
), f AS (
  SELECT support, tp,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec, tp / support AS rec
  FROM per
)
SELECT sum(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END * support)
         / sum(support) AS f1,
       sum(tp) / sum(support) AS accuracy
FROM f
"""

COLOUR_LABEL_INDEX_SQL = """
SELECT word, CAST(row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS INTEGER) AS label,
       count(*) AS count
FROM colour_samples GROUP BY word
"""

PAIRS_CTE = """
WITH pairs AS (
  SELECT t.station, t.date, t.latitude, t.longitude, t.elevation,
         CAST(dayofyear(t.date) AS INTEGER) AS day_of_year, t.tmax, y.tmax AS yesterday_tmax
  FROM daily_highs t JOIN daily_highs y ON t.station = y.station AND t.date = y.date + 1
)
"""

PREVIOUS_DAY_FEATURES_SQL = PAIRS_CTE + "SELECT * FROM pairs"

FILL_MISSING_HIGHS_SQL = """
WITH daily AS (
  SELECT station, date, avg(tmax) AS tmax,
         lead(date) OVER (PARTITION BY station ORDER BY date) AS next_date,
         lead(avg(tmax)) OVER (PARTITION BY station ORDER BY date) AS next_tmax
  FROM daily_highs GROUP BY station, date
), days AS (
  SELECT *, unnest(range(0, coalesce(next_date - date, 1))) AS i FROM daily
)
SELECT station, date + CAST(i AS INTEGER) AS date,
       CASE WHEN i = 0 THEN tmax ELSE tmax + i * (next_tmax - tmax) / (next_date - date) END AS tmax,
       i > 0 AS filled
FROM days
"""

CALENDAR_FEATURES_SQL = """
SELECT station, date, latitude, longitude, elevation,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year, tmax
FROM daily_highs
"""

TMAX_PERSISTENCE_SCORES_SQL = PAIRS_CTE + """
SELECT count(*) AS n,
       CASE WHEN var_pop(tmax) * count(*) > 0
            THEN 1 - sum((tmax - yesterday_tmax) ^ 2) / (var_pop(tmax) * count(*)) END AS r2,
       sqrt(avg((tmax - yesterday_tmax) ^ 2)) AS rmse
FROM pairs
"""

# The LAB expressions are portable SQL, so DuckDB evaluates the same conversion.
COLOUR_LAB_FEATURES_SQL = "SELECT R, G, B, word, " + ", ".join(
    f"{expr} AS {name}" for name, expr in lab_sql().items()) + " FROM colour_samples"


def _colours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "colour_samples")


def _highs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_highs")


# ------------------------------------------------------------------ colours

def colour_lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.lab_features(_colours(spark, data_dir))


def colour_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.label_index(_colours(spark, data_dir))


def colour_rule_prediction(colours: DataFrame) -> DataFrame:
    """Stand-in colour namer from the brightest and darkest channels."""
    r, g, b = F.col("R"), F.col("G"), F.col("B")
    pred = (F.when(F.greatest(r, g, b) < 80, "black")
             .when(F.least(r, g, b) > 175, "white")
             .when((r >= g) & (r >= b), "red")
             .when(g >= b, "green").otherwise("blue"))
    return colours.select(F.col("word").alias("label"), pred.alias("prediction"))


def colour_rule_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.weighted_f1(colour_rule_prediction(_colours(spark, data_dir)))


def colour_model_f1(colours: DataFrame, lab: bool, max_iter: int = 1000,
                    model_path: str | None = None) -> DataFrame:
    """Split by a seeded hash of the whole row, fit on training rows, score validation."""
    train, validation = ml.split_rows(colours, ["R", "G", "B", "word"])
    model = ml.fit_colour_model(train, lab=lab, max_iter=max_iter)
    if model_path:
        model.write().overwrite().save(model_path)
    return ml.colour_score(model, validation)


def colour_rgb_model(spark: SparkSession, data_dir: str, max_iter: int = 1000) -> DataFrame:
    return colour_model_f1(_colours(spark, data_dir), lab=False, max_iter=max_iter)


def colour_lab_model(spark: SparkSession, data_dir: str, max_iter: int = 1000) -> DataFrame:
    return colour_model_f1(_colours(spark, data_dir), lab=True, max_iter=max_iter)


# ------------------------------------------------------------------ daily highs

def previous_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.previous_day_features(_highs(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.calendar_features(_highs(spark, data_dir))


def train_validation_split(spark: SparkSession, data_dir: str, fraction: float = 0.75,
                           seed: int = 123) -> DataFrame:
    return ml.train_validation_split(_highs(spark, data_dir), ["station", "date"], fraction, seed)


def tmax_persistence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.persistence_scores(ml.previous_day_features(_highs(spark, data_dir)))


def tmax_rows(highs: DataFrame, use_yesterday: bool = True) -> tuple[DataFrame, list[str]]:
    """Model rows and feature names: previous-day pairs (paired before splitting) or
    calendar rows, without nulls in the features."""
    if use_yesterday:
        rows, features = ml.previous_day_features(highs), ml.TMAX_FEATURES
    else:
        rows, features = ml.calendar_features(highs), ml.CALENDAR_FEATURES
    return ml.complete_rows(rows, features), features


def train_tmax(highs: DataFrame, model_path: str, use_yesterday: bool = True,
               max_iter: int = 100) -> tuple[PipelineModel, DataFrame, list[str]]:
    """Fit the daily-high model on the training split, save it (overwriting) and return
    (model, validation rows, feature names)."""
    rows, features = tmax_rows(highs, use_yesterday)
    train, validation = ml.split_rows(rows, ["station", "date"])
    model = ml.fit_tmax_model(train, features, max_iter)
    model.write().overwrite().save(model_path)
    return model, validation, features


def _fit_scores(spark: SparkSession, data_dir: str, use_yesterday: bool,
                max_iter: int) -> DataFrame:
    path = scratch_path(spark, "tmax-model")
    model, validation, _ = train_tmax(_highs(spark, data_dir), path, use_yesterday, max_iter)
    return ml.regression_scores(model.transform(validation)).select("r2", "rmse")


def tmax_model_train(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    return _fit_scores(spark, data_dir, True, max_iter)


def tmax_model_calendar(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    return _fit_scores(spark, data_dir, False, max_iter)


def _saved_tmax(spark: SparkSession, data_dir: str, max_iter: int, saved: str | None) -> str:
    """``saved``, or the path of a model that is trained and saved now."""
    if saved is None:
        saved = scratch_path(spark, "tmax-model")
        train_tmax(_highs(spark, data_dir), saved, True, max_iter)
    return saved


def tmax_feature_importance(spark: SparkSession, data_dir: str, max_iter: int = 100,
                            saved: str | None = None) -> DataFrame:
    """How much each feature counts in the model at ``saved`` (default: one trained now)."""
    model = PipelineModel.load(_saved_tmax(spark, data_dir, max_iter, saved))
    return spark.createDataFrame(ml.feature_importances(model, ml.TMAX_FEATURES),
                                 "feature string, importance double")


def tmax_saved_model_scores(spark: SparkSession, data_dir: str, max_iter: int = 100,
                            saved: str | None = None) -> DataFrame:
    """Score the validation rows with the model at ``saved`` (default: one trained now)."""
    path = _saved_tmax(spark, data_dir, max_iter, saved)
    _, validation = ml.split_rows(tmax_rows(_highs(spark, data_dir))[0], ["station", "date"])
    return ml.score_saved_model(path, validation).select("station", "date", "tmax", "prediction")


def next_day_forecast(spark: SparkSession, data_dir: str, max_iter: int = 100,
                      saved: str | None = None) -> DataFrame:
    """Forecast the day after each station's latest reading with the model at ``saved``
    (default: one trained now)."""
    path = _saved_tmax(spark, data_dir, max_iter, saved)
    return ml.forecast_next_day(PipelineModel.load(path), _highs(spark, data_dir))


def fill_missing_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily highs without gaps."""
    return ml.fill_missing_highs(_highs(spark, data_dir))


def compare_unseen(highs: DataFrame, max_iter: int = 100) -> DataFrame:
    """``(features, data, n, r2, rmse)``: how well the daily-high model, with and without
    yesterday's high, fits its training rows, other rows of the same stations, and stations
    that it never saw. Both models learn from the same rows; without any, nothing is scored.
    They are fitted side by side, as the many short jobs of one leave cores free.
    """
    rows = checkpointed(ml.mark_unseen_stations(
        ml.complete_rows(ml.previous_day_features(highs), ml.TMAX_FEATURES)))
    training = rows.where("data = 'training'")
    sets = highs.sparkSession.createDataFrame([("training",), ("validation",), ("unseen",)], "data string")
    kinds = {"without_yesterday": ml.CALENDAR_FEATURES, "with_yesterday": ml.TMAX_FEATURES}

    def fit(features: list[str]) -> PipelineModel:
        return ml.fit_tmax_model(training, features, max_iter)

    models = [None, None]
    if not training.isEmpty():
        with ThreadPoolExecutor(len(kinds)) as pool:
            models = [f.result() for f in [pool.submit(inheritable_thread_target(fit), k) for k in kinds.values()]]
    found = []
    for name, model in zip(kinds, models):
        scored = model.transform(rows) if model else rows.withColumn("prediction", F.lit(0.0)).limit(0)
        found.append(sets.join(ml.regression_scores(scored, by=("data",)), "data", "left").select(
            F.lit(name).alias("features"), "data", F.coalesce("n", F.lit(0)).alias("n"), "r2", "rmse"))
    return found[0].union(found[1])


def tmax_unseen_stations(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """Does the daily-high model overfit? Its fit on known and on unseen stations."""
    return compare_unseen(_highs(spark, data_dir), max_iter)


def monthly_scores(rows: DataFrame, model_path: str) -> DataFrame:
    """``(month, n, r2, rmse, persistence_rmse)`` of the saved daily-high model on ``rows`` (with
    yesterday's high), beside the rule "tomorrow's high equals today's"."""
    months = ml.score_saved_model(model_path, rows.withColumn("month", F.trunc("date", "month")))
    rule = ml.regression_scores(months, prediction="yesterday_tmax", by=("month",))
    return ml.regression_scores(months, by=("month",)).join(
        rule.select("month", F.col("rmse").alias("persistence_rmse")), "month")


def later_scores(highs: DataFrame, model_path: str, max_iter: int = 100) -> DataFrame:
    """``monthly_scores`` on the last quarter of the time span, of a model that is fitted on the
    rows before and saved at ``model_path``. One day's rows alone give no result."""
    rows = checkpointed(ml.complete_rows(ml.previous_day_features(highs), ml.TMAX_FEATURES))
    first, last = rows.agg(F.min("date"), F.max("date")).first()
    if first == last:
        return rows.sparkSession.createDataFrame(
            [], "month date, n long, r2 double, rmse double, persistence_rmse double")
    late = 4 * F.date_diff("date", F.lit(first)) > 3 * (last - first).days
    ml.fit_tmax_model(rows.where(~late), ml.TMAX_FEATURES, max_iter).write().overwrite().save(model_path)
    return monthly_scores(rows.where(late), model_path)


def tmax_later_readings(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """Does the saved daily-high model hold for later readings?"""
    return later_scores(_highs(spark, data_dir), scratch_path(spark, "tmax-model"), max_iter)
