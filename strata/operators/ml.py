"""Features, splits, metrics and fitted pipelines for the colour and daily-high models.

Metrics are plain DataFrame aggregations (one pass, partial aggregation per task), so
they run where the predictions are and only one row reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.colour import lab_sql, lab_statement
from strata.session import checkpointed

SEED = 123
TRAIN_FRACTION = 0.75
RGB_FEATURES = ["R", "G", "B"]
LAB_FEATURES = ["labL", "labA", "labB"]
TMAX_FEATURES = ["latitude", "longitude", "elevation", "day_of_year", "yesterday_tmax"]
CALENDAR_FEATURES = ["latitude", "longitude", "elevation", "day_of_year"]

_HASH_BUCKETS = 1 << 24


# ---------------------------------------------------------------- features and splits

def lab_features(colours: DataFrame) -> DataFrame:
    """Add CIELAB ``labL, labA, labB`` to an RGB table; other columns pass through."""
    return colours.select("*", *[F.expr(e).alias(n) for n, e in lab_sql().items()])


def calendar_features(highs: DataFrame) -> DataFrame:
    """Daily highs with ``day_of_year``."""
    return highs.select("station", "date", "latitude", "longitude", "elevation",
                        F.dayofyear("date").alias("day_of_year"), "tmax")


def previous_day_features(highs: DataFrame) -> DataFrame:
    """Each row paired with every row of the same station exactly one day earlier.

    An equi-join on ``(station, date)`` against the table shifted by one day: gaps drop
    rows (a bare ``lag`` would pair across gaps) and repeated rows multiply.
    """
    yesterday = highs.select("station", F.date_add("date", 1).alias("date"),
                             F.col("tmax").alias("yesterday_tmax"))
    return (highs.join(yesterday, ["station", "date"])
            .select("station", "date", "latitude", "longitude", "elevation",
                    F.dayofyear("date").alias("day_of_year"), "tmax", "yesterday_tmax"))


def fill_missing_highs(highs: DataFrame) -> DataFrame:
    """``(station, date, tmax, filled)`` for every day from a station's first date to its last.

    A day with readings has their mean; a missing one lies on the straight line between the
    nearest days with readings.
    """
    daily = highs.groupBy("station", "date").agg(F.avg("tmax").alias("tmax"))
    ahead = Window.partitionBy("station").orderBy("date")
    days = F.coalesce(F.date_diff(F.lead("date").over(ahead), "date"), F.lit(1))
    step = F.coalesce((F.lead("tmax").over(ahead) - F.col("tmax")) / days, F.lit(0.0))
    return (daily.select("*", days.alias("_days"), step.alias("_step"))
            .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
            .select("station", F.date_add("date", F.col("_i")).alias("date"),
                    (F.col("tmax") + F.col("_i") * F.col("_step")).alias("tmax"),
                    (F.col("_i") > 0).alias("filled")))


def split_fraction(keys: list[str], seed: int = SEED) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(_HASH_BUCKETS)) / F.lit(float(_HASH_BUCKETS))


def train_validation_split(df: DataFrame, keys: list[str], fraction: float = TRAIN_FRACTION,
                           seed: int = SEED) -> DataFrame:
    """Add ``split`` = ``train`` (about ``fraction`` of rows) or ``validation``.

    The split is a seeded hash of the key columns, so rows sharing keys share a split and
    the result is the same on every run and under any partitioning.
    """
    return df.withColumn(
        "split", F.when(split_fraction(keys, seed) < fraction, "train").otherwise("validation"))


def split_rows(df: DataFrame, keys: list[str], fraction: float = TRAIN_FRACTION,
               seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(training rows, validation rows) of ``train_validation_split``."""
    u = split_fraction(keys, seed)
    return df.where(u < fraction), df.where(u >= fraction)


def assemble_features(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Add a vector column ``out`` from the numeric columns ``cols``."""
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


def index_labels(df: DataFrame, col: str = "word", out: str = "label") -> DataFrame:
    """Add ``out``: the index of ``col``'s value, most frequent first (ties by value).

    Counting is a distributed aggregation; only the distinct labels reach the driver,
    as the fitted indexer's vocabulary.
    """
    indexer = StringIndexer(inputCol=col, outputCol=out, handleInvalid="error",
                            stringOrderType="frequencyDesc")
    return indexer.fit(df).transform(df)


# ---------------------------------------------------------------- metrics

def label_index(df: DataFrame, col: str = "word") -> DataFrame:
    """``(word, label, count)``: words numbered most frequent first, ties by word.

    The distinct words are sorted by range over all tasks; each is numbered within its
    partition, behind all words of the partitions before. Only the partitions' sizes meet in
    one task.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col(col).asc()]
    laid = checkpointed(counts.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    parts = laid.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    return laid.join(parts.select("_part", (before - F.col("_first")).alias("_shift")), "_part").select(
        col, (F.col("_row") + F.col("_shift")).cast("int").alias("label"), "count")


def weighted_f1(predictions: DataFrame, label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """One row ``(f1, accuracy)``: support-weighted F1 over the labels that occur.

    For each label w: precision = correct w predictions / w predictions (0 if none),
    recall = correct / w labels, F1_w = 2PR/(P+R) (0 if both are 0); f1 is the sum of
    F1_w times the share of rows labelled w.
    """
    pairs = predictions.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    by_label = pairs.groupBy("l").agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0)).alias("tp"))
    by_pred = pairs.groupBy(F.col("p").alias("l")).agg(F.sum("n").alias("predicted"))
    per = by_label.join(by_pred, "l", "left")
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("support")
    f1 = F.when(precision + recall > 0,
                2 * precision * recall / (precision + recall)).otherwise(0.0)
    return per.agg(
        (F.sum(f1 * F.col("support")) / F.sum("support")).alias("f1"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"))


def regression_scores(predictions: DataFrame, label: str = "tmax",
                      prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """One row ``(n, r2, rmse)``, or one for each group ``by``: r2 = 1 - SSE / SST around the
    mean label.

    r2 is null when the labels are constant; r2 and rmse are null without rows.
    """
    err = F.col(label) - F.col(prediction)
    agg = predictions.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(err * err).alias("sse"),
                                       F.var_pop(F.col(label)).alias("var"))
    sst = F.col("var") * F.col("n")
    return agg.select(
        *by, "n",
        F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"),
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"))


def mark_unseen_stations(rows: DataFrame, share: float = 0.25, seed: int = SEED) -> DataFrame:
    """Add ``data``: ``unseen`` for about ``share`` of the stations, ``training`` or
    ``validation`` for the rows of the others.

    Of two or more stations, the first by hash is always unseen and the last never.
    """
    draw = F.struct(split_fraction(["station"], seed).alias("u"), F.col("station"))
    first, last = rows.agg(F.min(draw), F.max(draw)).first()
    if first is None or first == last:
        unseen = F.lit(False)
    else:
        unseen = ((F.col("station") == first["station"])
                  | (split_fraction(["station"], seed) < share) & (F.col("station") != last["station"]))
    return rows.withColumn("data", F.when(unseen, "unseen").when(
        split_fraction(["station", "date"], seed) < TRAIN_FRACTION, "training").otherwise("validation"))


def persistence_scores(pairs: DataFrame) -> DataFrame:
    """``(n, r2, rmse)`` of the rule "tomorrow's high equals today's"."""
    return regression_scores(pairs.withColumn("prediction", F.col("yesterday_tmax")))


# ---------------------------------------------------------------- colour classifiers

def colour_stages(n_words: int, lab: bool = False, hidden: int = 30,
                  max_iter: int = 1000, seed: int = SEED) -> tuple[list, MultilayerPerceptronClassifier]:
    """(feature stages, network) of the colour classifier.

    Feature stages: [LAB conversion], feature vector, word index (most frequent first;
    an unseen word is an error). Network: feed-forward ``features-hidden-n_words``.
    """
    stages = []
    features = RGB_FEATURES
    if lab:
        stages.append(SQLTransformer(statement=lab_statement()))
        features = LAB_FEATURES
    stages += [
        VectorAssembler(inputCols=features, outputCol="features"),
        StringIndexer(inputCol="word", outputCol="label", handleInvalid="error",
                      stringOrderType="frequencyDesc"),
    ]
    net = MultilayerPerceptronClassifier(layers=[len(features), hidden, n_words],
                                         maxIter=max_iter, seed=seed)
    return stages, net


def colour_pipeline(n_words: int, lab: bool = False, hidden: int = 30,
                    max_iter: int = 1000, seed: int = SEED) -> Pipeline:
    """The whole colour classifier as one unfitted pipeline."""
    stages, net = colour_stages(n_words, lab, hidden, max_iter, seed)
    return Pipeline(stages=stages + [net])


def fit_colour_model(train: DataFrame, lab: bool = False, max_iter: int = 1000,
                     seed: int = SEED) -> PipelineModel:
    """Fit the colour classifier on ``train``; one output unit per distinct word.

    The feature stages are fitted first and the network trains on their cached output,
    so its many optimizer passes do not recompute the features; the result is one
    ``PipelineModel`` holding every stage, LAB conversion included.
    """
    n_words = train.select("word").distinct().count()
    stages, net = colour_stages(max(n_words, 2), lab=lab, max_iter=max_iter, seed=seed)
    prep = Pipeline(stages=stages).fit(train)
    features = prep.transform(train).select("features", "label").cache()
    try:
        fitted = net.fit(features)
    finally:
        features.unpersist()
    return PipelineModel(stages=list(prep.stages) + [fitted])


def colour_score(model: PipelineModel, validation: DataFrame) -> DataFrame:
    """One row ``f1``: weighted F1 of ``model`` on the validation rows."""
    return weighted_f1(model.transform(validation)).select("f1")


# ---------------------------------------------------------------- daily-high regressor

def tmax_pipeline(features: list[str], max_iter: int = 100, seed: int = SEED) -> Pipeline:
    """Feature vector and gradient-boosted regression trees predicting ``tmax``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="tmax", maxIter=max_iter, seed=seed),
    ])


def fit_tmax_model(train: DataFrame, features: list[str], max_iter: int = 100,
                   seed: int = SEED) -> PipelineModel:
    train = train.select(*features, "tmax").cache()
    try:
        return tmax_pipeline(features, max_iter, seed).fit(train)
    finally:
        train.unpersist()


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no null in ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def feature_importances(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """``(feature, importance)`` pairs of the fitted trees (normalised to sum to 1)."""
    trees = model.stages[-1]
    return list(zip(features, [float(v) for v in trees.featureImportances.toArray()]))


def score_saved_model(path: str, df: DataFrame) -> DataFrame:
    """Load the pipeline saved at ``path`` and add its ``prediction`` to ``df``."""
    return PipelineModel.load(path).transform(df)


def forecast_next_day(model: PipelineModel, highs: DataFrame) -> DataFrame:
    """``(station, date, prediction)`` for the day after each station's last reading."""
    return model.transform(next_day_inputs(highs)).select("station", "date", "prediction")


def next_day_inputs(highs: DataFrame) -> DataFrame:
    """Per station: the day after its latest reading and that reading as yesterday's high.

    The place is that of the latest reading with all coordinates, so that a station that moved
    is never put where it was not; stations without such a reading give no row.
    """
    place = F.struct("latitude", "longitude", "elevation")
    whole = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("elevation").isNotNull()
    last = highs.groupBy("station").agg(
        F.max(F.when(whole, F.struct("date", place.alias("place")))).alias("_at"),
        F.max(F.struct("date", "tmax")).alias("_r")).where("_at is not null").select(
        "station", F.col("_r.date").alias("_last"), F.struct("_at.place.*", "_r.tmax").alias("_l"))
    nxt = F.date_add("_last", 1)
    return last.select("station", nxt.alias("date"),
                       F.col("_l.latitude").alias("latitude"),
                       F.col("_l.longitude").alias("longitude"),
                       F.col("_l.elevation").alias("elevation"),
                       F.dayofyear(nxt).alias("day_of_year"),
                       F.col("_l.tmax").alias("yesterday_tmax"))


# ---------------------------------------------------------------- named entry points

def train_rgb_classifier(train: DataFrame, max_iter: int = 1000) -> PipelineModel:
    """Colour name from R, G, B: network 3-30-words, seed 123."""
    return fit_colour_model(train, lab=False, max_iter=max_iter)


def train_lab_classifier(train: DataFrame, max_iter: int = 1000) -> PipelineModel:
    """The same network on CIELAB coordinates computed inside the fitted pipeline."""
    return fit_colour_model(train, lab=True, max_iter=max_iter)


def classification_score(predictions: DataFrame) -> DataFrame:
    """One row ``f1``: support-weighted F1 of ``label`` against ``prediction``."""
    return weighted_f1(predictions).select("f1")


def train_tmax_regressor(rows: DataFrame, use_yesterday: bool = True,
                         max_iter: int = 100) -> PipelineModel:
    """Boosted trees on location, day of year and (optionally) yesterday's high."""
    features = TMAX_FEATURES if use_yesterday else CALENDAR_FEATURES
    return fit_tmax_model(complete_rows(rows, features), features, max_iter)
