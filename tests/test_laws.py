"""Laws between jobs: equivalent forms agree, writes round-trip, streams restart."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from strata.operators import logs, ml, orders, text, weather
from strata.plans import models as model_jobs
from strata.plans import orders as order_jobs
from strata.session import read_table, table_path
from strata.sources import files, tables
from strata.streaming import jobs
from strata.streaming.updates import latest, run_update_stream
from tests.helpers import rows


def test_upsert_replaces_by_key_and_is_idempotent(spark, small_dir, tmp_out):
    o, li, p = order_jobs.tables(spark, small_dir)
    existing = orders.denormalize_orders(o, li.where("linenumber <= 2"), p)
    batch = orders.denormalize_orders(o, li, p).where("orderstatus = 'O'")
    base = os.path.join(tmp_out, "existing")
    tables.write_keyed_table(existing, base, ["orderkey"])
    once = tables.upsert_keyed_table(spark, base, batch, ["orderkey"], os.path.join(tmp_out, "m1"))
    twice = tables.upsert_keyed_table(spark, os.path.join(tmp_out, "m1"), batch, ["orderkey"],
                                      os.path.join(tmp_out, "m2"))
    assert rows(once) == rows(twice)
    assert once.select("orderkey").distinct().count() == once.count()
    new = {r["orderkey"]: r["part_names"] for r in batch.collect()}
    for r in once.collect():
        if r["orderkey"] in new:
            assert r["part_names"] == new[r["orderkey"]]
    with pytest.raises(tables.DuplicateKeyError):
        tables.upsert_keyed_table(spark, base, batch.unionByName(batch.limit(1)), ["orderkey"],
                                  os.path.join(tmp_out, "m3"))


def test_lookup_equals_denormalized_lookup(spark, small_dir):
    keys = [1, 2, 3, 50, 999999]
    a = order_jobs.order_parts_lookup(spark, small_dir, keys)
    b = order_jobs.order_parts_lookup_denorm(spark, small_dir, keys)
    assert rows(a) == rows(b)


def test_lookup_keys_reach_the_scans(spark, small_dir):
    plan = order_jobs.order_parts_lookup(spark, small_dir, [1, 2])._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("PushedFilters: [IsNotNull(orderkey), In(orderkey") >= 2 or \
        plan.count("In(orderkey") >= 2


def test_sql_and_dataframe_ranges_agree(spark, small_dir):
    obs = read_table(spark, small_dir, "weather_obs")
    assert rows(weather.max_temp_range(obs)) == rows(weather.max_temp_range_sql(spark, obs))


def test_rebalance_writes_n_even_files(spark, small_dir, tmp_out):
    src = read_table(spark, small_dir, "text_lines")
    out = os.path.join(tmp_out, "even")
    files.rebalance_files(src, out, 5)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 5
    sizes = [sum(1 for _ in open(p, encoding="utf-8")) for p in parts]
    assert max(sizes) - min(sizes) <= max(sizes) * 0.1 + 2
    assert rows(spark.read.text(out)) == rows(src.select("value"))


def test_text_round_trip_with_gzip(spark, small_dir, tmp_out):
    src = read_table(spark, small_dir, "text_lines").select("value")
    plain, gz = os.path.join(tmp_out, "plain"), os.path.join(tmp_out, "gz")
    files.write_text(src.where("length(value) % 2 = 0"), plain)
    files.write_text(src.where("length(value) % 2 = 1"), gz, compression="gzip")
    back = files.read_text(spark, [plain, gz])
    assert rows(text.word_count(back)) == rows(text.word_count(src))


def test_csv_round_trip(spark, small_dir, tmp_out):
    obs = read_table(spark, small_dir, "weather_obs")
    files.write_csv(obs, tmp_out + "/csv")
    back = files.read_csv(spark, tmp_out + "/csv", weather.OBSERVATION_SCHEMA)
    assert rows(weather.weather_etl(back)) == rows(weather.weather_etl(obs))


def test_stored_logs_append_keeps_ids_unique(spark, small_dir, tmp_out):
    from strata.plans.logs import store_requests
    src = read_table(spark, small_dir, "access_lines")
    table = tmp_out + "/requests"
    store_requests(src, table)
    store_requests(src, table)
    stored = spark.read.parquet(table)
    n = logs.parse_access_logs(src).count()
    assert stored.count() == 2 * n
    assert stored.select("id").distinct().count() == 2 * n


def test_stream_restart_neither_loses_nor_recounts(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    out, ck = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ck")
    schema = "topic string, partition int, offset bigint, value string"

    def add(batch, values):
        spark.createDataFrame([("t", 0, i, v) for i, v in values], schema) \
            .coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        run_update_stream(jobs.running_regression(jobs.parse_xy(stream)), out, ck)
        return latest(spark, out, []).first()

    add(1, [(0, "1 3"), (1, "2 5"), (2, "bad")])
    first = run()
    assert (first["beta"], first["alpha"], first["n"]) == (2.0, 1.0, 2)
    add(2, [(3, "3 8"), (4, "4")])
    second = run()
    assert second["n"] == 3
    assert abs(second["beta"] - 2.5) < 1e-9 and abs(second["alpha"] - 1 / 3) < 1e-6
    again = run()
    assert tuple(again) == tuple(second)


def test_tmax_model_save_load_and_quality(spark, data_root, tmp_out):
    sf = os.path.join(data_root, "sf0.01")
    highs = read_table(spark, sf, "daily_highs")
    model, validation, feats = model_jobs.train_tmax(highs, tmp_out + "/m", True)
    before = {(r["station"], r["date"]): r["prediction"]
              for r in model.transform(validation).collect()}
    after = {(r["station"], r["date"]): r["prediction"]
             for r in PipelineModel.load(tmp_out + "/m").transform(validation).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-9 for k in before)
    imp = ml.feature_importances(model, feats)
    assert [f for f, _ in imp] == ml.TMAX_FEATURES
    assert abs(sum(v for _, v in imp) - 1) < 1e-6 and all(v >= 0 for _, v in imp)
    s = ml.regression_scores(model.transform(validation)).first()
    assert s["r2"] > 0.7


def test_colour_model_beats_majority(spark, small_dir):
    colours = read_table(spark, small_dir, "colour_samples")
    f1 = model_jobs.colour_rgb_model(spark, small_dir).first()["f1"]
    train, validation = ml.split_rows(colours, ["R", "G", "B", "word"])
    top = train.groupBy("word").count().orderBy(F.desc("count"), "word").first()["word"]
    base = ml.weighted_f1(validation.select(F.col("word").alias("label"),
                                            F.lit(top).alias("prediction"))).first()["f1"]
    assert f1 > base


def test_table_path():
    assert table_path("/d/", "t") == "/d/t.parquet"


def test_approx_distinct_words_within_five_percent(spark, small_dir):
    lines_df = read_table(spark, small_dir, "text_lines")
    exact = text.tokenize(lines_df).select("word").distinct().count()
    est = text.approx_distinct_words(lines_df).first()["distinct_words"]
    assert abs(est - exact) / exact < 0.05


def test_tmax_calendar_model_quality(spark, small_dir):
    r = model_jobs.tmax_model_calendar(spark, small_dir).first()
    assert r["r2"] > 0.4


def test_next_day_forecast_rows(spark, small_dir):
    highs = read_table(spark, small_dir, "daily_highs")
    got = {r["station"]: r for r in model_jobs.next_day_forecast(spark, small_dir).collect()}
    last = {r["station"]: r["d"] for r in ml.complete_rows(
        highs, ["latitude", "longitude", "elevation"]).groupBy("station")
        .agg(F.date_add(F.max("date"), 1).alias("d")).collect()}
    assert {k: v["date"] for k, v in got.items()} == last
    assert all(v["prediction"] is not None for v in got.values())


def test_text_message_stream(spark, tmp_out):
    from strata.sources.streams import read_message_stream
    src = os.path.join(tmp_out, "msgs")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("1 3\n2 5\nbad\n3 7\n")
    msgs = read_message_stream(spark, "text", path=src)
    out, ck = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ck")
    run_update_stream(jobs.running_regression(jobs.parse_xy(msgs)), out, ck)
    r = latest(spark, out, []).first()
    assert (r["beta"], r["alpha"], r["n"]) == (2.0, 1.0, 3)


def test_long_key_lists_use_a_broadcast_key_table(spark, small_dir):
    o, li, p = order_jobs.tables(spark, small_dir)
    keys = list(range(1, 1500)) + [10 ** 9]
    many = orders.order_parts(o, li, p, keys)
    assert "BroadcastHashJoin" in many._jdf.queryExecution().executedPlan().toString() or \
        "BroadcastExchange" in many._jdf.queryExecution().executedPlan().toString()
    every = orders.order_parts(o, li, p).where(F.col("orderkey") < 1500)
    assert rows(many) == rows(every)


def test_keyed_scan_pushes_keys(spark, small_dir, tmp_out):
    o, li, p = order_jobs.tables(spark, small_dir)
    tables.write_keyed_table(orders.denormalize_orders(o, li, p), tmp_out + "/d", ["orderkey"])
    got = tables.read_keyed_table(spark, tmp_out + "/d", columns=["orderkey", "part_names"],
                                  keys={"orderkey": [1, 2, 3]})
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "In(orderkey" in plan and got.columns == ["orderkey", "part_names"]
    assert sorted(r["orderkey"] for r in got.collect()) == \
        sorted(r["orderkey"] for r in orders.denormalize_orders(o, li, p)
               .where("orderkey IN (1, 2, 3)").collect())


def test_load_logs_round_trip(spark, small_dir):
    from strata.plans import logs as log_jobs
    stored = log_jobs.load_logs(spark, small_dir)
    parsed = logs.parse_access_logs(read_table(spark, small_dir, "access_lines"))
    assert rows(stored.drop("id")) == rows(parsed.select("host", "datetime", "path", "bytes"))
    assert stored.select("id").distinct().count() == stored.count()


def test_lab_colour_model_beats_majority(spark, small_dir):
    colours = read_table(spark, small_dir, "colour_samples")
    f1 = model_jobs.colour_lab_model(spark, small_dir).first()["f1"]
    train, validation = ml.split_rows(colours, ["R", "G", "B", "word"])
    top = train.groupBy("word").count().orderBy(F.desc("count"), "word").first()["word"]
    base = ml.weighted_f1(validation.select(F.col("word").alias("label"),
                                            F.lit(top).alias("prediction"))).first()["f1"]
    assert f1 > base


def test_keyed_stream_over_several_micro_batches(spark, small_dir, tmp_out):
    from strata.sources.streams import read_table_stream
    src = read_table(spark, small_dir, "text_lines")
    folder = os.path.join(tmp_out, "tables")
    src.repartition(3).write.parquet(os.path.join(folder, "text_lines.parquet"))
    lines_stream = read_table_stream(spark, folder, "text_lines", src.schema,
                                     max_files_per_trigger=1)
    out, ck = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ck")
    run_update_stream(jobs.stream_word_count(lines_stream), out, ck)
    log = spark.read.parquet(os.path.join(out, "log"))
    epochs = {r["epoch"] for r in log.select("epoch").distinct().collect()}
    assert len(epochs - {-1}) == 3
    assert rows(latest(spark, out, ["word"])) == rows(text.word_count(src))


def test_snapshots_bound_the_log_read(spark, small_dir, tmp_out):
    from strata.sources.streams import read_table_stream
    src = read_table(spark, small_dir, "text_lines")
    folder = os.path.join(tmp_out, "tables")
    src.repartition(5).write.parquet(os.path.join(folder, "text_lines.parquet"))
    lines_stream = read_table_stream(spark, folder, "text_lines", src.schema,
                                     max_files_per_trigger=1)
    out, ck = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ck")
    run_update_stream(jobs.stream_word_count(lines_stream), out, ck, keys=["word"],
                      snapshot_every=2)
    snaps = spark.read.parquet(os.path.join(out, "snapshots"))
    assert {r["epoch"] for r in snaps.select("epoch").distinct().collect()} == {2, 4}
    assert rows(latest(spark, out, ["word"])) == rows(text.word_count(src))


def test_denormalized_lookup_pushes_keys(spark, small_dir, tmp_out):
    o, li, p = order_jobs.tables(spark, small_dir)
    tables.write_keyed_table(orders.denormalize_orders(o, li, p), tmp_out + "/d", ["orderkey"])
    found = orders.lookup_denormalized(tables.read_keyed_table(spark, tmp_out + "/d"), [1, 2])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(orderkey" in plan and "Join" not in plan
