"""Command-line entry points: ``python -m strata <job> <input> <output> [options]``.

Each job reads its input in the format the raw data comes in (text, JSON lines,
headerless CSV, page-count files, message streams), runs the library job and writes its
result. Submit with ``spark-submit -m strata`` or run locally with ``python -m strata``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import comments, graph, logs, ml, orders, pageviews, text, weather
from strata.plans import logs as log_jobs
from strata.session import apply_scale_defaults
from strata.plans import models as model_jobs
from strata.plans import orders as order_jobs
from strata.sources import files, history, tables
from strata.sources.streams import MESSAGE_SCHEMA, read_message_stream
from strata.streaming import jobs as stream_jobs
from strata.streaming.updates import write_updates
from strata.streaming.windows import host_windows, run_host_windows

DAILY_HIGHS_SCHEMA = ("station string, date date, latitude double, longitude double, "
                      "elevation double, tmax double")
COLOUR_SCHEMA = "R int, G int, B int, word string"


def _read(spark: SparkSession, path: str, fmt: str, schema: str | None = None) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return files.read_csv(spark, path, schema)
    raise ValueError(f"unsupported input format {fmt}")


def _order_tables(spark: SparkSession, folder: str):
    return tuple(spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet")
                 for t in ("order_headers", "order_lines", "part_catalog"))


def _store(args: argparse.Namespace) -> dict[str, str]:
    """Format and options of the keyed table that a job reads or writes."""
    return {"format": getattr(args, "table_format", "parquet"),
            **dict(o.split("=", 1) for o in getattr(args, "table_option", []))}


def _place(path: str) -> str | None:
    """``-`` stands for a table that is named by options alone."""
    return None if path == "-" else path


def _keys(text_keys: str) -> list[int]:
    return [int(k) for k in text_keys.split(",") if k.strip()]


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    job = args.job
    store = _store(args)
    if job == "word-count":
        counts = text.word_count(files.read_text(spark, args.input))
        files.write_text(counts.select(F.concat_ws(" ", "word", F.col("count").cast("string"))
                                       .alias("value")), args.output)
    elif job == "word-weights":
        lines = files.read_text(spark, args.input, with_file_name=True)
        files.write_json(text.file_word_weights(lines), args.output)
    elif job == "rebalance-text":
        files.rebalance_files(files.read_text(spark, args.input), args.output, args.n)
    elif job == "comment-means":
        parsed = comments.parse_comments(files.read_text(spark, args.input))
        lines = comments.mean_json_lines(parsed).select(F.col("line").alias("value"))
        files.write_text(lines, args.output)
    elif job == "comment-sign-split":
        parsed = comments.parse_comments(files.read_text(spark, args.input))
        split = comments.split_by_sign(parsed, args.contains)
        files.write_json(split, args.output, partition_by=["polarity"])
    elif job == "relative-score":
        parsed = comments.parse_comments(files.read_text(spark, args.input)).checkpoint()
        scored = (comments.relative_score_broadcast(parsed) if args.broadcast
                  else comments.relative_score(parsed))
        files.write_text(scored.select(F.to_json(F.struct("relative_score", "author"))
                                       .alias("value")), args.output)
    elif job == "weather-etl":
        obs = files.read_csv(spark, args.input, weather.OBSERVATION_SCHEMA)
        files.write_json(weather.weather_etl(obs, args.prefix), args.output, compression="gzip")
    elif job == "max-temp-range":
        obs = files.read_csv(spark, args.input, weather.OBSERVATION_SCHEMA)
        out = (weather.max_temp_range_sql(spark, obs) if args.sql
               else weather.max_temp_range(obs))
        files.write_csv(out.orderBy("date", "station"), args.output)
    elif job == "top-page-per-hour":
        arts = pageviews.filter_articles(
            pageviews.parse_pagecounts(files.read_pagecount_files(spark, args.input)))
        if args.joined:
            top = pageviews.top_pages_joined(arts).orderBy("hour")
            files.write_text(top.select(F.concat_ws("\t", "hour", F.col("views").cast("string"),
                                                    "titles").alias("value")), args.output)
        else:
            files.write_json(pageviews.top_pages(arts).orderBy("hour", "title"), args.output)
    elif job == "trending-articles":
        arts = pageviews.filter_articles(
            pageviews.parse_pagecounts(files.read_pagecount_files(spark, args.input)))
        files.write_json(pageviews.trending_articles(arts, args.k), args.output)
    elif job == "host-sessions":
        req = logs.parse_access_logs(files.read_text(spark, args.input))
        files.write_json(logs.host_sessions(req, args.gap), args.output)
    elif job == "page-transitions":
        req = logs.parse_access_logs(files.read_text(spark, args.input))
        files.write_json(logs.page_transitions(req, args.gap), args.output)
    elif job == "distinct-hosts":
        log_jobs.store_daily_hosts(files.read_text(spark, args.input), args.stored)
        files.write_json(logs.distinct_hosts_by_range(spark.read.parquet(args.stored)), args.output)
    elif job == "author-retention":
        files.write_json(comments.author_retention(files.read_text(spark, args.input)), args.output)
    elif job == "sales-report":
        files.write_json(orders.sales_report(*_order_tables(spark, args.input)), args.output)
    elif job == "link-cores":
        lines = files.read_text(spark, args.input)
        files.write_json(graph.core_depths(graph.graph_nodes(lines), graph.adjacency_to_edges(lines)), args.output)
    elif job == "link-components":
        lines = files.read_text(spark, args.input)
        files.write_json(graph.mutual_groups(graph.graph_nodes(lines), graph.adjacency_to_edges(lines)), args.output)
    elif job == "record-orders":
        history.record_snapshot(_order_tables(spark, args.input)[0], args.output, ["orderkey"], args.date)
    elif job == "orders-as-of":
        versions = history.read_history(spark, args.input, ["orderkey"])
        files.write_json(history.as_of(versions, args.date), args.output)
    elif job == "stream-host-windows":
        run_host_windows(spark.readStream.text(args.input), f"{args.output}/stream", args.checkpoint,
                         dt.timedelta(minutes=args.delay), args.timeout, available_now=args.timeout is None)
        files.write_json(host_windows(spark, f"{args.output}/stream"), f"{args.output}/result")
    elif job == "log-correlation":
        req = logs.parse_access_logs(files.read_text(spark, args.input))
        _write_row(logs.traffic_correlation(req, with_sums=True), args.output)
    elif job == "load-logs":
        log_jobs.store_requests(files.read_text(spark, args.input), _place(args.output), **store)
    elif job == "stored-log-correlation":
        stored = tables.read_keyed_table(spark, _place(args.input), columns=["host", "bytes"],
                                         **store)
        _write_row(logs.traffic_correlation(stored, with_sums=True), args.output)
    elif job == "denormalize-orders":
        den = orders.denormalize_orders(*_order_tables(spark, args.input))
        if args.append:
            tables.append_by_key(den, _place(args.output), ["orderkey"], **store)
        else:
            tables.write_keyed_table(den, _place(args.output), ["orderkey"], **store)
    elif job == "refresh-orders":
        order_jobs.refresh_stored_orders(
            spark, _place(args.stored), _place(args.output), _order_tables(spark, args.before),
            _order_tables(spark, args.input), **store)
    elif job == "parts-together":
        lines = _order_tables(spark, args.input)[1]
        files.write_json(orders.parts_bought_together(lines), args.output)
    elif job == "order-lookup":
        found = orders.order_parts(*_order_tables(spark, args.input), keys=_keys(args.keys))
        _report(found, args.output)
    elif job == "order-lookup-denorm":
        den = tables.read_keyed_table(spark, _place(args.input), **store)
        _report(orders.lookup_denormalized(den, _keys(args.keys)), args.output)
    elif job == "shortest-path":
        edges = graph.adjacency_to_edges(files.read_text(spark, args.input))
        edges.write.mode("overwrite").csv(f"{args.output}/edges")

        def snapshot(i: int, states: DataFrame) -> None:
            states.select("node", "predecessor", "distance").write.mode("overwrite") \
                .csv(f"{args.output}/iter-{i}")

        path = graph.shortest_path(edges, args.source, args.target, on_round=snapshot)
        path.orderBy("step").write.mode("overwrite").csv(f"{args.output}/path")
        print([r["node"] for r in path.orderBy("step").collect()])
    elif job == "page-rank":
        lines = files.read_text(spark, args.input)
        files.write_json(graph.page_rank(graph.graph_nodes(lines), graph.adjacency_to_edges(lines),
                                         args.damping), args.output)
    elif job == "stream-regression":
        options = dict(o.split("=", 1) for o in args.option)
        if args.format == "kafka":
            options.setdefault("subscribe", args.input)
            msgs = read_message_stream(spark, "kafka", **options)
        else:
            schema = None if args.format == "text" else MESSAGE_SCHEMA
            msgs = read_message_stream(spark, args.format, schema=schema, path=args.input,
                                       **options)
        agg = stream_jobs.running_regression(stream_jobs.parse_xy(msgs))
        write_updates(agg, args.checkpoint, "console" if args.console else "log", args.output,
                      args.timeout, keys=[])
    elif job in ("colour-rgb-model", "colour-lab-model"):
        colours = _read(spark, args.input, args.input_format, COLOUR_SCHEMA)
        f1 = model_jobs.colour_model_f1(colours, lab=job == "colour-lab-model",
                                        max_iter=args.max_iter, model_path=args.output)
        print(f1.first().asDict())
    elif job in ("tmax-train", "tmax-calendar"):
        highs = _read(spark, args.input, args.input_format, DAILY_HIGHS_SCHEMA)
        model, validation, feats = model_jobs.train_tmax(
            highs, args.output, job == "tmax-train", args.max_iter)
        print(ml.regression_scores(model.transform(validation)).first().asDict())
        print(dict(ml.feature_importances(model, feats)))
    elif job == "tmax-unseen":
        highs = _read(spark, args.input, args.input_format, DAILY_HIGHS_SCHEMA)
        files.write_json(model_jobs.compare_unseen(highs, args.max_iter), args.output)
    elif job == "fill-highs":
        highs = _read(spark, args.input, args.input_format, DAILY_HIGHS_SCHEMA)
        files.write_json(ml.fill_missing_highs(highs), args.output)
    elif job == "tmax-later":
        highs = _read(spark, args.input, args.input_format, DAILY_HIGHS_SCHEMA)
        files.write_json(model_jobs.later_scores(highs, args.model, args.max_iter), args.output)
    elif job == "tmax-score":
        highs = _read(spark, args.input, args.input_format, DAILY_HIGHS_SCHEMA)
        rows = ml.complete_rows(ml.previous_day_features(highs), ml.TMAX_FEATURES)
        files.write_json(model_jobs.monthly_scores(rows, args.model), args.output)
    elif job == "tmax-forecast":
        from pyspark.ml import PipelineModel
        highs = _read(spark, args.input, args.input_format, DAILY_HIGHS_SCHEMA)
        ml.forecast_next_day(PipelineModel.load(args.model), highs) \
            .write.mode("overwrite").json(args.output)
    else:
        raise SystemExit(f"unknown job {job}")


def _write_row(row: DataFrame, output: str) -> None:
    """Write a one-row result and print what was written."""
    row.write.mode("overwrite").json(output)
    print(row.sparkSession.read.schema(row.schema).json(output).first().asDict())


def _report(found: DataFrame, output: str) -> None:
    ordered = found.orderBy("orderkey")
    files.write_text(ordered, output, line="line", single_file=True)
    for r in ordered.select("line").collect():
        print(r["line"])


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="strata", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str) -> argparse.ArgumentParser:
        j = sub.add_parser(name, help=help_text)
        j.add_argument("input")
        j.add_argument("output")
        return j

    job("word-count", "word counts of a folder of plain or gzip text files")
    job("word-weights", "words that characterise each text file")
    job("rebalance-text", "rewrite text files as n even files").add_argument(
        "--n", type=int, default=8)
    job("comment-means", "mean score per community as JSON array lines")
    job("comment-sign-split", "positive/negative comment folders").add_argument(
        "--contains", default="e")
    job("relative-score", "score relative to the community mean").add_argument(
        "--broadcast", action="store_true")
    job("weather-etl", "unflagged highs in degrees as gzip JSON").add_argument(
        "--prefix", default="CA")
    job("max-temp-range", "widest daily ranges as CSV").add_argument(
        "--sql", action="store_true")
    job("top-page-per-hour", "most-viewed article per hour").add_argument(
        "--joined", action="store_true")
    job("trending-articles", "articles whose daily views rose most").add_argument(
        "--k", type=int, default=10, help="places a day")
    job("host-sessions", "visits of each host").add_argument(
        "--gap", type=int, default=30, help="minutes without a request that end a visit")
    job("page-transitions", "steps from page to page within visits").add_argument(
        "--gap", type=int, default=30, help="minutes without a request that end a visit")
    job("distinct-hosts", "different hosts in every range of days (input: new log lines only)").add_argument(
        "--stored", required=True, help="table of daily summaries that the new lines are added to")
    job("author-retention", "comment authors who come back, by week")
    job("sales-report", "sales by month and brand with totals")
    job("link-cores", "depth of every page in the dense core of a link graph")
    job("link-components", "groups of pages that reach each other by links")
    for name, text_help in (("record-orders", "bring a history of orders up to date (input: today's tables)"),
                            ("orders-as-of", "all orders as they were on a date (input: the history)")):
        job(name, text_help).add_argument("--date", type=dt.date.fromisoformat, required=True)
    windows = job("stream-host-windows", "requests per host and ten minutes of a live log folder")
    windows.add_argument("--checkpoint", required=True)
    windows.add_argument("--delay", type=float, default=24 * 60, help="minutes after which windows close")
    windows.add_argument("--timeout", type=float, help="seconds to wait for new files (default: read what is there)")
    job("log-correlation", "requests vs bytes per host from raw logs")
    den = job("denormalize-orders", "orders with part names, keyed by order")
    den.add_argument("--append", action="store_true",
                     help="append only, for stores that replace rows by key")
    refresh = job("refresh-orders", "bring stored denormalized orders up to date (input: today's tables)")
    refresh.add_argument("--stored", required=True, help="the table to refresh; the output is a new one")
    refresh.add_argument("--before", required=True, help="folder of the tables it was made from")
    job("parts-together", "parts that are ordered together, and their lift")
    job("order-lookup", "report lines for the listed orders").add_argument("--keys", required=True)
    lookup = job("order-lookup-denorm", "the same from the denormalized table")
    lookup.add_argument("--keys", required=True)
    for keyed in (job("load-logs", "append parsed requests with fresh ids to a table"),
                  job("stored-log-correlation", "requests vs bytes per host from the stored table"),
                  den, lookup, refresh):
        keyed.add_argument("--table-format", default="parquet",
                           help="data source of the keyed table; '-' as its path leaves it to options")
        keyed.add_argument("--table-option", action="append", default=[],
                           help="option key=value of that data source")
    job("page-rank", "rank of every page of a link graph").add_argument(
        "--damping", type=float, default=0.85)
    sp = job("shortest-path", "shortest link path between two nodes")
    sp.add_argument("--source", type=int, required=True)
    sp.add_argument("--target", type=int, required=True)
    sr = job("stream-regression",
             "running least-squares line over a message topic (input: topic, or a folder "
             "for file formats)")
    sr.add_argument("--format", default="kafka")
    sr.add_argument("--option", action="append", default=[],
                    help="source option key=value, e.g. subscribe=xy")
    sr.add_argument("--checkpoint", required=True)
    sr.add_argument("--timeout", type=float, default=600)
    sr.add_argument("--console", action="store_true",
                    help="print each revised line instead of keeping them under output")
    for name in ("colour-rgb-model", "colour-lab-model", "tmax-train", "tmax-calendar",
                 "tmax-unseen"):
        m = job(name, "fit, save and score a model")
        m.add_argument("--input-format", default="csv", choices=["csv", "parquet"])
        m.add_argument("--max-iter", type=int, default=1000 if "colour" in name else 100)
    job("fill-highs", "daily highs without gaps").add_argument(
        "--input-format", default="csv", choices=["csv", "parquet"])
    for name, text_help in (("tmax-later", "fit on earlier readings, save, and score later ones by month"),
                            ("tmax-score", "score a saved daily-high model on another file by month")):
        scored = job(name, text_help)
        scored.add_argument("--model", required=True)
        scored.add_argument("--input-format", default="csv", choices=["csv", "parquet"])
        scored.add_argument("--max-iter", type=int, default=100)
    fc = job("tmax-forecast", "forecast the day after each station's last reading")
    fc.add_argument("--model", required=True)
    fc.add_argument("--input-format", default="csv", choices=["csv", "parquet"])
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"strata {args.job}").getOrCreate()
    apply_scale_defaults(spark)
    try:
        run(args, spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
