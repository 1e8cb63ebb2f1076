"""Running aggregates kept up to date by Structured Streaming.

The aggregation runs in ``update`` output mode. After each micro-batch the rows whose
aggregate changed are written, tagged with the batch id, to ``<out>/log/epoch=<id>``;
every ``snapshot_every`` batches the current result is also written, once, to
``<out>/snapshots/epoch=<id>``. The current result is the latest row per key among the
newest snapshot and the log entries after it, so reading it never scans the whole log.
A replayed batch (after a restart from the checkpoint) overwrites its own folders, so
nothing is double counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"
LOG = "log"
SNAPSHOTS = "snapshots"
SNAPSHOT_EVERY = 100


def _batch_writer(out_dir: str, keys: list[str] | None, snapshot_every: int | None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{LOG}/{EPOCH}={epoch_id}")
        if keys is not None and snapshot_every and epoch_id > 0 and epoch_id % snapshot_every == 0:
            current = latest(batch.sparkSession, out_dir, keys)
            current.write.mode("overwrite").parquet(f"{out_dir}/{SNAPSHOTS}/{EPOCH}={epoch_id}")
    return write


def start_update_stream(agg: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str | None = None,
                        keys: list[str] | None = None,
                        snapshot_every: int | None = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the streaming aggregate ``agg`` writing its updates under ``out_dir``.

    ``available_now`` processes what is there and stops; otherwise micro-batches run
    every ``processing_time`` (or as fast as possible) until stopped. ``keys`` (the
    aggregate's grouping columns, ``[]`` for a global aggregate) enables snapshots every
    ``snapshot_every`` batches. Empty entries for batch ``-1`` fix the schemas, so
    ``latest`` works before any input arrived.
    """
    spark = agg.sparkSession
    empty = spark.createDataFrame([], agg.schema)
    for part in (LOG, SNAPSHOTS):
        empty.write.mode("overwrite").parquet(f"{out_dir}/{part}/{EPOCH}=-1")
    w = (agg.writeStream.outputMode("update")
         .foreachBatch(_batch_writer(out_dir, keys, snapshot_every))
         .option("checkpointLocation", checkpoint_dir))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_update_stream(agg: DataFrame, out_dir: str, checkpoint_dir: str,
                      timeout: float | None = None, available_now: bool = True,
                      processing_time: str | None = None, keys: list[str] | None = None,
                      snapshot_every: int | None = SNAPSHOT_EVERY) -> None:
    """Run ``start_update_stream`` until it ends, or for at most ``timeout`` seconds."""
    _wait(start_update_stream(agg, out_dir, checkpoint_dir, available_now, processing_time,
                              keys, snapshot_every), timeout)


def _wait(q: StreamingQuery, timeout: float | None) -> None:
    """Let a query run until it ends, or stop it after ``timeout`` seconds."""
    try:
        if timeout is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout)
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def run_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str,
                timeout: float | None = None, available_now: bool = True) -> None:
    """Pass every micro-batch of a stream and its id to ``write``, for at most ``timeout`` seconds."""
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    _wait((writer.trigger(availableNow=True) if available_now else writer).start(), timeout)


def run_merged_stream(rows: DataFrame, merge: Callable[[DataFrame], DataFrame], out_dir: str,
                      checkpoint_dir: str, timeout: float | None = None,
                      available_now: bool = True, show: bool = False) -> DataFrame:
    """Keep ``merge`` of all rows of a stream up to date, and return its last state.

    ``merge`` keeps some of the rows it gets, such as the best of each group, and must give
    the same for its own result joined by later rows as for all rows at once. Each micro-batch
    merges its rows into the result before it and writes the revised one to
    ``<out>/epoch=<id>``; a replayed batch overwrites its own folder, so nothing counts twice.
    ``show`` prints every revised result as well.
    """
    spark = rows.sparkSession
    merge(spark.createDataFrame([], rows.schema)).write.mode("overwrite") \
        .parquet(f"{out_dir}/{EPOCH}=-1")

    def write(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.parquet(f"{out_dir}/{EPOCH}={epoch_id - 1}")
        path = f"{out_dir}/{EPOCH}={epoch_id}"
        merge(before.unionByName(batch)).write.mode("overwrite").parquet(path)
        if show:
            session.read.parquet(path).show(truncate=False)

    run_batches(rows, write, checkpoint_dir, timeout, available_now)
    results = spark.read.parquet(out_dir)
    newest = results.agg(F.max(EPOCH)).first()[0]
    return results.where(F.col(EPOCH) == (-1 if newest is None else newest)).drop(EPOCH)


def write_updates(agg: DataFrame, checkpoint_dir: str, sink: str = "console",
                  out_dir: str | None = None, timeout: float | None = 600,
                  keys: list[str] | None = None) -> None:
    """Emit the revised result after each micro-batch for at most ``timeout`` seconds.

    ``sink='console'`` prints the updated rows; ``sink='log'`` keeps them in the
    replayable update log under ``out_dir`` (see ``latest``).
    """
    if sink == "log":
        if out_dir is None:
            raise ValueError("the update log needs out_dir")
        run_update_stream(agg, out_dir, checkpoint_dir, timeout=timeout, available_now=False,
                          keys=keys)
        return
    _wait(agg.writeStream.outputMode("update").format(sink)
          .option("checkpointLocation", checkpoint_dir).start(), timeout)


def latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The current result: per key, the row written by the latest micro-batch.

    Reads the newest snapshot and only the log entries after it (the batch id is a
    partition column, so older log folders are pruned). ``max_by`` over the batch id is
    a partial aggregate: one shuffle of at most one row per key and task. Without keys
    (a global aggregate) the latest row wins.
    """
    snaps = spark.read.parquet(f"{out_dir}/{SNAPSHOTS}")
    newest = snaps.agg(F.max(EPOCH)).first()[0]
    newest = -1 if newest is None else newest
    log = spark.read.parquet(f"{out_dir}/{LOG}").where(F.col(EPOCH) > newest)
    rows = log.unionByName(snaps.where(F.col(EPOCH) == newest))
    values = [c for c in rows.columns if c not in keys and c != EPOCH]
    if keys:
        best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), EPOCH).alias("_v"))
    else:
        best = rows.agg(F.max_by(F.struct(*values), EPOCH).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
