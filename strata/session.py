"""Session-level helpers: where to put intermediate data and how to size a broadcast.

Jobs never pick a machine-local folder for intermediate data. They write under the
shared folder the cluster names in ``spark.checkpoint.dir`` (the same folder Spark uses
for reliable checkpoints), so an executor loss never loses a file another task needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/strata-{name}-{uuid.uuid4().hex}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table ``table`` inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


# Text bytes that an explicit broadcast may ship to every task.
BROADCAST_BYTES = 512 << 20


def broadcast_within(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast, after measuring it; beyond ``max_bytes`` it is refused.

    The size is that of the rows as JSON text, summed up in the tasks. ``df`` is read twice,
    so pass a checkpointed or stored frame.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"{size} bytes are too many to broadcast (at most {max_bytes}); "
                         "use the variant that shuffles")
    return F.broadcast(df)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read again. Unlike a checkpoint, which
    keeps the estimates of the plan it cuts, the new frame has the size of its files; use this for
    rounds that join their own result, whose estimates would multiply."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Settings for large inputs, applied by the command line unless the launch sets them:
# adaptive execution sizes shuffle partitions from a generous starting count down to
# about 128 MB each, splits skewed join partitions, and scans read 128 MB splits;
# streaming state lives in RocksDB (off the JVM heap) with changelog checkpoints.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_scale_defaults(spark: SparkSession) -> None:
    """Set ``SCALE_DEFAULTS`` where the application's launch configuration does not."""
    launched = spark.sparkContext.getConf()
    for key, value in SCALE_DEFAULTS.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
