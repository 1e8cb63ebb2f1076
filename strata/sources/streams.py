"""Streaming sources: message topics and tables read incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns a message-stream source delivers (the layout of Spark's Kafka source).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])


def read_message_stream(spark: SparkSession, format: str = "kafka",
                        schema: T.StructType | None = None, path: str | None = None,
                        **options: str) -> DataFrame:
    """Subscribe to a message source and decode each payload as UTF-8 text.

    ``format`` and ``options`` are passed through, e.g. ``format='kafka'`` with
    ``kafka.bootstrap.servers`` and ``subscribe``; a file source needs ``path`` (and
    ``schema`` unless it is ``text``). Returns ``(topic, partition, offset, value)``;
    a source without message coordinates (plain text lines) leaves them null.
    """
    reader = spark.readStream.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.load(path) if path is not None else reader.load()
    coords = [F.col(c) if c in raw.columns else F.lit(None).cast(t).alias(c)
              for c, t in (("topic", "string"), ("partition", "int"), ("offset", "bigint"))]
    return raw.select(*coords, F.col("value").cast("string").alias("value"))


def table_stream_location(spark: SparkSession, data_dir: str, table: str) -> tuple[str, dict]:
    """(path, options) that stream the Parquet table ``table`` of ``data_dir``.

    A table stored as a folder of part files streams that folder; a table stored as a
    single file streams the enclosing folder, filtered to that file name.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        return data_dir, {"pathGlobFilter": f"{table}.parquet"}
    return path, {}


def read_table_stream(spark: SparkSession, data_dir: str, table: str,
                      schema: T.StructType | str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet table ``table`` of ``data_dir`` as a stream of new files."""
    path, options = table_stream_location(spark, data_dir, table)
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.schema(schema).options(**options).parquet(path)
