"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` writes it as
Parquet under the session's checkpoint folder and hands the next stage what was written, so
a lost executor or a rerun never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import encode_texts, read_ranks
from strata.llm.language import UNDETERMINED, identify_language, train_language_model
from strata.llm.mixing import mix_sources
from strata.llm.secrets import add_secrets, redact
from strata.llm.simhash import label_near_duplicates
from strata.session import checkpointed, read_table, scratch_path

#: Texts whose language is less certain than this are rejected.
LEAST_CERTAIN = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; fill in ``lang`` where it is missing."""
    found = identify_language(docs, train_language_model(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAIN)
    return found.where(known).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    A document is told by its id and its text, so an id given to different texts loses none
    of them. Of rows that agree in both, the first by their other columns stays.
    """
    known = docs.withColumn("_content", F.xxhash64("text"))
    rows = label_near_duplicates(known, keep=("doc_id", "_content")) \
        .groupBy("label", "doc_id", "_content").agg(F.count(F.lit(1)).alias("times"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_content", "times")).alias("first")
    chosen = checkpointed(rows.groupBy("label").agg(first).select("first.*"))

    def found(keys: DataFrame) -> DataFrame:
        k = keys.alias("k")
        same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d._content") == F.col("k._content"))
        return known.alias("d").join(k, same, "left_semi")

    kept = found(chosen.where("times = 1")).select(docs.columns)
    repeated = chosen.where("times > 1")
    if repeated.isEmpty():
        return kept
    row = F.struct(docs.columns)
    one = checkpointed(found(repeated)).groupBy("doc_id", "_content").agg(
        F.min_by(row, F.to_json(row)).alias("_row"))
    return kept.union(one.select("_row.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    found = add_secrets(docs, scratch_path(spark, "secrets"))
    return found.withColumn("text", redact(F.col("text"), F.col("secrets"))) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their target weights.
    Rows without an id are taken once."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    times = F.coalesce("_copies", F.lit(1)).cast("int")
    return docs.join(copies, "doc_id", "left").withColumn("_copy", F.explode(
        F.array_repeat(F.lit(0), times))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, ready for training, and a digest of the bytes they
    decode to, which is that of the text if nothing was lost."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_texts(docs, ranks, keep=["doc_id", "lang", "source"], with_digests=True).drop("ids_sha256")


STAGES = [("language", keep_known_languages), ("near duplicates", drop_near_duplicates),
          ("secrets", mask_secrets), ("mixture", mix_to_weights), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
