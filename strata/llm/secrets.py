"""Secret scans with an incremental ledger of text versions.

Every version of a text is addressed by the SHA-256 of its content. The ledger, a Parquet
table, holds the spans found in each version by each version of the rules. A run scans only
pairs of content and rules that the ledger lacks, once for all copies, appends them, and
joins the spans back to every row with that content. A run that fails before its append
leaves the ledger as it was.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpointed, read_table, scratch_path


class SecretRule(NamedTuple):
    """Non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
]
#: A line break in a key, as such or escaped as in JSON.
BREAK = r"(?:\s|\\+[nr])"
#: Header lines may come before the key data. Without an END line, the data are lines of at
#: least 40 characters and a shorter last one, so that prose after them is left alone.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    rf"(?:{BREAK}*+[A-Za-z][A-Za-z0-9-]*+:[^\r\n\\]*+)*+"
    r"(?:[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,30}PRIVATE KEY-----"
    rf"|(?:{BREAK}*+[A-Za-z0-9+/=]{{40,}}+)++(?:{BREAK}++[A-Za-z0-9+/]++={{0,2}}+(?![^\r\n\\\"']))?+)")
RULES = BASE_RULES + [
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
]
#: ``covered`` is the largest end of the spans before.
SPANS = "array<struct<start:int,rule:int,end:int,covered:int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"
#: Characters of the pieces that a text is cut into for masking (a power of two).
PIECE = 1 << 10


def rules_version(rules: list[SecretRule]) -> str:
    return hashlib.sha256(repr([SPANS, *map(tuple, rules)]).encode()).hexdigest()[:16]


def _steps(text: Column, rule: SecretRule, number: int) -> Column:
    """What a walk along the matches of one rule passes: for each match the characters up to its
    end, its own, and whether it counts."""
    pattern = F.lit(rule.pattern)
    cut = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                       F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    steps = F.transform(F.filter(cut, lambda part: part["match"].isNotNull()), lambda part, at: F.struct(
        F.lit(number).alias("rule"), at.alias("at"),
        (F.length(part["gap"]) + F.length(part["match"])).alias("step"), F.length(part["match"]).alias("size"),
        (F.length(F.regexp_extract(part["match"], rule.pattern, rule.group)) >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), steps)


def find_secrets(texts: DataFrame, rules: list[SecretRule] = RULES) -> DataFrame:
    """``(blob, spans)`` for distinct ``(blob, text)``: all spans by start, then rule; ``rule`` is
    its place in the list and ``end`` is exclusive.

    Positions are running sums over one narrow row per match, so the time grows with the number
    of matches, also where one text holds many. All steps go by ``blob``, in one shuffle.
    """
    none = F.array().cast("array<struct<rule:int,at:int,step:int,size:int,counts:boolean>>")
    steps = F.concat(*[F.coalesce(_steps(F.col("text"), r, i), none) for i, r in enumerate(rules)])
    walk = Window.partitionBy("blob", "rule").orderBy("at")
    before = Window.partitionBy("blob").orderBy("start", "rule").rowsBetween(Window.unboundedPreceding, -1)
    spans = texts.select("blob", F.explode_outer(steps).alias("s")).select("blob", "s.*") \
        .select("blob", "rule", "size", F.when(F.col("counts"), F.sum("step").over(walk).cast("int")).alias("end")) \
        .withColumn("start", F.col("end") - F.col("size"))  # null where a match does not count
    found = spans.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
    span = F.when(F.col("start").isNotNull(), F.struct("start", "rule", "end", "covered"))
    return found.groupBy("blob").agg(F.array_sort(F.collect_list(span)).cast(SPANS).alias("spans"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def blob(text: Column) -> Column:
    """The address of a text's content; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new_versions(df: DataFrame, ledger: str, text: str = "text",
                      rules: list[SecretRule] = RULES) -> DataFrame:
    """Scan the contents in ``df`` that the ledger lacks for these rules, append them to it,
    and return the ledger's ``(blob, spans)`` for these rules."""
    version = rules_version(rules)
    seen = read_ledger(df.sparkSession, ledger).where(F.col("rules") == version).select("blob")
    unseen = (df.select(blob(F.col(text)).alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
              .dropDuplicates(["blob"]).join(seen, "blob", "left_anti"))
    find_secrets(unseen, rules).select("blob", F.lit(version).alias("rules"), "spans") \
        .write.mode("append").parquet(ledger)
    # Runs side by side may both have added a content. The result is stored so that a join with it
    # begins with a shuffle of its own, which Spark can split where one content has many rows.
    return checkpointed(read_ledger(df.sparkSession, ledger).where(F.col("rules") == version)
                        .select("blob", "spans").dropDuplicates(["blob"]))


def add_secrets(df: DataFrame, ledger: str, text: str = "text", keep: list[str] | None = None,
                rules: list[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``, the spans of secrets in each row's text, using and extending the
    ledger at ``ledger``. ``keep`` names the input columns to return (default: all)."""
    found = scan_new_versions(df, ledger, text, rules).withColumnsRenamed(
        {"blob": "_blob", "spans": "secrets"})
    kept = [c for c in (df.columns if keep is None else keep) if c != "secrets"]
    return df.select(*kept, blob(F.col(text)).alias("_blob")).join(found, "_blob").drop("_blob")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each run of overlapping ``spans``, as found by ``find_secrets``, replaced by
    ``mask``. The text is cut into pieces first, as to reach a character in a long string takes
    a walk from its beginning."""
    def part(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PIECE).cast("int")
        some = F.slice(pieces, first + 1, F.ceil(end / PIECE).cast("int") - first)
        return F.substring(F.array_join(some, ""), start % PIECE + 1, end - start)

    def masked(known: Column) -> Column:
        kept = F.transform(known["spans"], lambda s: F.when(
            s["start"] >= s["covered"],
            F.concat(part(known["pieces"], s["covered"], s["start"]), F.lit(mask))).otherwise(""))
        last = F.array_max(F.transform(known["spans"], lambda s: s["end"]))
        return F.concat(F.array_join(kept, ""), part(known["pieces"], last, F.length(text)))

    # A list of one, so that the pieces are made once and not again for each span.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    known = F.array(F.struct(pieces.alias("pieces"), spans.alias("spans")))
    return F.when(F.size(spans) > 0, F.get(F.transform(known, masked), F.lit(0))).otherwise(text)


def describe(spans: Column, rules: list[SecretRule] = RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kind = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kind, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the three base kinds, a digest of their spans, and
    all spans. The ledger is a fresh one."""
    found = add_secrets(read_table(spark, data_dir, "documents"), scratch_path(spark, "secrets"),
                        keep=["doc_id"])
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))

    def of_rule(number: int) -> Column:
        return F.filter("secrets", lambda s: s["rule"] == number)

    return found.select(
        "doc_id",
        *[F.size(of_rule(i)).cast("long").alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)],
        F.sha2(describe(base), 256).alias("base_sha256"), describe(F.col("secrets")).alias("spans"))
