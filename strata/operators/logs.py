"""Web-server access logs: strict parsing, per-host traffic and its correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.parsing import LOG_LINE_PATTERN, require, wall_clock
from strata.session import checkpointed

_EXACT = "decimal(38,0)"


def _matched(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_ok", F.coalesce(F.col("value").rlike(LOG_LINE_PATTERN), F.lit(False)))


def parse_access_logs(lines: DataFrame, strict: bool = False,
                      keep: Sequence[str] = ()) -> DataFrame:
    """``(host, datetime, path, bytes)`` for every line in Common Log Format.

    Lines that do not match the whole pattern (bytes ``-``, a lower-case method, an
    ident instead of ``- -``, truncation, trailing spaces, headers, blanks) give no row.
    ``datetime`` is the wall-clock time with the zone offset ignored; an impossible date
    gives null.

    The pattern is matched once per line. A matching line is exactly ten fields
    separated by single spaces (host, ``-``, ``-``, ``[time``, ``zone]``, ``"METHOD``,
    path, ``HTTP/d.d"``, status, bytes), so the fields are then taken by position from
    a plain split instead of one regular-expression pass per field. With ``strict`` a
    line that does not match fails the job instead. ``keep`` names columns of ``lines`` to
    return as well.
    """
    f = F.split(F.col("value"), " ")
    matched = _matched(lines)
    if strict:
        matched = matched.where(require("_ok", "log line"))
    return (matched.where("_ok")
            .select(*keep, F.get(f, 0).alias("host"),
                    wall_clock(F.substring(F.get(f, 3), 2, 64)).alias("datetime"),
                    F.get(f, 6).alias("path"),
                    F.get(f, 9).try_cast("bigint").alias("bytes")))


def access_line_rejects(lines: DataFrame) -> DataFrame:
    """The raw lines ``parse_access_logs`` cannot use, unchanged."""
    return _matched(lines).where(~F.col("_ok")).select("value")


def with_request_ids(requests: DataFrame) -> DataFrame:
    """``(host, id, datetime, path, bytes)`` with a random UUID per request, so identical
    requests stay separate rows. Ids never derive from content; loading the same lines
    again yields new ids."""
    return requests.select("host", F.expr("uuid()").alias("id"), "datetime", "path", "bytes")


def host_traffic(requests: DataFrame) -> DataFrame:
    """``(host, requests, total_bytes)`` per host.

    Built-in count and sum pre-aggregate inside each task, so a crawler holding a large
    share of the lines adds one row per task to the shuffle.
    """
    return requests.groupBy("host").agg(F.count(F.lit(1)).alias("requests"),
                                        F.sum("bytes").cast("bigint").alias("total_bytes"))


def moment_sums(df: DataFrame, x: str, y: str) -> DataFrame:
    """``(n, sum_x, sum_y, sum_x2, sum_y2, sum_xy)`` as exact ``decimal(38,0)`` sums."""
    xd, yd = F.col(x).cast(_EXACT), F.col(y).cast(_EXACT)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(xd).cast(_EXACT).alias("sum_x"),
        F.sum(yd).cast(_EXACT).alias("sum_y"),
        F.sum(xd * xd).cast(_EXACT).alias("sum_x2"),
        F.sum(yd * yd).cast(_EXACT).alias("sum_y2"),
        F.sum(xd * yd).cast(_EXACT).alias("sum_xy"),
    )


def host_hourly_traffic(requests: DataFrame) -> DataFrame:
    """``(host, hour, requests, total_bytes)``; lines without a real time have a null hour."""
    past = F.make_dt_interval(mins=F.minute("datetime"), secs=F.second("datetime").cast("decimal(18,6)"))
    return requests.groupBy("host", (F.col("datetime") - past).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes"))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``(r, r2)``: Pearson correlation of two whole-number columns.

    Both are first reduced by their rounded means, exactly, so that large values that differ
    little keep all their digits. r is null with fewer than two rows or a constant column.
    """
    means = df.agg(*[F.round(F.avg(F.col(c).cast(_EXACT))).cast(_EXACT) for c in (x, y)]).first()
    dx, dy = ((F.col(c).cast(_EXACT) - F.lit(m).cast(_EXACT)).cast("double")
              for c, m in zip((x, y), means))
    sums = df.agg(F.count(F.lit(1)).alias("n"), F.sum(dx).alias("x"), F.sum(dy).alias("y"),
                  F.sum(dx * dx).alias("xx"), F.sum(dy * dy).alias("yy"), F.sum(dx * dy).alias("xy"),
                  ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varied"))
    r = F.expr("(n * xy - x * y) / (sqrt(n * xx - x * x) * sqrt(n * yy - y * y))")
    return sums.select(F.when(F.col("varied"), r).alias("r")).withColumn("r2", F.col("r") * F.col("r"))


def traffic_correlation(requests: DataFrame, with_sums: bool = False) -> DataFrame:
    """One row ``(r, r2)``: correlation over hosts of request count and bytes served.

    ``with_sums`` puts ``n`` and the five exact sums before ``r`` and ``r2``.
    """
    traffic = checkpointed(host_traffic(requests))
    found = correlation(traffic, "requests", "total_bytes")
    if not with_sums:
        return found
    r, r2 = found.first()
    return moment_sums(traffic, "requests", "total_bytes").select(
        "*", F.lit(r).cast("double").alias("r"), F.lit(r2).cast("double").alias("r2"))


def host_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``(host, session_start, session_end, requests, total_bytes)`` per visit of a host; a visit
    ends where the next request comes more than ``gap_minutes`` later.

    A host's requests within one time slot as long as the gap always belong to one visit, so they
    are summed up before any are moved, and only these sums are brought together by host: a
    crawler's requests never meet in one task. Requests without a real time are left out.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    slot = F.window("datetime", f"{gap_minutes} minutes").start if gap_minutes > 0 else F.col("datetime")
    slots = (requests.where(F.col("datetime").isNotNull())
             .groupBy("host", slot.alias("slot"))
             .agg(F.min("datetime").alias("session_start"), F.max("datetime").alias("session_end"),
                  F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes")))
    earlier = Window.partitionBy("host").orderBy("session_start")
    last = F.lag("session_end").over(earlier)
    begins = F.coalesce(F.col("session_start") > last + gap, F.lit(False)).cast("bigint")
    return (slots.withColumn("_begins", begins)
            .withColumn("_visit", F.sum("_begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("host", "_visit")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("requests").alias("requests"), F.sum("total_bytes").alias("total_bytes"))
            .drop("_visit"))


def page_transitions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``(from_path, to_path, steps, share)``: how often a visitor went from one page to another,
    and the part that these are of all steps from the first.

    A host's requests go by time, then path; two successive ones at most ``gap_minutes`` apart are
    a step. Requests are put in order within each day of a host, and the days then joined by their
    first and last requests only, so a crawler's requests never meet in one task.
    """
    at = F.struct("datetime", "path")
    daily = requests.where(F.col("datetime").isNotNull()).select(
        "host", F.to_date("datetime").alias("day"), at.alias("at"))
    inside = daily.select("at", F.lead("at").over(Window.partitionBy("host", "day").orderBy("at")).alias("next"))
    ends = daily.groupBy("host", "day").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    across = ends.select("at", F.lead("first").over(Window.partitionBy("host").orderBy("day")).alias("next"))
    near = F.col("next.datetime") <= F.col("at.datetime") + F.make_dt_interval(mins=F.lit(gap_minutes))
    steps = checkpointed(inside.union(across).where(near)
                         .groupBy(F.col("at.path").alias("from_path"), F.col("next.path").alias("to_path"))
                         .agg(F.count(F.lit(1)).alias("steps")))
    total = steps.groupBy("from_path").agg(F.sum("steps").alias("total"))
    return steps.join(total, "from_path").select(
        "from_path", "to_path", "steps", (F.col("steps") / F.col("total")).alias("share"))


def daily_host_sketches(requests: DataFrame) -> DataFrame:
    """``(day, hosts)``: a sketch of each day's different hosts, of at most 16 KB. Sketches of one
    day can be merged, so new requests are added without the earlier ones."""
    return requests.where(F.col("datetime").isNotNull()).groupBy(F.to_date("datetime").alias("day")) \
        .agg(F.hll_sketch_agg("host", 14).alias("hosts"))


def distinct_hosts_by_range(sketches: DataFrame) -> DataFrame:
    """``(first_day, last_day, hosts)``: about how many different hosts came from one day to
    another, for all pairs of days in ``sketches`` (several rows a day are merged).

    The error is about 0.8% (one standard deviation). From each first day on, the following days
    are merged in turn, so a range costs one merge however long it is.
    """
    days = checkpointed(sketches.groupBy("day").agg(F.hll_union_agg("hosts").alias("hosts")))
    begun = F.collect_list("day").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    starts = days.select("day", "hosts", begun.alias("begun")).withColumn("first_day", F.explode("begun"))
    onward = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return starts.withColumn("_all", F.hll_union_agg("hosts").over(onward)).select(
        "first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate("_all").cast("double").alias("hosts"))
