"""Histories of keyed tables, and live windows with late lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from strata.sources.history import as_of, read_history, record_snapshot
from strata.sources.tables import DuplicateKeyError
from strata.streaming.windows import host_windows, run_host_windows


def test_history_gives_every_snapshot_back(spark, tmp_out):
    days = [dt.date(2020, 1, d) for d in (1, 2, 5, 6)]
    tables = [[(1, "a"), (2, None), (3, "c")], [(1, "a"), (2, ""), (4, "d")], [],
              [(1, "a"), (2, ""), (3, "c")]]
    path = tmp_out + "/history"
    for day, table in zip(days, tables):
        snapshot = spark.createDataFrame(table, "id long, name string")
        for _ in range(2):  # again: changes nothing
            record_snapshot(snapshot, path, ["id"], day)
    history = read_history(spark, path, ["id"])
    assert sorted(map(tuple, history.collect()), key=str) == sorted([
        (1, "a", days[0], days[2]), (2, None, days[0], days[1]), (3, "c", days[0], days[1]),
        (2, "", days[1], days[2]), (4, "d", days[1], days[2]),
        (1, "a", days[3], None), (2, "", days[3], None), (3, "c", days[3], None)], key=str)
    for day, table in zip(days, tables):
        assert Counter(map(tuple, as_of(history, day).collect())) == Counter(table)
    assert Counter(map(tuple, as_of(history, dt.date(2020, 1, 4)).collect())) == Counter(tables[1])
    other = spark.createDataFrame([(9, "z")], "id long, name string")
    for day in days[2:]:
        with pytest.raises(ValueError):
            record_snapshot(other, path, ["id"], day)
    with pytest.raises(DuplicateKeyError):
        record_snapshot(other.union(other), path, ["id"], dt.date(2020, 2, 1))


def log_line(host: str, time: str, size: int) -> str:
    return f'{host} - - [{time} -0400] "GET /a HTTP/1.0" 200 {size}'


def test_late_lines_correct_closed_windows(spark, tmp_out):
    """Made-up log lines in three files, each read by a run of its own."""
    batches = [
        [log_line("a", "01/Jul/1995:00:09:59", 1), log_line("a", "01/Jul/1995:00:10:00", 2), "no log line"],
        [log_line("a", "01/Jul/1995:00:05:00", 4), log_line("b", "02/Jul/1995:00:25:00", 8),
         log_line("b", "31/Jun/1995:00:25:00", 8)],
        [log_line("a", "01/Jul/1995:00:05:00", 16), log_line("c", "01/Jul/1995:00:00:00", 32),
         log_line("a", "01/Jul/1995:00:20:00", 64), log_line("b", "02/Jul/1995:00:29:59", 128)],
        [],
    ]
    for batch in batches:
        spark.createDataFrame([(x,) for x in batch], "value string").coalesce(1) \
            .write.mode("append").text(tmp_out + "/in")
        lines = spark.readStream.text(tmp_out + "/in")
        run_host_windows(lines, tmp_out + "/out", tmp_out + "/checkpoint")
    found = {(r.host, r.window_start.strftime("%d %H:%M")): tuple(r)[2:]
             for r in host_windows(spark, tmp_out + "/out").collect()}
    assert found == {("a", "01 00:00"): (3, 21, 1), ("a", "01 00:10"): (1, 2, 0), ("a", "01 00:20"): (1, 64, 0),
                     ("b", "02 00:20"): (2, 136, 0), ("c", "01 00:00"): (1, 32, 1)}
    late = spark.read.parquet(tmp_out + "/out/late").select("value")
    assert {r.value for r in late.collect()} == {batches[2][0], batches[2][1]}
    open_ = spark.read.parquet(tmp_out + "/out/windows").where("open and epoch = 2")
    assert {r.host for r in open_.collect()} == {"a", "b"}
