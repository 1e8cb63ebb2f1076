from __future__ import annotations

import random
import threading
from collections import Counter

import pytest

from strata.operators import logs, ml
from strata.plans import logs as log_jobs
from strata.plans import models
from strata.session import read_table


def plain_cores(nodes: set[int], links: set[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """Cores by taking away the node with the fewest neighbours, one after the other."""
    near = {n: {b for a, b in links | {(b, a) for a, b in links} if a == n and b != n} for n in nodes}
    left, core, k = {n: set(x) for n, x in near.items()}, {}, 0
    while left:
        n = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[n]))
        core[n] = k
        for b in left.pop(n):
            left[b].discard(n)
    return {n: (len(near[n]), core[n]) for n in nodes}


def test_distinct_hosts_of_ranges_from_summaries_added_one_by_one(spark, small_dir, tmp_out):
    lines = read_table(spark, small_dir, "access_lines")
    for part in lines.randomSplit([0.5, 0.5], seed=1):
        log_jobs.store_daily_hosts(part, tmp_out + "/days")
    found = {(r.first_day, r.last_day): r.hosts
             for r in logs.distinct_hosts_by_range(spark.read.parquet(tmp_out + "/days")).collect()}
    seen: dict = {}
    for r in logs.parse_access_logs(lines).where("datetime is not null").selectExpr("host", "date(datetime) day").collect():
        seen.setdefault(r.day, set()).add(r.host)
    assert set(found) == {(a, b) for a in seen for b in seen if a <= b}
    for (a, b), hosts in found.items():
        exact = len(set().union(*(seen[d] for d in seen if a <= d <= b)))
        assert abs(hosts - exact) <= 0.05 * exact


def test_later_readings_are_scored_by_a_model_of_earlier_ones(spark, data_root, tmp_out):
    highs = read_table(spark, data_root + "/sf0.001", "daily_highs")
    found = models.later_scores(highs, tmp_out + "/model", max_iter=2).collect()
    assert found and all(r.n > 0 and r.rmse > 0 and r.persistence_rmse > 0 for r in found)
    dates = [r.date for r in ml.complete_rows(ml.previous_day_features(highs), ml.TMAX_FEATURES).collect()]
    late = [d for d in dates if 4 * (d - min(dates)) > 3 * (max(dates) - min(dates))]
    assert {r.month: r.n for r in found} == Counter(d.replace(day=1) for d in late)
    one = highs.limit(1)
    assert models.later_scores(one, tmp_out + "/none", max_iter=2).count() == 0


def test_both_models_are_fitted_side_by_side(spark, data_root, monkeypatch):
    both, fit = threading.Barrier(2), ml.fit_tmax_model

    def fit_when_both_have_begun(*args):
        both.wait(timeout=60)
        return fit(*args)

    monkeypatch.setattr(ml, "fit_tmax_model", fit_when_both_have_begun)
    found = models.compare_unseen(read_table(spark, data_root + "/sf0.001", "daily_highs"), max_iter=1).collect()
    assert len({(r.features, r.data) for r in found}) == len(found) == 6
