from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[Counter, list[str]]:
    rel = con.execute(sql)
    got = Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
    return got, [d[0] for d in rel.description]


def shuffled(df, metric: str) -> list[int]:
    """A metric of each shuffle of ``df``, which has been collected: ``shuffleRecordsWritten``
    (rows) or ``dataSize`` (bytes)."""
    found, todo = [], [df._jdf.queryExecution().executedPlan().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "Exchange":
            found.append(node.metrics().apply(metric).value())
        below = node.children()
        todo += [below.apply(i) for i in range(below.size())]
        if node.nodeName().endswith("QueryStage"):
            todo.append(node.plan())
    return found
