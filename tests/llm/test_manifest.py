from __future__ import annotations

import random
from hashlib import sha256

import pytest

from strata.llm.manifest import build_manifest, fold, record_digest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from below."""
    siblings = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for k in range(0, len(nodes), 3):
            for j in range(k, min(k + 3, len(nodes))):
                for leaf in under[j]:
                    siblings[leaf] += [n for i, n in enumerate(nodes[k:k + 3], k) if i != j]
        under = [sum(under[k:k + 3], []) for k in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], siblings


def plain_manifest(rows: list) -> dict:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(row.source, []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([plain_leaf(r) for r in groups[name]]) for name in names}
    root, upper = plain_tree([trees[name][0] for name in names])
    return {row.doc_id: (plain_leaf(row), trees[name][0], root, digest(*trees[name][1][i], *upper[k]))
            for k, name in enumerate(names) for i, row in enumerate(groups[name])}


def found(rows, **options) -> dict:
    made = build_manifest(rows, FIELDS, "source", "doc_id", **options).collect()
    assert all(len(r.before) == len(r.after) for r in made)
    return {r.doc_id: (r.leaf, r.subroot, r.root, digest(*(b + a for b, a in zip(r.before, r.after)))) for r in made}


@pytest.mark.parametrize("levels", [0, 1, 2, 7])
def test_roots_and_proofs_equal_a_plain_tree(docs, levels):
    rows = docs.collect()
    assert found(docs, levels=levels) == plain_manifest(rows)


@pytest.mark.parametrize("sizes", [[1], [2], [3, 1], [4, 9, 10], [1] * 11, [28, 27]])
def test_groups_of_every_shape(spark, sizes):
    names = [None, "", "é", "z", "Z", *map(str, range(9))]
    rows = [(100 * k + i, names[k], "en", 1, f"t{i}") for k, size in enumerate(sizes) for i in range(size)]
    random.Random(1).shuffle(rows)
    made = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    assert found(made.repartition(5), levels=1) == plain_manifest(made.collect())


def test_only_changed_rows_fail(docs):
    changed = docs.selectExpr("*", "if(doc_id % 3 = 0, concat(text, '.'), text) as now")
    made = build_manifest(changed.withColumn("found", record_digest(*FIELDS[:-1], "now")), FIELDS, "source",
                          "doc_id", keep=["doc_id", "text", "found"], levels=2)
    fits = made.select("doc_id", "text", (fold(made["found"], made["before"], made["after"]) == made["root"]).alias("fits"))
    for r in fits.collect():
        assert r.fits == (r.doc_id % 3 != 0 or r.text is None)


def test_repeated_and_unnamed_rows_and_none(spark, docs):
    kind = "doc_id long, source string, lang string, n_chars long, text string"
    rows = spark.createDataFrame([(None, None, None, None, None)] * 3 + [(1, "s", None, 0, "")] * 4, kind)
    made = build_manifest(rows, FIELDS, "source", "doc_id", levels=1)
    assert made.where(fold(made["leaf"], made["before"], made["after"]) == made["root"]).count() == 7
    assert build_manifest(docs.limit(0), FIELDS, "source", "doc_id").count() == 0
