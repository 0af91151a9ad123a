"""The Merkle manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from termrank.llm import manifest as m

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string, path string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(nodes):
    """(root, siblings of every node from its level upwards)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for a, b in ((i, i + 1), (i + 1, i)):
                for k in members[a]:
                    paths[k].append(nodes[b])
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [12, 2, 1])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "LEVELS", levels)
    counts = {None: 9, "": 1, "de": 37, "en": 16, "fr": 2, "é": 5}
    rows, n = [], 0
    for lang, count in counts.items():
        for _ in range(count):
            rows.append((n * 7 % 101, None if n % 9 == 0 else f"text ü {n}", lang, None if n % 4 else "web", None if n % 5 == 0 else n, "x", "y"))
            n += 1
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    trees = {}
    for row in docs.collect():
        trees.setdefault(row.lang, []).append(row)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    grown = {}
    for name in names:
        trees[name].sort(key=lambda r: r.doc_id)
        grown[name] = climbed([leaf(r) for r in trees[name]])
    root, tops = climbed([grown[name][0] for name in names])
    expected = {}
    for name, top in zip(names, tops):
        for row, path in zip(trees[name], grown[name][1]):
            expected[row.doc_id] = (leaf(row), grown[name][0], root, h(*path, *top))
    other = m.leaf_digest(text=F.lit("other"))
    found = m.manifest(docs, other=other).select(
        "doc_id", "leaf", "subroot", "root", m.path_digest(F.col("path")).alias("proof"),
        m.fold(F.col("leaf"), F.col("path")).alias("true"), m.fold(F.col("other"), F.col("path")).alias("false")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in found} == expected and len(found) == len(rows)
    assert all(r.true == root and r.false != root for r in found)


def test_few_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert m.manifest(none).count() == 0
    one = spark.createDataFrame([(None,) * 7], SCHEMA)
    row = m.manifest(one).first()
    assert row.leaf == h("-----") == row.subroot == row.root and row.path == []
    twice = m.manifest(one.unionByName(one)).collect()
    assert len(twice) == 2 and all(r.root == h(h("-----"), h("-----")) for r in twice)
