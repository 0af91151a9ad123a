"""Small hand-built cases: saved search and rank results, a worked example, tokenizer, parser,
folder-reader and sink cases.

The eight-document corpus below uses word counts fitted so that its scores equal two saved search
results digit for digit; the words and counts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip
import math
import os

import pytest

from termrank.functions.text import explode_terms
from termrank.operators import search as S
from termrank.plans.index import ranked_search
from termrank.sources.corpus import read_corpus_folder

T = dt.datetime(2025, 1, 1)


FITTED = {
    "cp.html": {"filler": 1, "computer": 1, "science": 1, "alpha": 4, "beta": 2},
    "lcet10.txt": {"filler": 1, "computer": 74, "science": 21, "alpha": 198, "beta": 12},
    "plrabn12.txt": {"filler": 1, "computer": 1, "science": 1},
    **{f"filler{i}.txt": {"filler": 1} for i in range(1, 6)},
}


def fitted_text(counts):
    return " ".join(w for w, n in counts.items() for _ in range(n))


def ranked(spark, ix, query):
    return [(r.doc_id, r.score) for r in ranked_search(ix.index, spark, query).orderBy("position").collect()]


WORKED = {"a.txt": "Spark spark data.", "b.txt": "data\nscience", "c.txt": ""}


TOKENIZER_CASES = [
    ("Hello, World!", ["hello", ",", "world", "!"]),
    ("don't stop", ["don", "'", "t", "stop"]),
    ("a, - b", ["a", ", -", "b"]),
    ("  lead", ["lead"]),
    ("  - a", ["  -", "a"]),
    ("end.  ", ["end", ".  "]),
    ("   ", ["   "]),
    ("", []),
    (None, []),
    ("x_1 3.14", ["x_1", "3", ".", "14"]),
    ("Straße CAFÉ niño", ["straße", "café", "niño"]),
    ("中文 字", ["中文", "字"]),
    ("x² y", ["x", "²", "y"]),
    ("a.\n-b", ["a", ".", "-", "b"]),
    ("a\r\nb\rc", ["a", "b", "c"]),
    ("a ,\t; b", ["a", ",\t;", "b"]),
    ("C# #####", ["c", "# #####"]),
]


def test_tokenizer_cases(spark):
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKENIZER_CASES)], "id int, line string")
    got = {}
    for r in explode_terms(rows, "line", ["id"]).collect():
        got.setdefault(r.id, []).append(r.term)
    for i, (_, want) in enumerate(TOKENIZER_CASES):
        assert sorted(got.get(i, [])) == sorted(want), TOKENIZER_CASES[i]


def saved(spark, kind, lines):
    return spark.createDataFrame(
        [(1, kind, "part-r-00000", i + 1, line) for i, line in enumerate(lines)],
        "run_id bigint, kind string, part_file string, line_no bigint, line string",
    )


def test_folder_reader_cases(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(os.path.join(folder, "sub"))
    # bad.txt holds invalid UTF-8 on purpose, made up for the test.
    contents = {"empty.txt": b"", "my doc=1+.txt": b"hello world\n", "bad.txt": b"caf\xe9 x\n",
                "_hidden": b"no", ".dot": b"no", "sub/n.txt": b"no"}
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    with gzip.open(os.path.join(folder, "z.txt.gz"), "wb") as fh:
        fh.write(b"zipped words\n")
    lines = read_corpus_folder(spark, folder)
    assert {r.doc_id for r in lines.select("doc_id").distinct().collect()} == {"empty.txt", "my doc=1+.txt", "bad.txt", "z.txt.gz"}
    terms = {}
    for r in explode_terms(lines, "line", ["doc_id"]).collect():
        terms.setdefault(r.doc_id, []).append(r.term)
    assert sorted(terms["z.txt.gz"]) == ["words", "zipped"]
    assert sorted(terms["bad.txt"]) == sorted(["caf", "�", "x"])
    assert "empty.txt" not in terms
