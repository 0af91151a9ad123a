"""Real folders of text are indexed, searched and ranked, each step reading the last one's files."""

import math
import os

import pytest

from termrank.plans.folders import index_folders, rank_folders, search_folders
from tests.test_fixtures import FITTED, fitted_text


@pytest.fixture
def index(spark, scratch):
    folder = os.path.join(scratch, "texts")
    os.makedirs(os.path.join(folder, "old"))
    texts = {name: fitted_text(counts) for name, counts in FITTED.items() if name != "filler5.txt"}
    # An empty file counts; hidden files and files in subfolders do not.
    for name, text in {**texts, "empty[1].txt": "", "_hidden": "computer", "old/a.txt": "computer"}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    index_folders(spark, {1: folder}, f"{scratch}/index")
    return f"{scratch}/index"


def ranked_lines(spark, path):
    rows = spark.read.text(path).selectExpr("_metadata.file_name as part", "value", "monotonically_increasing_id() as n").collect()
    return [r.value.split("\t") for r in sorted(rows, key=lambda r: (r.part, r.n))]


def test_chain(spark, scratch, index):
    search_folders(spark, index, "Computer science", f"{scratch}/scores")
    rank_folders(spark, f"{scratch}/scores", f"{scratch}/ranked")
    lines = ranked_lines(spark, f"{scratch}/ranked")
    assert [doc for doc, _ in lines] == ["lcet10.txt", "cp.html", "plrabn12.txt"]
    for (_, got), want in zip(lines, [2.4769516218371557, 0.9542425094393249, 0.9542425094393249]):
        assert math.isclose(float(got), want, rel_tol=0, abs_tol=1e-12)
    first = rank_folders(spark, f"{scratch}/scores", f"{scratch}/first", k=1).collect()
    assert [(r.position, r.doc_id) for r in first] == [(1, "lcet10.txt")]
    assert len(ranked_lines(spark, f"{scratch}/first")) == 1


def test_refusals(spark, scratch, index):
    with pytest.raises(ValueError):
        search_folders(spark, index, " \t", f"{scratch}/blank")
    with pytest.raises(Exception, match="(?i)exists"):
        search_folders(spark, index, "computer", index)
