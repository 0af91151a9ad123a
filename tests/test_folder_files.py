"""Folders of many files are written by tasks and listed as a whole."""

import gzip
import os

from termrank.sources.corpus import folder_documents


def test_a_folder_is_listed_once_and_only_its_own_files_count(spark, scratch):
    folder = os.path.join(scratch, "in [1] é+%")
    for name, text in {"a b+%41.txt": "x\ny\n", "none.txt": "", "_h=1": "no\n", ".dot": "no\n", "k=1/a.txt": "no\n", "old/b.txt": "no\n", "[z]*.txt": "z"}.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    with gzip.open(f"{folder}/c.gz", "wt") as f:
        f.write("g\n")
    docs, lines = folder_documents(spark, folder)
    assert {r.doc_id for r in docs.collect()} == {"a b+%41.txt", "none.txt", "[z]*.txt", "c.gz"}
    assert sorted(tuple(r) for r in lines.collect()) == [("[z]*.txt", "z"), ("a b+%41.txt", "x"), ("a b+%41.txt", "y"), ("c.gz", "g")]
    # One path for the whole folder, however many files it holds.
    assert "(1 paths)" in lines._jdf.queryExecution().executedPlan().toString()
