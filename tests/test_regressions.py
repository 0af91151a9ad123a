"""Cases that once gave wrong results: late arrivals, odd numbers and names, and repeated refreshes."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from termrank.functions.text import normal_query
from termrank.functions.values import is_number
from termrank.plans.refresh import incremental_index_refresh
from termrank.plans.requests import request_validation
from termrank.plans.saved import saved_lines_validation
from termrank.sources.corpus import read_corpus_folder

START = dt.datetime(2024, 3, 10, 0, 30)


def test_numbers_and_queries_are_read_whole(spark):
    row = spark.range(1).select(
        is_number(F.lit("1.0")).alias("plain"), is_number(F.lit("1.0\r")).alias("cr"), is_number(F.lit("1.0\n")).alias("lf"),
        normal_query(F.lit(" \t Kalo" + " " * 60_000 + "mira\n")).alias("query"),
    ).first()
    assert (row.plain, row.cr, row.lf, row.query) == (True, False, False, "kalo mira")


def test_folder_names_are_not_patterns(spark, scratch):
    for name in ("notes[1].txt", "a{b}.txt", "what?.txt", "plain.txt"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write("kalo\n")
    found = {r.doc_id for r in read_corpus_folder(spark, scratch).where("line = 'kalo'").collect()}
    assert found == {"notes[1].txt", "a{b}.txt", "what?.txt", "plain.txt"}


def test_refresh_called_again_takes_new_rows(spark, scratch):
    files = "file_id bigint, corpus_id bigint, path string, file_name string, size_bytes bigint, modified_at timestamp_ntz, listed_at timestamp_ntz, compression string"
    lines = "file_id bigint, byte_offset bigint, line string"
    for run, count in enumerate((2, 3)):
        folder = f"{scratch}/tables{run}"
        times = [dt.datetime(2025, 1 + 6 * (i > 0), 10 + i) for i in range(count)]
        rows = [(i, 1, f"{i}.txt", f"{i}.txt", 5, t, t, None) for i, t in enumerate(times)]
        spark.createDataFrame(rows, files).write.parquet(f"{folder}/corpus_files.parquet")
        spark.createDataFrame([(i, 0, "kalo") for i in range(count)], lines).write.parquet(f"{folder}/corpus_lines.parquet")
        assert incremental_index_refresh(spark, folder, out=f"{scratch}/index").count() == count


def test_refresh_takes_lines_that_come_after_their_listing_row(spark, scratch):
    files = "file_id bigint, corpus_id bigint, path string, file_name string, size_bytes bigint, modified_at timestamp_ntz, listed_at timestamp_ntz, compression string"
    late = [(0, 0, "kalo"), (1, 0, "kalo"), (0, 5, "mira")]
    for run, (arrived, terms) in enumerate([(1, {"kalo"}), (2, {"kalo"}), (3, {"kalo", "mira"})]):
        folder = f"{scratch}/tables{run}"
        rows = [(i, 1, f"{i}.txt", f"{i}.txt", 5, t, t, None) for i, t in enumerate([dt.datetime(2025, 1, 1), dt.datetime(2025, 8, 1)])]
        spark.createDataFrame(rows, files).write.parquet(f"{folder}/corpus_files.parquet")
        spark.createDataFrame(late[:arrived] * 2, "file_id bigint, byte_offset bigint, line string").write.parquet(f"{folder}/corpus_lines.parquet")
        found = incremental_index_refresh(spark, folder, out=f"{scratch}/index").collect()
        assert len(found) == arrived and {r.term for r in found} == terms
