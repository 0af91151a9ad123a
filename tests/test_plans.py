"""Physical plans: no Python in the index build, the term filter reaches the stored index scan,
and a full ranking never gathers its rows into one partition."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from termrank.operators import search as S
from termrank.operators.ranking import positions
from termrank.plans import index as index_jobs
from termrank.plans.corpus import corpus_index
from termrank.plans.index import read_stored_index, store_index
from termrank.plans.refresh import merge_versions, store_refreshable
from termrank.plans.requests import top_k_answers
from termrank.sources import corpus as corpus_sources
from termrank.sources.tables import table
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def small(spark):
    return os.path.join(data_dir(), "sf0.001")


def test_index_build_runs_without_python(spark):
    plan = plan_of(corpus_index(spark, small(spark)).weights)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Generate" in plan


def test_term_filter_pushed_into_stored_index(spark, scratch):
    ix = corpus_index(spark, small(spark))
    store_index(ix.weights, ix.docs, scratch + "/stored")
    hits = S.match_postings(read_stored_index(spark, scratch + "/stored"), spark, "kalo mira kalo")
    plan = plan_of(hits)
    assert "In(term, [kalo,mira])" in plan


def test_full_ranking_has_no_single_partition_exchange(spark):
    scores = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("corpus_id"), F.col("id").cast("string").alias("doc_id"), (F.col("id") % 97).cast("double").alias("score")
    )
    ranked = positions(scores, ["corpus_id"], S.rank_order())
    plan = plan_of(ranked)
    assert "SinglePartition" not in plan
    rows = ranked.collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.corpus_id, []).append(r)
    for group in by_group.values():
        group.sort(key=lambda r: r.position)
        assert [r.position for r in group] == list(range(1, len(group) + 1))
        keys = [(-r.score, r.doc_id) for r in group]
        assert keys == sorted(keys)


def test_answers_with_k_are_limited_before_the_shuffle(spark):
    scores = spark.range(0, 5000).select(
        (F.col("id") % 4).alias("request_id"), F.when(F.col("id") % 4 > 0, (F.col("id") % 4) * 100 - 95).cast("int").alias("k"),
        F.col("id").cast("string").alias("doc_id"), (F.col("id") % 97).cast("double").alias("score"),
    )
    answers = top_k_answers(scores)
    assert "WindowGroupLimit" in plan_of(answers)
    sizes = {r.request_id: (r.n, r.last) for r in answers.groupBy("request_id").agg(
        F.count("*").alias("n"), F.max("position").alias("last")).collect()}
    assert sizes == {0: (1250, 1250), 1: (5, 5), 2: (105, 105), 3: (205, 205)}


def test_term_counts_are_shuffled_once(spark):
    plan = plan_of(corpus_index(spark, small(spark)).weights)
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "term#" in line]
    assert len(dealt) == 1 and "Join" not in plan.split(dealt[0])[0].replace("BroadcastHashJoin", "")


def test_more_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(corpus_sources, "TASK_LINES", 10)
    lines = table(spark, small(spark), "corpus_lines")
    assert corpus_index(spark, small(spark)).lines.rdd.getNumPartitions() == -(-lines.count() // 10)


def shuffles_of_terms(df) -> list[str]:
    return [line for line in plan_of(df).splitlines() if "Exchange " in line and "partitioning(" in line and "term#" in line]


def test_stored_counts_are_shuffled_once_by_range(spark, scratch):
    ix = corpus_index(spark, small(spark)).stage_counts(scratch + "/counts")
    found = shuffles_of_terms(ix.weights)
    assert len(found) == 1 and "rangepartitioning(" in found[0]


def test_merged_counts_are_shuffled_once_by_range(spark, scratch):
    files, lines = (table(spark, small(spark), name) for name in ("corpus_files", "corpus_lines"))
    ix = corpus_index(spark, small(spark))
    store_refreshable(ix.weights, ix.docs, lines, scratch + "/base")
    found = shuffles_of_terms(merge_versions(spark, scratch + "/base", files, lines)[0])
    assert len(found) == 1 and "rangepartitioning(" in found[0]


def test_text_lines_are_written_from_stored_weights(spark, scratch, monkeypatch):
    plans, write = [], index_jobs.write_term_lines
    monkeypatch.setattr(index_jobs, "write_term_lines", lambda rows, *args, **kw: (plans.append(plan_of(rows)), write(rows, *args, **kw)))
    index_jobs.text_index_roundtrip(spark, small(spark), scratch + "/lines")
    assert len(plans) == 1 and "Exchange" not in plans[0]
