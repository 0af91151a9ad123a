"""Saved-result jobs agree with their DuckDB statements on the small table sets."""

import pytest

from termrank.plans import saved as P
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("read_term_scores", P.read_term_scores, P.READ_TERM_SCORES_SQL),
    ("read_doc_scores", P.read_doc_scores, P.READ_DOC_SCORES_SQL),
    ("saved_lines_validation", P.saved_lines_validation, P.SAVED_LINES_VALIDATION_SQL),
    ("saved_run_summary", P.saved_run_summary, P.SAVED_RUN_SUMMARY_SQL),
    ("dedupe_scores", P.dedupe_scores, P.DEDUPE_SCORES_SQL),
    ("merged_results_rank", P.merged_results_rank, P.MERGED_RESULTS_RANK_SQL),
    ("rank_job", P.rank_job, P.RANK_JOB_SQL),
    ("search_job", P.search_job, P.SEARCH_JOB_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, tables, name, job, sql):
    folder, con = tables
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(con, sql))
