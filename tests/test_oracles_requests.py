"""Request-log jobs agree with their DuckDB statements on the small table sets."""

import pytest

from termrank.plans import requests as P
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("request_validation", P.request_validation, P.REQUEST_VALIDATION_SQL),
    ("batch_search_requests", P.batch_search_requests, P.BATCH_SEARCH_REQUESTS_SQL),
    ("batch_top_k_requests", P.batch_top_k_requests, P.BATCH_TOP_K_REQUESTS_SQL),
    ("zero_hit_requests", P.zero_hit_requests, P.ZERO_HIT_REQUESTS_SQL),
    ("query_term_matches", P.query_term_matches, P.QUERY_TERM_MATCHES_SQL),
    ("top_query_terms", P.top_query_terms, P.TOP_QUERY_TERMS_SQL),
    ("daily_request_counts", P.daily_request_counts, P.DAILY_REQUEST_COUNTS_SQL),
    ("user_request_stats", P.user_request_stats, P.USER_REQUEST_STATS_SQL),
    ("top_queries", P.top_queries, P.TOP_QUERIES_SQL),
    ("request_hit_counts", P.request_hit_counts, P.REQUEST_HIT_COUNTS_SQL),
    ("query_term_coverage", P.query_term_coverage, P.QUERY_TERM_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, tables, name, job, sql):
    folder, con = tables
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(con, sql))
