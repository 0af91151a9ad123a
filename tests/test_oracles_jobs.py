"""Whole jobs and audits agree with their DuckDB statements on the small table sets."""

import os

import pytest
from termrank.plans import corpus as C
from termrank.plans import index as I
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


POSTING_LISTS_SQL = C.TOKENIZE_SQL.split("SELECT corpus_id, doc_id, term FROM tok")[0] + """
SELECT corpus_id, term, list(struct_pack(doc_id := doc_id, tf := tf) ORDER BY doc_id COLLATE "C") AS postings
FROM ix GROUP BY corpus_id, term
"""

FORWARD_SQL = C.TOKENIZE_SQL.split("SELECT corpus_id, doc_id, term FROM tok")[0] + """
SELECT corpus_id, doc_id, list(struct_pack(term := term, tfidf := tfidf) ORDER BY term COLLATE "C") AS terms
FROM ix GROUP BY corpus_id, doc_id
"""


def test_inverted_index(spark, tables):
    folder, con = tables
    assert_same_rows(rows_of_spark(C.inverted_index(spark, folder)), rows_of_duck(con, POSTING_LISTS_SQL))


def test_forward_index(spark, tables):
    folder, con = tables
    assert_same_rows(rows_of_spark(C.forward_index(spark, folder)), rows_of_duck(con, FORWARD_SQL))


OPERATOR_JOBS = [
    ("doc_word_count", C.doc_word_count, C.DOC_WORD_COUNT_SQL),
    ("term_frequency", C.term_frequency, C.TERM_FREQUENCY_SQL),
    ("tfidf", C.tfidf, C.TFIDF_SQL),
    ("search", I.search, I.SEARCH_SQL),
    ("rank", I.rank, I.RANKED_SEARCH_JOB_SQL),
    ("write_term_scores", I.write_term_scores, I.WRITE_TERM_SCORES_SQL),
    ("write_doc_scores", I.write_doc_scores, I.WRITE_DOC_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", OPERATOR_JOBS, ids=[c[0] for c in OPERATOR_JOBS])
def test_operator_matches_duckdb(spark, tables, name, job, sql):
    folder, con = tables
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(con, sql))


def test_two_builds_to_different_folders(spark, scratch):
    from tests.conftest import data_dir

    folder = os.path.join(data_dir(), "sf0.001")
    built = I.stored_index_build(spark, folder, f"{scratch}/a")
    assert dict(built.dtypes) == {"corpus_id": "bigint", "term": "string", "doc_id": "string", "tfidf": "double",
                                  "df": "bigint", "n_docs": "bigint"}
    first = built.count()
    second = I.stored_index_build(spark, folder, f"{scratch}/b").count()
    assert first == second > 0
    with pytest.raises(Exception):
        I.stored_index_build(spark, folder, f"{scratch}/a")
