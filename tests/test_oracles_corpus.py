"""Corpus jobs agree with their DuckDB statements on the small table sets."""

import pytest

from termrank.plans import corpus as C
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("read_corpus", C.read_corpus, C.READ_CORPUS_SQL),
    ("tokenize", C.tokenize, C.TOKENIZE_SQL),
    ("corpus_size", C.corpus_size, C.CORPUS_SIZE_SQL),
    ("document_frequency", C.document_frequency, C.DOCUMENT_FREQUENCY_SQL),
    ("inverse_document_frequency", C.inverse_document_frequency, C.INVERSE_DOCUMENT_FREQUENCY_SQL),
    ("vocabulary", C.vocabulary, C.VOCABULARY_SQL),
    ("corpus_stats", C.corpus_stats, C.CORPUS_STATS_SQL),
    ("top_terms_by_df", C.top_terms_by_df, C.TOP_TERMS_BY_DF_SQL),
    ("document_keywords", C.document_keywords, C.DOCUMENT_KEYWORDS_SQL),
    ("term_top_documents", C.term_top_documents, C.TERM_TOP_DOCUMENTS_SQL),
    ("document_lengths", C.document_lengths, C.DOCUMENT_LENGTHS_SQL),
    ("empty_documents", C.empty_documents, C.EMPTY_DOCUMENTS_SQL),
    ("hapax_terms", C.hapax_terms, C.HAPAX_TERMS_SQL),
    ("df_histogram", C.df_histogram, C.DF_HISTOGRAM_SQL),
    ("global_vocabulary", C.global_vocabulary, C.GLOBAL_VOCABULARY_SQL),
    ("unwritable_doc_ids", C.unwritable_doc_ids, C.UNWRITABLE_DOC_IDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, tables, name, job, sql):
    folder, con = tables
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(con, sql))
