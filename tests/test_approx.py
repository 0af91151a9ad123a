"""Approximate statistics stay within their stated bounds of the exact answers."""

import math

from termrank.plans import approx as X
from termrank.plans.corpus import CORPUS_STATS_SQL, DOCUMENT_FREQUENCY_SQL, DOCUMENT_LENGTHS_SQL
from termrank.plans.requests import DAILY_REQUEST_COUNTS_SQL, with_requests


def test_document_frequency_bound(spark, tables):
    folder, con = tables
    exact = {(c, t): df for c, t, df in con.execute(DOCUMENT_FREQUENCY_SQL).fetchall()}
    est = {(r.corpus_id, r.term): r.df_est for r in X.approx_document_frequency(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())


def test_vocabulary_size_bound(spark, tables):
    folder, con = tables
    exact = {r[0]: r[5] for r in con.execute(CORPUS_STATS_SQL).fetchall()}
    est = {r.corpus_id: r.terms_est for r in X.approx_vocabulary_size(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for c, n in exact.items():
        assert (est[c] == 0) if n == 0 else abs(est[c] - n) <= 0.02 * n


def test_top_query_terms_bound(spark, tables):
    folder, con = tables
    sql = with_requests("SELECT term, sum(multiplicity) FROM pcs GROUP BY term")
    exact = dict(con.execute(sql).fetchall())
    m = sum(exact.values())
    est = {r.term: r.occurrences_est for r in X.approx_top_query_terms(spark, folder).collect()}
    for t, n in exact.items():
        if n >= 0.005 * m:
            assert t in est
        if n < 0.001 * m:
            assert t not in est
    assert all(abs(est[t] - exact[t]) <= 0.001 * m for t in est)


def test_length_quantiles_bound(spark, tables):
    folder, con = tables
    lengths = {}
    for c, _d, _l, _ch, tokens, _dt in con.execute(DOCUMENT_LENGTHS_SQL).fetchall():
        lengths.setdefault(c, []).append(tokens)
    got = {r.corpus_id: (r.p50, r.p90, r.p99) for r in X.approx_document_length_quantiles(spark, folder).collect()}
    assert got.keys() == lengths.keys()
    for c, values in lengths.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, v in zip((0.5, 0.9, 0.99), got[c]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= slack + 1


def test_daily_users_bound(spark, tables):
    folder, con = tables
    exact = {(r[0], r[1]): r[5] for r in con.execute(DAILY_REQUEST_COUNTS_SQL).fetchall()}
    est = {(r.corpus_id, r.day): r.users_est for r in X.approx_daily_users(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - n) <= (1 if n < 50 else 0.02 * n) for k, n in exact.items())
    assert not any(math.isnan(v) for v in est.values())
