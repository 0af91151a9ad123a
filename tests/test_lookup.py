"""Corrections, phrases, boolean queries and patterns against DuckDB statements and plain searches."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from termrank.operators.conditions import matching_documents, postfix
from termrank.operators.spelling import SHORT, WORD, nearest_terms
from termrank.operators.wildcards import matched_terms, term_grams


def best_of_all_pairs(asked, vocabulary):
    """The nearest terms by measuring every asked term against every known one."""
    known = vocabulary.where(F.col("term").rlike(WORD)).withColumnsRenamed({"term": "suggestion", "corpus_id": "c"})
    edits = F.when(F.length("term") <= SHORT, 1).otherwise(2)
    pairs = asked.join(known, F.col("corpus_id") == F.col("c")).withColumn("d", F.levenshtein("term", "suggestion")).where(F.col("d") <= edits)
    best = pairs.groupBy("corpus_id", "term").agg(F.min(F.struct("d", (-F.col("df")).alias("r"), "suggestion")).alias("b"))
    return {(r.corpus_id, r.term): (r.b.suggestion, r.b.d, -r.b.r) for r in best.collect()}


def test_terms_of_all_lengths_are_corrected(spark):
    """Made-up terms with up to three edits, across the lengths at which the index changes."""
    import random

    draw = random.Random(1)
    word = lambda n: "".join(draw.choice("abcé") for _ in range(n))
    known, asked = [], []
    for n in list(range(1, 26)) * 6 + [300]:
        term = word(n)
        known.append((1, term, draw.randint(1, 3)))
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(term))
            term = draw.choice([term[:at] + term[at + 1 :], term[:at] + draw.choice("abcx") + term[at:], term[:at] + draw.choice("abcx") + term[at + 1 :]])
        if term:
            asked.append((1, term))
    known += [(2, "kalo", 9), (1, "a,b", 5)]
    vocabulary = spark.createDataFrame(sorted({k[:2]: k for k in known}.values()), "corpus_id bigint, term string, df bigint")
    sought = spark.createDataFrame(sorted(set(asked)), "corpus_id bigint, term string")
    found = {(r.corpus_id, r.term): (r.suggestion, r.distance, r.df) for r in nearest_terms(sought, vocabulary).collect()}
    assert found == best_of_all_pairs(sought, vocabulary)


def places(phrase, terms):
    return sum(terms[i : i + len(phrase)] == phrase for i in range(len(terms) - len(phrase) + 1))


def test_boolean_queries_of_any_form(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "y"), (1, "none")], "corpus_id bigint, doc_id string")
    terms = spark.createDataFrame([(1, "x", "a"), (1, "x", "b"), (1, "x", "a"), (1, "y", "b"), (1, "y", "not")], "corpus_id bigint, doc_id string, term string")
    queries = {"a": "x", "A OR B": "xy", "NOT a AND b": "y", "NOT (a AND b)": "yn", "b AND NOT NOT a": "x", "(" * 60 + "a" + ")" * 60: "x",
               "not": "y", "a OR b AND not": "xy", "(a OR b)AND(not)": "y"}
    found = defaultdict(str)
    for r in matching_documents(docs, terms, list(queries)).orderBy("doc_id").collect():
        found[r.query] += r.doc_id[0]
    assert {q: sorted(d) for q, d in found.items()} == {q: sorted(d) for q, d in queries.items()}
    for bad in (None, "", "  ", "a b", "a AND", "AND a", "NOT", "(a", "a)", "()", "a (b)", "a NOT b"):
        with pytest.raises(ValueError):
            postfix(bad)


def test_patterns_fit_whole_terms(spark):
    words = ["kalo", "kao", "kalos", "véla", "vela", "veela", "a.b", "axb", "*", "x\ny", "o", "中字"]
    vocabulary = spark.createDataFrame([(1, w) for w in words], "corpus_id bigint, term string")
    grams = vocabulary.select("corpus_id", "term", F.explode(term_grams(F.col("term"))).alias("gram"))
    cases = {"KA*O": {"kalo", "kao"}, "v?la": {"véla", "vela"}, "a.b": {"a.b"}, "*": set(words), "?": {"*", "o"}, "x*y": {"x\ny"}, "*lo*": {"kalo", "kalos"}, "中?": {"中字"}, "none*": set()}
    for pattern, expected in cases.items():
        assert {r.term for r in matched_terms(spark, pattern, vocabulary, grams).collect()} == expected, pattern
    assert {r.term: r.times for r in matched_terms(spark, "kalo k*o kal?s", vocabulary, grams).collect()} == {"kalo": 2, "kao": 1, "kalos": 1}
    with pytest.raises(ValueError):
        matched_terms(spark, " \t", vocabulary, grams)
