"""Keyword search over an index: matching postings, summing scores, keeping one score per document.

A query is a bag of pieces: split on runs of blanks and lower-cased, with no further tokenizing,
so repeats count again and ``mira.`` never matches the term ``mira``. Any one piece suffices (OR).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.functions.text import query_pieces


def query_table(spark: SparkSession, query: str) -> DataFrame:
    """The pieces of one query as rows (``term``), repeats kept; its size is bounded by the query."""
    return spark.createDataFrame([(p,) for p in query_pieces(query)], "term string")


def match_postings(index: DataFrame, spark: SparkSession, query: str) -> DataFrame:
    """Index rows hit by the query, once per equal piece: the index columns, repeated per piece.

    The literal term list is pushed into the index scan, and the piece rows are broadcast.
    """
    pieces = query_pieces(query)
    hits = index.where(F.col("term").isin(sorted(set(pieces))))
    return hits.join(F.broadcast(query_table(spark, query)), "term")


def search(matches: DataFrame, keys: tuple[str, ...] = ("corpus_id", "doc_id"), value: str = "tfidf") -> DataFrame:
    """Scores: the sum of matched weights per ``keys``; documents without a hit have no row."""
    return matches.groupBy(*keys).agg(F.sum(value).alias("score"))


def dedupe_scores(scores: DataFrame, keys: tuple[str, ...] = ("run_id", "doc_id")) -> DataFrame:
    """One score per ``keys``: the largest, NaN counting as larger than any number."""
    return scores.groupBy(*keys).agg(F.max("score").alias("score"))


def rank_order(score: str = "score", doc: str = "doc_id") -> list:
    """Descending score (NaN first), ties by ascending document id in code-point order."""
    return [F.col(score).desc(), F.col(doc).asc()]
