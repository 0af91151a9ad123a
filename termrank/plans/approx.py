"""Approximate statistics for very large collections and request logs, with stated error bounds.

Every function takes ``(spark, folder)``; the tables are those of the corpus and request jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.plans.corpus import corpus_index, document_lengths_of
from termrank.sources import requests as Q
from termrank.sources.tables import table

# Relative standard error of the HyperLogLog++ sketch: 0.5 % keeps a 2 % bound at four sigmas.
VOCABULARY_RSD = 0.005
# log2 of the most registers of a user sketch: a standard error of 0.4 %. Small groups are held as lists.
USERS_LOG_REGISTERS = 16
# Terms that the frequency sketch tracks; its counts are off by a small multiple of 1/10,000 of the total.
TRACKED_TERMS = 20_000
# Terms are reported from this share of all occurrences, between the must-report share (0.5 %)
# and the must-not-report share (0.1 %), with room for the sketch's undercount.
HEAVY_HITTER_SHARE = 0.003
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """df_est per (corpus_id, term), exact rows, error at most max(1, 5 % of df).

    A distinct count by document would need a HyperLogLog register array per term, far larger than
    the term's postings for all but the most common terms; the posting count combined map-side is
    both cheaper and exact, so the estimate carries no error.
    """
    dfs = corpus_index(spark, folder).dfs
    return dfs.select("corpus_id", "term", F.col("df").cast("double").alias("df_est"))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """terms_est per collection from a HyperLogLog++ sketch over the raw term stream.

    The sketch combines map-side, so only one small register array per collection and task is
    shuffled, never the postings. Collections without terms get exactly 0.
    """
    terms = corpus_index(spark, folder).terms
    est = terms.groupBy("corpus_id").agg(F.approx_count_distinct("term", VOCABULARY_RSD).alias("terms_est"))
    corpora = table(spark, folder, "corpora").select("corpus_id")
    return corpora.join(est, "corpus_id", "left").select(
        "corpus_id", F.coalesce("terms_est", F.lit(0)).cast("double").alias("terms_est")
    )


def approx_top_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Heavily asked query terms, from one frequency sketch over all pieces: term, occurrences_est."""
    valid = Q.valid_requests(table(spark, folder, "search_requests"))
    pieces = valid.select(F.explode(F.split("normal", " ")).alias("term"))
    # No more than 1 / share terms can reach the share.
    most = int(1 / HEAVY_HITTER_SHARE) + 1
    top = pieces.agg(F.expr(f"approx_top_k(term, {most}, {TRACKED_TERMS})").alias("top"), F.count(F.lit(1)).alias("total"))
    est = top.select("total", F.explode("top").alias("t"))
    return est.where(F.col("t.count") >= F.col("total") * HEAVY_HITTER_SHARE).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("occurrences_est")
    )


def approx_document_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """p50, p90, p99 of document length in tokens per collection, empty documents included."""
    lengths = document_lengths_of(corpus_index(spark, folder))
    q = F.percentile_approx("tokens", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lengths.groupBy("corpus_id").agg(q.alias("q")).select(
        "corpus_id",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """users_est per collection and day of submission, from HyperLogLog sketches."""
    reqs = Q.distinct_requests(table(spark, folder, "search_requests"))
    return reqs.groupBy("corpus_id", F.to_date("submitted_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", USERS_LOG_REGISTERS)).cast("double").alias("users_est")
    )
