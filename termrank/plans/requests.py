"""Jobs over the search request log: validation, batch search, top-k answers and traffic statistics.

Every function takes ``(spark, folder)`` where ``folder`` holds ``search_requests`` and, for jobs that
search, the corpus tables the index is built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termrank.operators.batch import best_answers, hit_counts
from termrank.operators.ranking import positions, top_k
from termrank.operators.search import rank_order
from termrank.plans.corpus import corpus_index
from termrank.plans.sql import with_requests
from termrank.sources import requests as Q
from termrank.sources.tables import fresh_path, table


# Up to this k a request's answer is found by a window with a limit per group.
WINDOW_K = 100


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "search_requests")


REQUEST_VALIDATION_SQL = with_requests(
    "SELECT request_id, reason IS NULL AS valid, reason, n_pieces, copies FROM req"
)


def request_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per distinct request: request_id, valid, reason, n_pieces, copies.

    The requests are stored whole below ``out``. Its folder ``valid=false`` is the quarantine: the
    rejected requests with their reasons, for whoever repairs or reports them.
    """
    checked = Q.distinct_requests(_requests(spark, folder))
    out = out or fresh_path(spark, "checked-requests")
    checked.write.mode("errorifexists").partitionBy("valid").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select("request_id", "valid", "reason", "n_pieces", "copies")


def score_requests(valid: DataFrame, index: DataFrame) -> DataFrame:
    """Scores of valid requests against an index (corpus_id, term, doc_id, tfidf).

    Columns: request_id, corpus_id, k, doc_id, score. Each distinct piece joins the index once and
    contributes its weight times its multiplicity, so a repeated piece counts again.
    """
    pieces = Q.request_pieces(valid).join(valid.select("request_id", "k"), "request_id")
    hits = pieces.join(index.select("corpus_id", "term", "doc_id", "tfidf"), ["corpus_id", "term"])
    return hits.groupBy("request_id", "corpus_id", "k", "doc_id").agg(
        F.sum(F.col("tfidf") * F.col("multiplicity")).alias("score")
    )


def top_k_answers(scores: DataFrame) -> DataFrame:
    """Each request's top k scored documents (all when k is null): request_id, position, doc_id, score.

    Most requests ask for a few documents: theirs are limited per task before the shuffle. Only the
    answers to requests without a k, or with one above ``WINDOW_K``, are sorted as a whole.
    """
    few = top_k(scores.where(F.col("k") <= WINDOW_K), ["request_id"], rank_order(), WINDOW_K)
    many = positions(scores.where(F.coalesce("k", F.lit(WINDOW_K + 1)) > WINDOW_K), ["request_id"], rank_order())
    return few.unionByName(many).where(F.col("k").isNull() | (F.col("position") <= F.col("k"))).select(
        "request_id", "position", "doc_id", "score"
    )


def hit_requests(valid: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """request_id of the valid requests with a piece in their collection's vocabulary (corpus_id, term)."""
    return Q.request_pieces(valid).join(vocabulary, ["corpus_id", "term"], "left_semi").select("request_id").distinct()


def as_queries(valid: DataFrame, limited: bool = True) -> DataFrame:
    """Valid requests as queries: query_id, corpus_id, k (null unless ``limited``) and terms, repeats kept."""
    k = F.col("k") if limited else F.lit(None).cast("int").alias("k")
    return valid.select(F.col("request_id").alias("query_id"), "corpus_id", k, F.split("normal", " ").alias("terms"))


def asked_index(spark: SparkSession, folder: str, valid: DataFrame):
    """The index statistics of only the terms the valid requests ask in each collection."""
    return corpus_index(spark, folder, only=Q.request_pieces(valid))


def asked_weights(spark: SparkSession, folder: str, valid: DataFrame) -> DataFrame:
    """The postings of the asked terms: corpus_id, term, doc_id, tfidf. Their counts are stored, so the lines are read once."""
    return asked_index(spark, folder, valid).stage_counts(fresh_path(spark, "counts")).index


BATCH_SEARCH_REQUESTS_SQL = with_requests(
    """
SELECT p.request_id, p.corpus_id, ix.doc_id, sum(ix.tfidf * p.multiplicity) AS score
FROM pcs p JOIN ix USING (corpus_id, term)
GROUP BY p.request_id, p.corpus_id, ix.doc_id
""",
    corpus=True,
)


def batch_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """All scored documents per valid request: request_id, corpus_id, doc_id, score."""
    valid = Q.valid_requests(_requests(spark, folder))
    answers = best_answers(as_queries(valid, limited=False), asked_weights(spark, folder, valid))
    return answers.select(F.col("query_id").alias("request_id"), "corpus_id", "doc_id", "score")


BATCH_TOP_K_REQUESTS_SQL = with_requests(
    """
SELECT request_id, position, doc_id, score FROM (
  SELECT s.request_id, s.doc_id, s.score, v.k,
         row_number() OVER (PARTITION BY s.request_id ORDER BY s.score DESC, s.doc_id COLLATE "C" ASC) AS position
  FROM (SELECT p.request_id, ix.doc_id, sum(ix.tfidf * p.multiplicity) AS score
        FROM pcs p JOIN ix USING (corpus_id, term) GROUP BY p.request_id, ix.doc_id) s
  JOIN vreq v USING (request_id))
WHERE k IS NULL OR position <= k
""",
    corpus=True,
)


def batch_top_k_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid request's top k documents (all when k is null): request_id, position, doc_id, score."""
    valid = Q.valid_requests(_requests(spark, folder))
    answers = best_answers(as_queries(valid), asked_weights(spark, folder, valid))
    return answers.select(F.col("query_id").alias("request_id"), "position", "doc_id", "score")


ZERO_HIT_REQUESTS_SQL = with_requests(
    """
SELECT request_id, corpus_id, user_id, submitted_at, query_text FROM vreq
WHERE request_id NOT IN (SELECT p.request_id FROM pcs p JOIN dfs USING (corpus_id, term))
""",
    corpus=True,
)


def zero_hit_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests matching no term of their collection: request_id, corpus_id, user_id,
    submitted_at, query_text."""
    valid = Q.valid_requests(_requests(spark, folder))
    vocab = asked_index(spark, folder, valid).dfs.select("corpus_id", "term")
    return valid.join(hit_requests(valid, vocab), "request_id", "left_anti").select(
        "request_id", "corpus_id", "user_id", "submitted_at", "query_text"
    )


QUERY_TERM_MATCHES_SQL = with_requests(
    """
SELECT p.request_id, p.term, p.multiplicity, coalesce(i.df, 0) AS df, i.idf
FROM pcs p LEFT JOIN idfs i USING (corpus_id, term)
""",
    corpus=True,
)


def query_term_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request and distinct piece: request_id, term, multiplicity, df (0 if absent), idf."""
    valid = Q.valid_requests(_requests(spark, folder))
    idfs = asked_index(spark, folder, valid).idfs.select("corpus_id", "term", "df", "idf")
    return Q.request_pieces(valid).join(idfs, ["corpus_id", "term"], "left").select(
        "request_id", "term", "multiplicity", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"), "idf"
    )


TOP_QUERY_TERMS_SQL = with_requests("""
SELECT row_number() OVER (ORDER BY occurrences DESC, term COLLATE "C" ASC) AS position, term, occurrences, requests
FROM (SELECT term, sum(multiplicity) AS occurrences, count(*) AS requests FROM pcs GROUP BY term)
ORDER BY position LIMIT 100
""")


def ranked_head(df: DataFrame, order: list, k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered; a distributed top-k, then a tiny window."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def query_term_counts(valid: DataFrame) -> DataFrame:
    """term, occurrences (piece occurrences), requests (requests holding the piece)."""
    return Q.request_pieces(valid).groupBy("term").agg(
        F.sum("multiplicity").alias("occurrences"), F.count(F.lit(1)).alias("requests")
    )


def top_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most asked query terms: position, term, occurrences, requests."""
    counts = query_term_counts(Q.valid_requests(_requests(spark, folder)))
    head = ranked_head(counts, [F.col("occurrences").desc(), F.col("term").asc()], 100)
    return head.select("position", "term", "occurrences", "requests")


DAILY_REQUEST_COUNTS_SQL = with_requests("""
SELECT corpus_id, CAST(submitted_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE received_at > submitted_at + INTERVAL 1 HOUR) AS late,
       count(DISTINCT user_id) AS users
FROM req GROUP BY corpus_id, CAST(submitted_at AS DATE)
""")


def daily_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection and submission day: corpus_id, day, requests, valid, late, users."""
    reqs = Q.distinct_requests(_requests(spark, folder))
    late = F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 1 HOUR")
    return reqs.groupBy("corpus_id", F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("valid"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.count_distinct("user_id").alias("users"),
    )


USER_REQUEST_STATS_SQL = with_requests("""
SELECT user_id, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(DISTINCT normal) FILTER (WHERE reason IS NULL) AS distinct_queries,
       min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM req GROUP BY user_id
""")


def user_request_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: user_id, requests, valid, distinct_queries, first_at, last_at."""
    reqs = Q.distinct_requests(_requests(spark, folder))
    return reqs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("valid"),
        F.count_distinct(F.when(F.col("valid"), F.col("normal"))).alias("distinct_queries"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
    )


TOP_QUERIES_SQL = with_requests("""
SELECT corpus_id, position, query, requests FROM (
  SELECT corpus_id, normal AS query, count(*) AS requests,
         row_number() OVER (PARTITION BY corpus_id ORDER BY count(*) DESC, normal COLLATE "C" ASC) AS position
  FROM vreq GROUP BY corpus_id, normal)
WHERE position <= 20
""")


def top_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent normalised queries per collection: corpus_id, position, query, requests."""
    valid = Q.valid_requests(_requests(spark, folder))
    counts = valid.groupBy("corpus_id", F.col("normal").alias("query")).agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k(counts, ["corpus_id"], [F.col("requests").desc(), F.col("query").asc()], 20)
    return ranked.select("corpus_id", "position", "query", "requests")


REQUEST_HIT_COUNTS_SQL = with_requests(
    """
SELECT v.request_id, v.corpus_id, count(s.doc_id) AS hits,
       max(s.score) AS best_score,
       min_by(s.doc_id, (-s.score, s.doc_id)) AS best_doc_id
FROM vreq v LEFT JOIN (
  SELECT p.request_id, ix.doc_id, sum(ix.tfidf * p.multiplicity) AS score
  FROM pcs p JOIN ix USING (corpus_id, term) GROUP BY p.request_id, ix.doc_id) s USING (request_id)
GROUP BY v.request_id, v.corpus_id
""",
    corpus=True,
)


def request_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request: request_id, corpus_id, hits, best_score, best_doc_id (ties by doc_id)."""
    valid = Q.valid_requests(_requests(spark, folder))
    found = hit_counts(as_queries(valid, limited=False), asked_weights(spark, folder, valid))
    return valid.select("request_id", "corpus_id").join(found.withColumnRenamed("query_id", "request_id"), "request_id", "left").select(
        "request_id", "corpus_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"), "best_score", "best_doc_id"
    )


QUERY_TERM_COVERAGE_SQL = with_requests(
    """
SELECT p.corpus_id, CAST(v.submitted_at AS DATE) AS day, sum(p.multiplicity) AS pieces,
       coalesce(sum(p.multiplicity) FILTER (WHERE d.df IS NOT NULL), 0) AS found,
       coalesce(sum(p.multiplicity) FILTER (WHERE d.df IS NOT NULL), 0) / sum(p.multiplicity) AS coverage
FROM pcs p JOIN vreq v USING (request_id) LEFT JOIN dfs d ON d.corpus_id = p.corpus_id AND d.term = p.term
GROUP BY p.corpus_id, CAST(v.submitted_at AS DATE)
""",
    corpus=True,
)


def query_term_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The share of asked pieces that a collection's vocabulary has, per collection and day of submission:
    corpus_id, day, pieces, found, coverage."""
    valid = Q.valid_requests(_requests(spark, folder))
    vocabulary = asked_index(spark, folder, valid).dfs.select("corpus_id", "term", F.lit(1).alias("known"))
    # Pieces are counted per day first, so that a common one meets the vocabulary once a day.
    asked = valid.select("corpus_id", F.to_date("submitted_at").alias("day"), F.explode(F.split("normal", " ")).alias("term"))
    counts = asked.groupBy("corpus_id", "day", "term").agg(F.count(F.lit(1)).alias("n"))
    found = F.sum(F.col("n") * F.coalesce("known", F.lit(0)))
    return counts.join(vocabulary, ["corpus_id", "term"], "left").groupBy("corpus_id", "day").agg(
        F.sum("n").alias("pieces"), found.alias("found"), (found / F.sum("n")).alias("coverage")
    )
