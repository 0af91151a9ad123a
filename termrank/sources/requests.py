"""The search request log: retries counted once, validation, and query pieces.

Rows sharing a ``request_id`` are retries (exact copies) and count once. A request's pieces are its
query text split on runs of blanks (space, tab, LF, CR, VT, FF), empty pieces dropped, each
lower-cased, repeats kept. A request is valid when its text is not null, gives at least one piece,
and its k is null or at least 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.functions.text import normal_query, query_piece_count

COLUMNS = ("corpus_id", "user_id", "query_text", "k", "submitted_at", "received_at")


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add ``normal`` (the normal form), ``n_pieces``, ``reason`` (null, 'null_query',
    'blank_query' or 'bad_k') and ``valid`` to rows that are one per request."""
    normal = normal_query(F.col("query_text"))
    pieces = query_piece_count(normal)
    reason = (
        F.when(F.col("query_text").isNull(), F.lit("null_query"))
        .when(pieces == 0, F.lit("blank_query"))
        .when(F.col("k") < 1, F.lit("bad_k"))
    )
    return requests.withColumns(
        {"normal": normal, "n_pieces": pieces, "reason": reason}
    ).withColumn("valid", F.col("reason").isNull())


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with its columns, ``copies``, and the columns of
    :func:`classify_requests`."""
    once = requests.groupBy("request_id").agg(
        *[F.first(c).alias(c) for c in COLUMNS], F.count(F.lit(1)).alias("copies")
    )
    return classify_requests(once).select(
        "request_id", *COLUMNS, "copies", "normal", "n_pieces", "reason", "valid"
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Distinct valid requests (see :func:`distinct_requests`)."""
    return distinct_requests(requests).where("valid")


def request_pieces(valid: DataFrame) -> DataFrame:
    """Distinct pieces of each valid request: request_id, corpus_id, term, multiplicity."""
    exploded = valid.select("request_id", "corpus_id", F.explode(F.split("normal", " ")).alias("term"))
    return exploded.groupBy("request_id", "corpus_id", "term").agg(F.count(F.lit(1)).alias("multiplicity"))
