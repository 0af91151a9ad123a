"""Patterns over a vocabulary: ``*`` stands for any run of characters and ``?`` for one.

An index of three-character pieces finds the terms that can match. A pattern's fixed parts give the pieces
that such a term must have; only terms with all of them are compared with the pattern. A pattern whose
fixed parts are too short for a piece, such as ``*a*``, is compared with every term.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.functions.text import query_pieces

GRAM = 3
#: Marks put around a term, so that its beginning and end can be asked for.
FIRST, LAST = "\x02", "\x03"


def term_grams(term: Column) -> Column:
    """The distinct three-character pieces of a term with its marks."""
    marked = F.concat(F.lit(FIRST), term, F.lit(LAST))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(marked) - (GRAM - 1)), lambda i: F.substring(marked, i, F.lit(GRAM))))


def pattern_grams(pattern: str) -> set[str]:
    """The pieces that every term fitting ``pattern`` has; empty if its fixed parts are too short."""
    fixed = re.split(r"[*?]", f"{FIRST}{pattern}{LAST}")
    return {part[i : i + GRAM] for part in fixed for i in range(len(part) - GRAM + 1)}


def pattern_expression(pattern: str) -> str:
    """A regular expression that fits the same whole terms."""
    special = {"*": ".*", "?": "."}
    return "(?s)^" + "".join(special.get(c) or (c if c.isalnum() else f"\\x{{{ord(c):x}}}") for c in pattern) + r"\z"


def matched_terms(spark: SparkSession, query: str, vocabulary: DataFrame, grams: DataFrame) -> DataFrame:
    """corpus_id, term and ``times``: how many pieces of ``query`` each term of the vocabulary fits.

    ``grams`` holds corpus_id, term and gram. Raises ``ValueError`` for a blank query.
    """
    pieces = query_pieces(query)
    patterns = [(i, pattern_expression(p), len(pattern_grams(p))) for i, p in enumerate(pieces)]
    needed = [(i, gram) for i, p in enumerate(pieces) for gram in sorted(pattern_grams(p))]
    # Both tables are as small as the query.
    table = F.broadcast(spark.createDataFrame(patterns, "piece int, expression string, needed int"))
    found = vocabulary.select("corpus_id", "term").join(table.where("needed = 0"), F.expr("term rlike expression")).select("corpus_id", "term", "piece")
    if needed:
        sought = F.broadcast(spark.createDataFrame(needed, "piece int, gram string"))
        asked = grams.where(F.col("gram").isin(sorted({g for _, g in needed}))).join(sought, "gram")
        candidates = asked.groupBy("corpus_id", "term", "piece").agg(F.count(F.lit(1)).alias("n")).join(table, "piece").where("n = needed")
        found = found.unionByName(candidates.where("term rlike expression").select("corpus_id", "term", "piece"))
    return found.groupBy("corpus_id", "term").agg(F.count(F.lit(1)).alias("times"))
