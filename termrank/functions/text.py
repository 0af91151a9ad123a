"""Cutting document text into terms and keyword queries into pieces.

A line is cut into maximal runs of word characters (Unicode letters, decimal digits and ``_``,
where a combining mark continues a run) and maximal runs of every other character. Blanks
(space, tab, vertical tab, form feed) are removed from an other-character run only at an end that
touches a word run, and runs left empty are dropped. No term spans a line break (LF or CR). Every
term is lower-cased with Spark's locale-independent ``lower``.

The rule is expressed with two JVM regular expressions, so it runs inside whole-stage code
generation: each word run, together with the blanks touching it, is replaced by the word run
wrapped in line feeds, and the result is split on line breaks. The look-behind and possessive
quantifier make a run of blanks cost linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word run with the blanks that touch it; group 1 is the word run itself.
WORD_WITH_BLANKS = (
    r"(?:(?<![ \t\x0B\f])[ \t\x0B\f]++)?"
    r"([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)"
    r"[ \t\x0B\f]*"
)
# Terms never span these.
LINE_BREAKS = r"[\r\n]+"
# Query pieces are separated by runs of these six characters: space, tab, LF, CR, VT, FF.
QUERY_BLANKS = r"[ \t\n\r\x0B\f]+"


def _cut(text: Column) -> Column:
    """The text with every word run on a line of its own; null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WORD_WITH_BLANKS, "\n$1\n")


def explode_terms(df: DataFrame, text_col: str, keep: list[str], term_col: str = "term") -> DataFrame:
    """One row per term occurrence of ``text_col``, carrying the ``keep`` columns.

    Uses ``explode`` and a plain filter rather than higher-order functions, which Spark cannot
    compile into generated code.
    """
    pieces = df.select(*keep, F.explode(F.split(_cut(F.col(text_col)), LINE_BREAKS)).alias("_piece"))
    return pieces.where(F.col("_piece") != "").select(*keep, F.lower(F.col("_piece")).alias(term_col))


def terms_array(text: Column) -> Column:
    """The terms of one text as an array, in order; for small inputs and tests."""
    return F.transform(F.filter(F.split(_cut(text), LINE_BREAKS), lambda p: p != ""), F.lower)


def normal_query(query: Column) -> Column:
    """A query's pieces, lower-cased and joined by single spaces; '' when it has none, null when null."""
    return F.lower(F.btrim(F.regexp_replace(query, QUERY_BLANKS, " ")))


def query_piece_count(normal: Column) -> Column:
    """Number of pieces of a normalised query (0 for null or '')."""
    return F.when(F.coalesce(normal, F.lit("")) == "", F.lit(0)).otherwise(F.size(F.split(normal, " "))).cast("bigint")


def query_pieces(query: str) -> list[str]:
    """The pieces of one literal query, as a Python list, with repeats kept.

    Raises ``ValueError`` for a missing or blank query, which would otherwise give an empty result
    that looks like a search with no hits.
    """
    import re

    if query is None:
        raise ValueError("a query is required")
    pieces = [p.lower() for p in re.split(r"[ \t\n\r\x0b\f]+", query) if p]
    if not pieces:
        raise ValueError(f"the query {query!r} holds no term")
    return pieces
