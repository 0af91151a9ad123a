"""The nearest known term for a misspelt one.

Comparing every asked term with every known one would need all pairs. Two terms at most two edits apart
share a variant, though: some text that is left of each after up to two characters are removed. Terms are
therefore joined by equal variants, and only pairs that share one are measured.

A long term has too many variants. It is cut into three parts instead: two edits leave one of them as it
is, and it stands in the other term at most two places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces of up to this many characters allow one edit, longer ones two.
SHORT = 5
MOST_EDITS = 2
#: Known terms up to this length are found by variants, longer ones by parts.
WHOLE = 16

WORD = r"^[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*$"


def _without_one(term: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(term)), lambda i: F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term))))


def variants(term: Column) -> Column:
    """What is left of a term when no, one or two characters are removed."""
    one = F.when(F.length(term) > 0, _without_one(term)).otherwise(F.array(term))
    two = F.flatten(F.transform(one, lambda t: F.when(F.length(t) > 0, _without_one(t)).otherwise(F.array(t))))
    return F.array_distinct(F.concat(F.array(term), one, two))


def _part(term: Column, length: Column, number: int, shift: int = 0) -> Column:
    """Part 0, 1 or 2 of a term of ``length``, or what stands there in another term, ``shift`` places on."""
    size = F.floor(length / 3).cast("int")
    start = size * number + 1 + shift
    taken = size if number < 2 else length - 2 * size
    text = F.when(start >= 1, F.substring(term, F.greatest(start, F.lit(1)), taken))
    return F.concat(length.cast("string"), F.lit(f" {number} "), text)


def known_keys(term: Column) -> Column:
    """The texts under which a known term is found."""
    parts = F.array(*[_part(term, F.length(term), n) for n in range(3)])
    return F.when(F.length(term) <= WHOLE, F.transform(variants(term), lambda v: F.concat(F.lit("="), v))).otherwise(parts)


def asked_keys(term: Column) -> Column:
    """The texts under which the known terms near ``term`` are found."""
    near = range(-MOST_EDITS, MOST_EDITS + 1)
    whole = F.when(F.length(term) <= WHOLE + MOST_EDITS, F.transform(variants(term), lambda v: F.concat(F.lit("="), v)))
    parts = F.array(*[_part(term, F.length(term) + more, n, shift) for more in near for n in range(3) for shift in near])
    long = F.when(F.length(term) > WHOLE - MOST_EDITS, F.array_distinct(F.array_compact(parts)))
    return F.concat(F.coalesce(whole, F.array().cast("array<string>")), F.coalesce(long, F.array().cast("array<string>")))


def nearest_terms(asked: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The best suggestion for each of ``asked`` (corpus_id, term) from ``vocabulary`` (corpus_id, term, df).

    Columns: corpus_id, term, suggestion, distance, df; no row where nothing is near enough. Only terms
    made of word characters are suggested. The nearest wins, then the larger df, then the first in order.
    """
    known = vocabulary.where(F.col("term").rlike(WORD)).select("corpus_id", F.col("term").alias("suggestion"), "df", F.explode(known_keys(F.col("term"))).alias("key"))
    sought = asked.select("corpus_id", "term", F.explode(asked_keys(F.col("term"))).alias("key"))
    pairs = sought.join(known, ["corpus_id", "key"]).select("corpus_id", "term", "suggestion", "df").distinct()
    edits = F.when(F.length("term") <= SHORT, 1).otherwise(MOST_EDITS)
    near = pairs.withColumn("distance", F.levenshtein("term", "suggestion", MOST_EDITS)).where((F.col("distance") >= 0) & (F.col("distance") <= edits))
    best = near.groupBy("corpus_id", "term").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "suggestion")).alias("best"))
    return best.select("corpus_id", "term", "best.suggestion", F.col("best.distance").cast("bigint").alias("distance"), (-F.col("best.rarity")).alias("df"))
