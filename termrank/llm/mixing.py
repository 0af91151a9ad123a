"""Mixing sources to target weights by repeating documents.

The words of every source are counted and each source gets a target: its share by weight of all
words, but at most ``most`` times its own size, the excess going to the other sources. A source's
repetition rate is its target over its size. A document is taken floor(rate) times, and once more if
a number in [0, 1) that its hash gives is below the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.columns import staged, whole_text, words
from termrank.operators.ranking import positions
from termrank.sources.tables import table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: A table of at most this many sources is broadcast; a larger one is joined by shuffling.
SMALL_SOURCES = 50_000


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Size and target of every ``source`` in ``sized``, which holds ``source`` and ``size``.

    Sources take the weights in turn, by code point with null last. Targets at their limit stay
    there; the rest is shared by weight again until no target is above its limit.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("_rank") - 1) % len(weights)).cast("int"))
    ranked = staged(
        positions(totals, [], [F.col("source").asc_nulls_last()], "_rank").select("source", "source_size", weight.alias("_weight")),
        "source-sizes",
    )
    limit, level, full = most * F.col("source_size"), 0.0, -1
    while True:
        at_limit = limit <= F.col("_weight") * F.lit(level)
        total, fixed, open_weight, n = ranked.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~at_limit, F.col("_weight"))), F.lit(0)),
            F.count(F.when(at_limit, 1)),
        ).first()
        if n == full or not open_weight:
            break
        full, level = n, (total - fixed) / open_weight
    target = F.least(limit.cast("double"), F.col("_weight") * F.lit(level))
    return ranked.select("source", "source_size", target.alias("target"))


def with_repeats(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``repeats``, the times the mix takes each.

    Null texts have no words. Rows that agree in doc_id and text are taken equally often.
    """
    size = F.size(words(whole_text())).cast("bigint")
    targets = source_targets(docs.select("source", size.alias("size")), weights, most)
    if targets.count() <= SMALL_SOURCES:
        targets = F.broadcast(targets)
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("mix")), 11) / F.lit(float(1 << 53))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    repeats = F.floor(rate) + (chance < rate - F.floor(rate)).cast("bigint")
    return (
        docs.withColumn("size", size)
        .join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("repeats", repeats).drop("_source")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every row of ``documents``, repeats counted."""
    docs = with_repeats(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return docs.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    rows = with_repeats(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source"))
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.col("repeats").cast("int")))).select("row.*")
