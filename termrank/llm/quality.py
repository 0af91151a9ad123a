"""Quality rules: plain text measures and a likelihood ratio between trusted and raw text.

The measures count words, symbols and repetition. The ratio compares two multinomials over hashed
n-grams: one fitted on a bounded sample of trusted documents, one on every document of the corpus.
A document's score is the mean log ratio of its n-grams, so long and short texts share one scale.
Text whose n-grams are common in the raw corpus but rare in trusted text scores below zero. Pairs of
neighbouring words are among the n-grams, so words in an unusual order count against a text.

Everything is a built-in expression; the only shuffle carries n-gram buckets and their counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.columns import let, whole_text, words
from termrank.sources.tables import table

SYMBOLS = "#*$%&|<>"
#: Where a run of word characters meets a run of other characters.
RUN_EDGE = r"\b"
#: At the start of each word that has a next one: both, with the white space between them.
NEIGHBOURS = r"(?<!\S)(?=(\S++\s++\S++))\S"
BUCKETS = 1 << 17
#: At most this many trusted documents are used to fit the target multinomial.
TRUSTED_SAMPLE = 20_000
#: Documents whose mean log ratio is lower than this are rejected.
LOWEST_SCORE = -0.5
#: A text needs this many words; of its words, at most this percentage may lie in repeated windows.
FEWEST_WORDS = 50
MOST_REPEATED = 50


def ngrams(text: Column) -> Column:
    """The runs of word characters and of other characters in the text, and its pairs of neighbouring words."""
    return F.concat(F.split(text, RUN_EDGE), F.regexp_extract_all(text, F.lit(NEIGHBOURS), F.lit(1)))


def bucket(ngram: Column) -> Column:
    return F.pmod(F.hash(ngram), F.lit(BUCKETS))


def log_ratios(docs: DataFrame, trusted: DataFrame, sample: int = TRUSTED_SAMPLE) -> list[float]:
    """log(p_trusted / p_raw) of each bucket, add-one smoothed; counts cover all of ``docs``.

    ``trusted`` holds the doc_id of trusted documents; the ``sample`` with the lowest hashes are used.
    """
    ids = (
        trusted.select(F.col("doc_id").alias("_trusted")).where("_trusted is not null").distinct()
        .orderBy(F.xxhash64("_trusted"), "_trusted").limit(sample)
    )
    marked = docs.select("doc_id", whole_text().alias("_text")).join(
        F.broadcast(ids), F.col("doc_id") == F.col("_trusted"), "left"
    )
    counts = (
        marked.select(F.col("_trusted").isNotNull().cast("bigint").alias("_t"), F.explode_outer(ngrams(F.col("_text"))).alias("_g"))
        .groupBy(bucket(F.col("_g")).alias("_b")).agg(F.sum("_t").alias("t"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    target, raw = [1.0] * BUCKETS, [1.0] * BUCKETS
    for b, t, n in counts:
        target[b] += t
        raw[b] += n
    shift = math.log(sum(raw)) - math.log(sum(target))
    if sum(target) == BUCKETS:  # nothing is trusted: no bucket tells for or against a text
        return [0.0] * BUCKETS
    return [math.log(t) - math.log(r) + shift for t, r in zip(target, raw)]


def with_score(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``score``, the mean log ratio of the text's n-grams."""
    weights = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    mean = let(ngrams(whole_text()), lambda v: F.aggregate(v, F.lit(0.0), lambda s, g: s + F.get(weights, bucket(g))) / F.size(v))
    return docs.withColumn("score", mean)


def with_repeated_words(docs: DataFrame, tokens: str, name: str) -> DataFrame:
    """``docs`` with the number of words inside 3-word windows that occur at least twice in ``tokens``.

    Each window becomes one integer: its hash in the high bits and its position in as many low bits
    as the text needs. Sorting brings equal windows together, so no pair is ever formed. The sort is
    a column of its own, because Spark compiles columns but interprets lambda bodies.
    """
    bits = F.length(F.bin(F.size(tokens).cast("bigint")))
    windows = let(F.struct(F.col(tokens).alias("w"), bits.alias("bits")), lambda v: F.transform(
        F.slice(v["w"], F.lit(1), F.greatest(F.size(v["w"]) - 2, F.lit(0))),
        lambda x, i: F.call_function("shiftleft", F.xxhash64(x, F.get(v["w"], i + 1), F.get(v["w"], i + 2)), v["bits"])
        .bitwiseOR(i.cast("bigint")),
    ))

    def covered(v: Column) -> Column:
        s, none = v["s"], F.lit(0).cast("bigint")

        def equal_to(step: int) -> Column:
            return F.filter(s, lambda x, i: F.call_function("shiftright", x.bitwiseXOR(F.get(s, i + step)), v["bits"]) == 0)

        def spread(starts: Column) -> Column:
            new = F.transform(starts, lambda x, i: F.least(F.lit(3), x - F.coalesce(F.get(starts, i - 1), x - 3)))
            return F.aggregate(new, none, lambda n, x: n + x)

        def all_members(later: Column) -> Column:
            low = F.call_function("shiftleft", F.lit(1).cast("bigint"), v["bits"]) - 1
            starts = F.transform(F.array_union(later, equal_to(1)), lambda x: x.bitwiseAND(low))
            return F.when(F.size(later) == 0, none).otherwise(let(F.sort_array(starts), spread))

        return let(equal_to(-1), all_members)

    return (
        docs.withColumn("_windows", F.sort_array(windows))
        .withColumn(name, let(F.struct(F.col("_windows").alias("s"), bits.alias("bits")), covered))
        .drop("_windows")
    )


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the plain measures and ``base_failed``; a null text has no words."""
    text, w, lines = whole_text(), F.col("_words"), F.col("_lines")
    with_words = docs.withColumn("_words", words(text)).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    )
    measured = with_repeated_words(with_words, "_words", "n_repeat_words").withColumns({
        "n_words": F.size(w).cast("bigint"),
        "word_chars": F.length(F.array_join(w, "")).cast("bigint"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
    }).drop("_words", "_lines")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def judged(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with the plain measures, ``score`` and ``kept``; ``trusted`` holds trusted doc_ids."""
    ratios = log_ratios(docs, trusted)
    scored = with_score(measures(docs), ratios)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LOWEST_SCORE))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that annotators marked as good."""
    return table(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and the verdict for every row of ``documents``.

    Null and blank texts have no words and fail the plain rules; repeated rows get equal verdicts.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judged(docs, trusted_documents(spark, folder)).drop("text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that the quality rules reject."""
    verdict = judged(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), trusted_documents(spark, folder))
    # A filter on "kept" would have the whole verdict worked out twice, in the filter and above it.
    kept = F.explode_outer(F.when(F.col("kept"), F.array("row")))
    return verdict.select(kept.alias("row")).where("row is not null").select("row.*")
