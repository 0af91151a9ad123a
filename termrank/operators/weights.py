"""Term counts, term frequency, document frequency, idf and TF-IDF weights per collection.

Definitions, per collection:

* ``n(t, d)``  -- occurrences of term ``t`` in document ``d``;
* ``tf(t, d)`` -- ``1 + log10(n)``, with no length normalisation;
* ``N``        -- the number of documents, empty ones included;
* ``df(t)``    -- the number of documents containing ``t``;
* ``idf(t)``   -- ``log10(1 + (N div df))``, the division being integer division;
* ``tfidf``    -- ``tf * idf``, with no vector normalisation.

All weights are built-in expressions over flat rows; posting lists are only built on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termrank.functions.text import explode_terms
from termrank.sources.corpus import document_lines, line_tasks
from termrank.sources.listing import current_versions


def tokenize(doc_lines: DataFrame, keep: tuple[str, ...] = ("corpus_id", "doc_id")) -> DataFrame:
    """One row per term occurrence of the given lines: the ``keep`` columns and ``term``."""
    return explode_terms(doc_lines, "line", list(keep))


def doc_word_count(doc_terms: DataFrame) -> DataFrame:
    """n per (corpus_id, term, doc_id); the count combines map-side before its shuffle."""
    return doc_terms.groupBy("corpus_id", "term", "doc_id").agg(F.count(F.lit(1)).alias("n"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """tf = 1 + log10(n) per (corpus_id, term, doc_id)."""
    return counts.select("corpus_id", "term", "doc_id", (F.lit(1.0) + F.log10("n")).alias("tf"))


def corpus_size(docs: DataFrame, corpora: DataFrame | None = None) -> DataFrame:
    """N per collection: corpus_id, n_docs, counted from the listing so empty files count.

    With ``corpora`` every collection gets a row, 0 when it has no document.
    """
    sizes = docs.groupBy("corpus_id").agg(F.count(F.lit(1)).alias("n_docs"))
    if corpora is None:
        return sizes
    return corpora.select("corpus_id").join(sizes, "corpus_id", "left").select(
        "corpus_id", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs")
    )


def document_frequency(counts: DataFrame) -> DataFrame:
    """df per (corpus_id, term).

    df is summed as ``least(n, 1)``, which is 1 for every posting. A plain row count would let the
    optimizer drop ``n`` from the counts it reads; keeping ``n`` keeps the counts' plan identical
    to the one the weights read, so Spark reuses that shuffle and tokenizes the lines once.
    """
    return counts.groupBy("corpus_id", "term").agg(F.sum(F.least(F.col("n"), F.lit(1))).cast("bigint").alias("df"))


def inverse_document_frequency(dfs: DataFrame, sizes: DataFrame) -> DataFrame:
    """idf = log10(1 + (N div df)) per (corpus_id, term); columns corpus_id, term, df, n_docs, idf.

    ``sizes`` holds one row per collection, so it is broadcast.
    """
    return dfs.join(F.broadcast(sizes), "corpus_id").select(
        "corpus_id",
        "term",
        "df",
        "n_docs",
        F.log10(F.lit(1) + F.expr("n_docs div df")).alias("idf"),
    )


def tfidf(counts: DataFrame, idfs: DataFrame) -> DataFrame:
    """Weights per posting: corpus_id, term, doc_id, n, tf, df, n_docs, idf, tfidf.

    An inner equi-join on (corpus_id, term). Spark broadcasts the vocabulary when its measured size
    allows and otherwise sort-merge joins, splitting the partitions of very common terms.
    """
    tf = F.lit(1.0) + F.log10("n")
    return counts.join(idfs, ["corpus_id", "term"]).select(
        "corpus_id", "term", "doc_id", "n", tf.alias("tf"), "df", "n_docs", "idf", (tf * F.col("idf")).alias("tfidf")
    )


def section_counts(lines: DataFrame) -> DataFrame:
    """corpus_id, doc_id, term and n for every section of a file, counted where :func:`document_lines` put its lines."""
    place = ("corpus_id", "doc_id", "file_id", "section")
    return tokenize(lines, place).groupBy(*place, "term").agg(F.count(F.lit(1)).alias("n")).drop("file_id", "section")


def sum_sections(parts: DataFrame) -> DataFrame:
    """n per (corpus_id, term, doc_id) from the counts of sections. Parts dealt by term aren't shuffled."""
    return parts.groupBy("corpus_id", "term", "doc_id").agg(F.sum("n").alias("n"))


def deal_by_range(parts: DataFrame, tasks: int) -> DataFrame:
    """Stored counts dealt by ranges of terms, for an index that is written in that order.

    The ranges are found by reading ``parts`` once more, so they should come from a table.
    """
    return parts.repartitionByRange(tasks, "corpus_id", "term")


def weigh_postings(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """The columns of :func:`tfidf`. df is counted beside the postings, so counts dealt by term aren't shuffled or read again."""
    df = F.count(F.lit(1)).over(Window.partitionBy("term", "corpus_id"))
    tf, idf = F.lit(1.0) + F.log10("n"), F.log10(F.lit(1) + F.expr("n_docs div df"))
    return counts.withColumn("df", df).join(F.broadcast(sizes), "corpus_id").select(
        "corpus_id", "term", "doc_id", "n", tf.alias("tf"), "df", "n_docs", idf.alias("idf"), (tf * idf).alias("tfidf")
    )


class CorpusIndex:
    """The documents, counts and weights of every collection given a listing and its lines.

    Attributes are lazy DataFrames sharing one plan, so a job that needs several of them reads and
    tokenizes the lines once per action.

    With ``only`` (corpus_id, term pairs) counts, df, idf and weights cover just those terms, exactly,
    while the documents, their terms and N stay whole. Searches use it to store and weigh only the asked terms.
    """

    def __init__(self, files: DataFrame, lines: DataFrame, corpora: DataFrame | None = None, only: DataFrame | None = None):
        self.docs = current_versions(files)
        self._tasks = line_tasks(lines)
        self.lines = document_lines(self.docs, lines, self._tasks)
        self.terms = tokenize(self.lines)
        self.sizes = corpus_size(self.docs, corpora)
        parts = section_counts(self.lines)
        if only is not None:
            parts = parts.join(only.select("corpus_id", "term").distinct(), ["corpus_id", "term"], "left_semi")
        self._parts, self._whole = parts, only is None
        # Dealt by term alone: counts, df and weights then need no further shuffle.
        self._derive(parts.repartition(self._tasks, "corpus_id", "term") if self._whole else parts)

    def _derive(self, parts: DataFrame) -> None:
        self.counts = counts = sum_sections(parts)
        self.dfs = document_frequency(counts)
        self.idfs = inverse_document_frequency(self.dfs, corpus_size(self.docs))
        self.weights = weigh_postings(counts, corpus_size(self.docs))

    def stage_counts(self, path: str) -> "CorpusIndex":
        """Write the counts of all sections once to ``path`` and base counts, df, idf and the weights on the stored copy.

        For jobs that read more than one of them: the lines are then tokenized once. They are written where
        they were counted and only then dealt, those of all terms by ranges. Returns this index.
        """
        self._parts.write.mode("errorifexists").parquet(path)
        parts = self._parts.sparkSession.read.schema(self._parts.schema).parquet(path)
        self._derive(deal_by_range(parts, self._tasks) if self._whole else parts.repartition("corpus_id", "term"))
        return self

    @property
    def index(self) -> DataFrame:
        """corpus_id, term, doc_id, tfidf."""
        return self.weights.select("corpus_id", "term", "doc_id", "tfidf")


def inverted_index(tfs: DataFrame) -> DataFrame:
    """Posting lists: corpus_id, term, postings array<struct<doc_id, tf>> sorted by doc_id.

    A list holds every document of its term, so a common term's list is as long as its
    collection; keep posting lists off the scoring path, which works on flat rows.
    """
    return tfs.groupBy("corpus_id", "term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    )


def forward_index(index: DataFrame) -> DataFrame:
    """Sparse vectors: corpus_id, doc_id, terms array<struct<term, tfidf>> sorted by term."""
    return index.groupBy("corpus_id", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct("term", "tfidf"))).alias("terms")
    )
