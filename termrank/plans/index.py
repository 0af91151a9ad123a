"""Whole index jobs: count, tf and TF-IDF builds written as text lines, the stored index, search over
it, a text round trip, a build as of a past moment, and an incremental refresh.

Every function takes ``(spark, folder)`` where ``folder`` holds the corpus tables. Jobs that write take
an output folder; when none is given they write to a new folder below the session's shared
checkpoint folder. Every writer refuses an existing folder, and no job shares a temporary folder
with another run, so two builds to different folders both succeed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.operators import search as S
from termrank.operators import weights as W
from termrank.operators.ranking import positions, top_k
from termrank.plans.corpus import corpus_index
from termrank.plans.sql import with_corpus
from termrank.sources.saved import classify_saved_lines
from termrank.sources.sinks import write_doc_scores as write_score_lines
from termrank.sources.sinks import write_term_scores as write_term_lines
from termrank.sources.storage import scratch_table
from termrank.sources.tables import fresh_path, stored, table

# The keyword query the end-to-end search runs when none is given.
EXAMPLE_QUERY = "Kalo quorvane kalo zzqxmissing"
INDEX_COLUMNS = ["corpus_id", "term", "doc_id", "tfidf", "df", "n_docs"]


def _term_job(rows: DataFrame, path: str, value: str) -> DataFrame:
    """Compute ``rows`` once into a typed table in the shared folder, then write the lines and the
    unwritable-id report from that table; returns the table, so nothing is tokenized twice."""
    kept = stored(rows, f"{value}-rows")
    write_term_lines(kept, path, value, by=("corpus_id",))
    return kept


DOC_WORD_COUNT_JOB_SQL = with_corpus("SELECT corpus_id, term, doc_id, n FROM cnt")


def doc_word_count_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count every term per document and write ``term#####doc<TAB>n`` lines per collection.

    Returns the counts: corpus_id, term, doc_id, n.
    """
    out = out or fresh_path(spark, "counts")
    return _term_job(corpus_index(spark, folder).counts, out, "n")


TERM_FREQUENCY_JOB_SQL = with_corpus("SELECT corpus_id, term, doc_id, tf FROM ix")


def term_frequency_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write ``term#####doc<TAB>tf`` lines per collection; returns corpus_id, term, doc_id, tf."""
    out = out or fresh_path(spark, "tf")
    return _term_job(W.term_frequency(corpus_index(spark, folder).counts), out, "tf")


TFIDF_INDEX_JOB_SQL = with_corpus("SELECT corpus_id, term, doc_id, tfidf FROM ix")


def tfidf_index_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build every collection's TF-IDF index and write ``term#####doc<TAB>tfidf`` lines.

    Returns the index: corpus_id, term, doc_id, tfidf.
    """
    out = out or fresh_path(spark, "tfidf")
    return _term_job(corpus_index(spark, folder).index, out, "tfidf")


@contextmanager
def staged_index(spark: SparkSession, folder: str) -> Iterator[W.CorpusIndex]:
    """The corpus index with its counts written once to the shared folder, so that the lines are
    tokenized once for both df and the weights. The counts are deleted after the ``with`` block, so
    store there what is to be kept."""
    with scratch_table(spark, "counts") as path:
        yield corpus_index(spark, folder).stage_counts(path)


def store_index(weights: DataFrame, docs: DataFrame, path: str) -> None:
    """Store an index as a typed table split by collection, with N and the documents beside it.

    ``<path>/index`` holds corpus_id, term, doc_id, n, tfidf, df, n_docs. Each task sorts and writes the
    weights that it has. Those of staged counts are dealt by ranges of terms, so a search's term filter
    skips most files and row groups;
    ``<path>/sizes`` holds N per collection and ``<path>/docs`` the chosen version per document.
    """
    cols = ["corpus_id", "term", "doc_id", "n", "tfidf", "df", "n_docs"]
    (
        weights.select(*cols)
        .sortWithinPartitions("corpus_id", "term", "doc_id")
        .write.mode("errorifexists")
        .partitionBy("corpus_id")
        .parquet(f"{path}/index")
    )
    W.corpus_size(docs).write.mode("errorifexists").parquet(f"{path}/sizes")
    docs.select("corpus_id", "doc_id", "path", "file_id").write.mode("errorifexists").parquet(f"{path}/docs")


STORED_INDEX_SCHEMA = "corpus_id bigint, term string, doc_id string, n bigint, tfidf double, df bigint, n_docs bigint"


def read_stored_index(spark: SparkSession, path: str) -> DataFrame:
    """The stored index: corpus_id, term, doc_id, n, tfidf, df, n_docs.

    The schema is given rather than inferred, so the collection folders read back as bigint ids.
    """
    return spark.read.schema(STORED_INDEX_SCHEMA).parquet(f"{path}/index")


STORED_INDEX_BUILD_SQL = with_corpus("SELECT corpus_id, term, doc_id, tfidf, df, n_docs FROM ix")


def stored_index_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store every collection's index; returns what reads back (corpus_id, term, doc_id,
    tfidf, df, n_docs)."""
    out = out or fresh_path(spark, "stored-index")
    with staged_index(spark, folder) as ix:
        store_index(ix.weights, ix.docs, out)
    return read_stored_index(spark, out).select(*INDEX_COLUMNS)


MATCH_POSTINGS_SQL = with_corpus("""
SELECT ix.corpus_id, q.term, ix.doc_id, ix.tfidf
FROM ix JOIN (SELECT unnest(['kalo', 'quorvane', 'kalo', 'zzqxmissing']) AS term) q USING (term)
""")


def match_postings(spark: SparkSession, folder: str, query: str = EXAMPLE_QUERY) -> DataFrame:
    """Index rows hit by ``query``, once per equal piece: corpus_id, term, doc_id, tfidf."""
    index = corpus_index(spark, folder).index
    return S.match_postings(index, spark, query).select("corpus_id", "term", "doc_id", "tfidf")


RANKED_SEARCH_JOB_SQL = with_corpus("""
SELECT corpus_id, row_number() OVER (PARTITION BY corpus_id ORDER BY score DESC, doc_id COLLATE "C" ASC) AS position,
       doc_id, score
FROM (SELECT ix.corpus_id, ix.doc_id, sum(ix.tfidf) AS score
      FROM ix JOIN (SELECT unnest(['kalo', 'quorvane', 'kalo', 'zzqxmissing']) AS term) q USING (term)
      GROUP BY ix.corpus_id, ix.doc_id)
""")


def ranked_search(index: DataFrame, spark: SparkSession, query: str, k: int | None = None) -> DataFrame:
    """Search and rank in one plan, the first ``k`` per collection or all: corpus_id, position, doc_id, score."""
    scores = S.search(S.match_postings(index, spark, query))
    ranked = positions(scores, ["corpus_id"], S.rank_order()) if k is None else top_k(scores, ["corpus_id"], S.rank_order(), k)
    return ranked.select("corpus_id", "position", "doc_id", "score")


def ranked_search_job(
    spark: SparkSession, folder: str, query: str = EXAMPLE_QUERY, out: str | None = None, k: int | None = None
) -> DataFrame:
    """Build the index once, store it, search the stored copy and write ranked ``doc<TAB>score`` lines.

    ``<out>/index`` holds the stored index and ``<out>/ranked`` one folder of lines per collection
    in rank order. Returns corpus_id, position, doc_id, score.
    """
    out = out or fresh_path(spark, "ranked-search")
    with staged_index(spark, folder) as ix:
        store_index(ix.weights, ix.docs, out)
    ranked = ranked_search(read_stored_index(spark, out), spark, query, k)
    write_score_lines(ranked, f"{out}/ranked", [F.col("position")], by=("corpus_id",))
    return ranked


TEXT_INDEX_ROUNDTRIP_SQL = with_corpus("""
SELECT corpus_id, term, doc_id, tfidf FROM ix
WHERE NOT (starts_with(doc_id, '#') OR contains(doc_id, '#####') OR contains(doc_id, chr(9))
           OR contains(doc_id, chr(10)) OR contains(doc_id, chr(13)))
""")


def read_term_folder(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Parse a folder of term lines written per collection: corpus_id, term, doc_id, value."""
    raw = spark.read.schema("value string, corpus_id bigint").text(path)
    lines = raw.select(
        F.col("corpus_id").alias("run_id"),
        F.lit(kind).alias("kind"),
        F.col("_metadata.file_name").alias("part_file"),
        F.lit(0).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    parsed = classify_saved_lines(lines).where(F.col("reason").isNull())
    return parsed.select(F.col("run_id").alias("corpus_id"), "term", "doc_id", "value")


def text_index_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every collection's index as text lines and parse them back: corpus_id, term, doc_id, tfidf."""
    out = out or fresh_path(spark, "text-index")
    _term_job(corpus_index(spark, folder).index, out, "tfidf")
    return read_term_folder(spark, out, "tfidf").withColumnRenamed("value", "tfidf")


# The moment the reproducible build looks back to.
AS_OF = "2025-01-01 00:00:00"

INDEX_AS_OF_SQL = with_corpus("SELECT corpus_id, term, doc_id, tfidf FROM ix").replace(
    "v AS (SELECT DISTINCT * FROM corpus_files)",
    "v AS (SELECT DISTINCT * FROM corpus_files WHERE modified_at < TIMESTAMP '2025-01-01 00:00:00')",
)


def index_as_of(spark: SparkSession, folder: str, cutoff: str = AS_OF, out: str | None = None) -> DataFrame:
    """The index as each collection's folder stood at ``cutoff`` (UTC): corpus_id, term, doc_id, tfidf.

    Only listing rows modified before the cutoff exist; the usual rules then pick each path's
    version. The index is written to ``<out>/as_of=<cutoff>``.
    """
    out = out or fresh_path(spark, "index-as-of")
    files = table(spark, folder, "corpus_files").where(F.col("modified_at") < F.to_timestamp(F.lit(cutoff)))
    stamp = cutoff.replace(" ", "T").replace(":", "")
    with scratch_table(spark, "counts") as path:
        ix = W.CorpusIndex(files, table(spark, folder, "corpus_lines")).stage_counts(path)
        store_index(ix.weights, ix.docs, f"{out}/as_of={stamp}")
    return read_stored_index(spark, f"{out}/as_of={stamp}").select("corpus_id", "term", "doc_id", "tfidf")


SEARCH_SQL = with_corpus("""
SELECT ix.corpus_id, ix.doc_id, sum(ix.tfidf) AS score
FROM ix JOIN (SELECT unnest(['kalo', 'quorvane', 'kalo', 'zzqxmissing']) AS term) q USING (term)
GROUP BY ix.corpus_id, ix.doc_id
""")


def search(spark: SparkSession, folder: str, query: str = EXAMPLE_QUERY) -> DataFrame:
    """Scores of every collection's documents for ``query``: corpus_id, doc_id, score."""
    return S.search(S.match_postings(corpus_index(spark, folder).index, spark, query))


def rank(spark: SparkSession, folder: str, query: str = EXAMPLE_QUERY, k: int | None = None) -> DataFrame:
    """Ranked scores per collection, the first ``k`` or all, without storing the index: corpus_id, position, doc_id, score."""
    return ranked_search(corpus_index(spark, folder).index, spark, query, k)


WRITE_TERM_SCORES_SQL = with_corpus("""
SELECT corpus_id, term, doc_id, CAST(n AS DOUBLE) AS value FROM cnt
WHERE NOT (starts_with(doc_id, '#') OR contains(doc_id, '#####') OR contains(doc_id, chr(9))
           OR contains(doc_id, chr(10)) OR contains(doc_id, chr(13)))
""")


def write_term_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the counts as ``term#####doc<TAB>n`` lines and return what parses back:
    corpus_id, term, doc_id, value."""
    out = out or fresh_path(spark, "term-lines")
    _term_job(corpus_index(spark, folder).counts, out, "n")
    return read_term_folder(spark, out, "counts")


WRITE_DOC_SCORES_SQL = SEARCH_SQL.replace(
    "GROUP BY ix.corpus_id, ix.doc_id",
    """WHERE NOT (starts_with(ix.doc_id, '#') OR contains(ix.doc_id, '#####') OR contains(ix.doc_id, chr(9))
           OR contains(ix.doc_id, chr(10)) OR contains(ix.doc_id, chr(13)))
GROUP BY ix.corpus_id, ix.doc_id""",
)


def write_doc_scores(spark: SparkSession, folder: str, query: str = EXAMPLE_QUERY, out: str | None = None) -> DataFrame:
    """Write search scores as ``doc<TAB>score`` lines per collection, sorted by doc_id, and return
    what parses back: corpus_id, doc_id, score."""
    out = out or fresh_path(spark, "score-lines")
    write_score_lines(stored(search(spark, folder, query), "scores"), out, [F.col("doc_id")], by=("corpus_id",))
    raw = spark.read.schema("value string, corpus_id bigint").text(out)
    return raw.select(
        "corpus_id",
        F.substring_index("value", "\t", 1).alias("doc_id"),
        F.substring_index("value", "\t", -1).cast("double").alias("score"),
    )
