"""Jobs over saved text results: parsing, quarantine, summaries, search over a saved index, ranking.

Every function takes ``(spark, folder)`` where ``folder`` holds ``saved_lines`` as Parquet: the
lines of earlier result folders, one row per line with its run, kind, part file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.operators import search as S
from termrank.operators.ranking import positions
from termrank.plans.sql import with_saved
from termrank.sources import saved as R
from termrank.sources.sinks import write_doc_scores
from termrank.sources.tables import fresh_path, table

# The keyword query the saved-index search runs when none is given.
EXAMPLE_QUERY = "Kalo quorvane kalo zzqxmissing"


def _saved(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "saved_lines")


READ_TERM_SCORES_SQL = with_saved("SELECT * FROM terms_ok")


def read_term_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Readable term lines: run_id, kind, part_file, line_no, term, doc_id, value."""
    return R.read_term_scores(_saved(spark, folder))


READ_DOC_SCORES_SQL = with_saved("SELECT * FROM scores_ok")


def read_doc_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Readable score lines: run_id, kind, part_file, line_no, doc_id, score."""
    return R.read_doc_scores(_saved(spark, folder))


SAVED_LINES_VALIDATION_SQL = with_saved(
    "SELECT run_id, kind, part_file, line_no, line, reason FROM cls WHERE reason IS NOT NULL"
)


def saved_lines_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the lines that cannot be read in the quarantine table ``out`` and return it.

    Columns: run_id, kind, part_file, line_no, line, reason.
    """
    bad = R.malformed_lines(_saved(spark, folder))
    out = out or fresh_path(spark, "quarantined-lines")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.schema(bad.schema).parquet(out)


SAVED_RUN_SUMMARY_SQL = with_saved("""
SELECT run_id, any_value(kind) AS kind, count(DISTINCT part_file) AS part_files, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
       count(DISTINCT doc_id) FILTER (WHERE reason IS NULL) AS docs,
       CASE WHEN any_value(kind) IN ('counts', 'tf', 'tfidf')
            THEN count(DISTINCT term) FILTER (WHERE reason IS NULL) END AS terms
FROM cls GROUP BY run_id
""")


def saved_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per saved folder: run_id, kind, part_files, lines, malformed, docs, terms."""
    rows = R.classify_saved_lines(_saved(spark, folder))
    ok = F.col("reason").isNull()
    return rows.groupBy("run_id").agg(
        F.first("kind").alias("kind"),
        F.count_distinct("part_file").alias("part_files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~ok, F.lit(1))).alias("malformed"),
        F.count_distinct(F.when(ok, F.col("doc_id"))).alias("docs"),
        F.when(
            F.first("kind").isin(*R.TERM_KINDS), F.count_distinct(F.when(ok, F.col("term")))
        ).alias("terms"),
    )


DEDUPE_SCORES_SQL = with_saved("""
SELECT run_id, doc_id, max(score) AS score FROM scores_ok WHERE kind = 'search' GROUP BY run_id, doc_id
""")


def search_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Readable lines of search folders."""
    return R.read_doc_scores(_saved(spark, folder)).where(F.col("kind") == "search")


def dedupe_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One score per document and search folder, the largest: run_id, doc_id, score."""
    return S.dedupe_scores(search_scores(spark, folder))


MERGED_RESULTS_RANK_SQL = with_saved("""
SELECT row_number() OVER (ORDER BY score DESC, doc_id COLLATE "C" ASC) AS position, doc_id, score
FROM (SELECT doc_id, max(score) AS score FROM scores_ok WHERE kind = 'search' GROUP BY doc_id)
""")


def merged_results_rank(spark: SparkSession, folder: str) -> DataFrame:
    """All search folders ranked as one: position, doc_id, score (one per document name)."""
    best = S.dedupe_scores(search_scores(spark, folder), keys=("doc_id",))
    return positions(best, [], S.rank_order()).select("position", "doc_id", "score")


RANK_JOB_SQL = with_saved("""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, doc_id COLLATE "C" ASC) AS position,
       doc_id, score
FROM (SELECT run_id, doc_id, max(score) AS score FROM scores_ok WHERE kind = 'search' GROUP BY run_id, doc_id)
""")


def rank_results(scores: DataFrame) -> DataFrame:
    """Rank each folder's scores: run_id, position, doc_id, score, one row per document."""
    best = S.dedupe_scores(scores)
    return positions(best, ["run_id"], S.rank_order()).select("run_id", "position", "doc_id", "score")


def rank_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rank every saved search folder and write ``doc<TAB>score`` lines in rank order.

    Writes one sub-folder per run below ``out`` (a new folder below the shared folder when not
    given) and refuses an existing one. Returns the ranked rows.
    """
    out = out or fresh_path(spark, "rank")
    ranked = rank_results(search_scores(spark, folder))
    write_doc_scores(ranked, out, [F.col("position")], by=("run_id",))
    return ranked


SEARCH_JOB_SQL = with_saved("""
SELECT t.run_id, t.doc_id, sum(t.value) AS score
FROM terms_ok t JOIN (SELECT unnest(['kalo', 'quorvane', 'kalo', 'zzqxmissing']) AS term) q USING (term)
WHERE t.kind = 'tfidf'
GROUP BY t.run_id, t.doc_id
""")


def search_saved_index(term_rows: DataFrame, spark: SparkSession, query: str) -> DataFrame:
    """Score every saved index against ``query``: run_id, doc_id, score."""
    matches = S.match_postings(term_rows, spark, query)
    return S.search(matches, keys=("run_id", "doc_id"), value="value")


def search_job(spark: SparkSession, folder: str, query: str = EXAMPLE_QUERY, out: str | None = None) -> DataFrame:
    """Search each saved tfidf folder and write ``doc<TAB>score`` lines sorted by doc_id.

    A blank or missing query raises ``ValueError`` before anything runs. Returns the scores.
    """
    out = out or fresh_path(spark, "search")
    index = R.read_term_scores(_saved(spark, folder)).where(F.col("kind") == "tfidf")
    scores = search_saved_index(index, spark, query)
    write_doc_scores(scores, out, [F.col("doc_id")], by=("run_id",))
    return scores
