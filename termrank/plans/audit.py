"""Listing and line audits, corpus import, growth and version history.

Every function takes ``(spark, folder)`` where ``folder`` holds ``corpora``, ``corpus_files`` and
``corpus_lines`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termrank.operators.weights import tokenize
from termrank.plans.sql import with_corpus
from termrank.sources import listing as L
from termrank.sources.corpus import read_corpus, unique_lines
from termrank.sources.tables import fresh_path, table

# Statuses of every listed version, as the folder read decides them.
STATUS_CTES = r"""
st AS (
  SELECT v.*, CASE WHEN contains(v.path, '/') THEN 'nested'
                   WHEN starts_with(v.file_name, '_') OR starts_with(v.file_name, '.') THEN 'hidden'
                   WHEN d.file_id IS NULL OR d.file_id <> v.file_id THEN 'superseded'
                   ELSE 'read' END AS status
  FROM v LEFT JOIN docs d USING (corpus_id, path)),
nl AS (SELECT file_id, count(*) AS n_lines FROM ln GROUP BY file_id)
"""


def _status_sql(select: str) -> str:
    """A full statement: corpus and status expressions followed by ``select``."""
    return with_corpus("").rstrip() + ",\n" + STATUS_CTES.strip() + "\n" + select.strip()


def version_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct listed version with its status, n_lines and is_empty."""
    counts = unique_lines(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        L.version_status(files)
        .join(counts, "file_id", "left")
        .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("bigint"))
        .withColumn("is_empty", F.col("n_lines") == 0)
    )


CORPUS_IMPORT_SQL = _status_sql("""
SELECT st.file_id, st.corpus_id, st.path, st.status, coalesce(nl.n_lines, 0) AS n_lines,
       coalesce(nl.n_lines, 0) = 0 AS is_empty
FROM st LEFT JOIN nl USING (file_id)
""")


def corpus_import(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the listing and lines into a clean documents table and account for every version.

    Writes ``<out>/documents`` (read_corpus rows, split by collection, keyed by corpus_id and
    doc_id) and ``<out>/quarantine`` (versions not read, with their status). Returns one row per
    listed version: file_id, corpus_id, path, status, n_lines, is_empty.
    """
    out = out or fresh_path(spark, "corpus-import")
    files = table(spark, folder, "corpus_files")
    lines = table(spark, folder, "corpus_lines")
    read_corpus(files, lines).write.mode("errorifexists").partitionBy("corpus_id").parquet(f"{out}/documents")
    versions = version_lines(files, lines).select("file_id", "corpus_id", "path", "status", "n_lines", "is_empty")
    versions.where(F.col("status") != L.READ).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return versions


FILE_LISTING_AUDIT_SQL = _status_sql("""
SELECT c.corpus_id,
       coalesce(r.listed_rows, 0) AS listed_rows,
       coalesce(s.versions, 0) AS versions,
       coalesce(r.listed_rows, 0) - coalesce(s.versions, 0) AS duplicate_rows,
       coalesce(s.read, 0) AS read, coalesce(s.hidden, 0) AS hidden, coalesce(s.nested, 0) AS nested,
       coalesce(s.superseded, 0) AS superseded, coalesce(s.empty_read, 0) AS empty_read
FROM corpora c
LEFT JOIN (SELECT corpus_id, count(*) AS listed_rows FROM corpus_files GROUP BY corpus_id) r USING (corpus_id)
LEFT JOIN (SELECT corpus_id, count(*) AS versions,
                  count(*) FILTER (WHERE status = 'read') AS read,
                  count(*) FILTER (WHERE status = 'hidden') AS hidden,
                  count(*) FILTER (WHERE status = 'nested') AS nested,
                  count(*) FILTER (WHERE status = 'superseded') AS superseded,
                  count(*) FILTER (WHERE status = 'read' AND size_bytes = 0) AS empty_read
           FROM st GROUP BY corpus_id) s USING (corpus_id)
""")


def file_listing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection: listed_rows, versions, duplicate_rows, read, hidden, nested, superseded, empty_read."""
    files = table(spark, folder, "corpus_files")
    rows = files.groupBy("corpus_id").agg(F.count(F.lit(1)).alias("listed_rows"))
    status = L.version_status(files)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    by_status = status.groupBy("corpus_id").agg(
        F.count(F.lit(1)).alias("versions"),
        n(F.col("status") == L.READ).alias("read"),
        n(F.col("status") == L.HIDDEN).alias("hidden"),
        n(F.col("status") == L.NESTED).alias("nested"),
        n(F.col("status") == L.SUPERSEDED).alias("superseded"),
        n((F.col("status") == L.READ) & (F.col("size_bytes") == 0)).alias("empty_read"),
    )
    out = table(spark, folder, "corpora").select("corpus_id").join(rows, "corpus_id", "left").join(by_status, "corpus_id", "left")
    zero = F.lit(0).cast("bigint")
    counts = ["versions", "read", "hidden", "nested", "superseded", "empty_read"]
    return out.select(
        "corpus_id",
        F.coalesce("listed_rows", zero).alias("listed_rows"),
        F.coalesce("versions", zero).alias("versions"),
        (F.coalesce("listed_rows", zero) - F.coalesce("versions", zero)).alias("duplicate_rows"),
        *[F.coalesce(c, zero).alias(c) for c in counts[1:]],
    )


LINE_QUALITY_AUDIT_SQL = """
WITH d AS (SELECT file_id, byte_offset, any_value(line) AS line, count(*) AS copies
           FROM corpus_lines GROUP BY file_id, byte_offset)
SELECT file_id, sum(copies) AS rows, count(*) AS distinct_lines, sum(copies) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE line = '') AS blank_lines,
       count(*) FILTER (WHERE contains(line, chr(13))) AS cr_lines,
       count(*) FILTER (WHERE length(line) > 5000) AS long_lines,
       coalesce(max(length(line)), 0) AS max_chars
FROM d GROUP BY file_id
"""


def line_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file version in the lines: rows, distinct_lines, repeated_rows, null_lines, blank_lines,
    cr_lines, long_lines, max_chars.

    Two aggregations, each combining map-side: by (file_id, byte_offset), then by file_id, so a file
    holding a tenth of all lines is summed across many tasks.
    """
    lines = table(spark, folder, "corpus_lines")
    per_line = lines.groupBy("file_id", "byte_offset").agg(
        F.first("line").alias("line"), F.count(F.lit(1)).alias("copies")
    )
    chars = F.length("line")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return per_line.groupBy("file_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        n(F.col("line").isNull()).alias("null_lines"),
        n(F.col("line") == "").alias("blank_lines"),
        n(F.col("line").contains("\r")).alias("cr_lines"),
        n(chars > 5000).alias("long_lines"),
        F.coalesce(F.max(chars), F.lit(0)).cast("bigint").alias("max_chars"),
    )


VISIBLE_CTES = r"""
vis AS (SELECT * FROM (SELECT DISTINCT * FROM corpus_files)
        WHERE NOT contains(path, '/') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')),
firsts AS (SELECT corpus_id, path, arg_min(file_id, (modified_at, file_id)) AS first_id FROM vis GROUP BY corpus_id, path)
"""

CORPUS_GROWTH_DAILY_SQL = "WITH " + VISIBLE_CTES.strip() + """
SELECT v.corpus_id, CAST(v.modified_at AS DATE) AS day, count(*) AS versions, sum(v.size_bytes) AS bytes,
       count(*) FILTER (WHERE f.first_id = v.file_id) AS new_paths
FROM vis v JOIN firsts f USING (corpus_id, path)
GROUP BY v.corpus_id, CAST(v.modified_at AS DATE)
"""


def _visible_versions(spark: SparkSession, folder: str) -> DataFrame:
    files = table(spark, folder, "corpus_files")
    return L.file_versions(files.where(L.is_visible(files)))


def corpus_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection and day of modification: corpus_id, day, versions, bytes, new_paths."""
    versions = _visible_versions(spark, folder)
    firsts = versions.groupBy("corpus_id", "path").agg(F.min(F.struct("modified_at", "file_id")).alias("f"))
    flagged = versions.join(firsts, ["corpus_id", "path"]).withColumn(
        "is_new", F.col("f.file_id") == F.col("file_id")
    )
    return flagged.groupBy("corpus_id", F.to_date("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("size_bytes").alias("bytes"),
        F.count(F.when(F.col("is_new"), F.lit(1))).alias("new_paths"),
    )


VERSION_HISTORY_SQL = "WITH " + VISIBLE_CTES.strip() + """
SELECT corpus_id, path, count(*) AS versions, min(modified_at) AS first_modified, max(modified_at) AS last_modified,
       arg_max(file_id, (modified_at, file_id)) AS current_file_id
FROM vis GROUP BY corpus_id, path HAVING count(*) > 1
"""


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replaced paths: corpus_id, path, versions, first_modified, last_modified, current_file_id."""
    versions = _visible_versions(spark, folder)
    per_path = versions.groupBy("corpus_id", "path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
        F.max(F.struct("modified_at", "file_id")).alias("cur"),
    )
    return per_path.where(F.col("versions") > 1).select(
        "corpus_id", "path", "versions", "first_modified", "last_modified", F.col("cur.file_id").alias("current_file_id")
    )


DOCUMENT_CHANGES_SQL = with_corpus("""
, pairs AS (SELECT * FROM (
  SELECT corpus_id, file_id, lead(file_id) OVER w AS new_file_id, lead(file_name) OVER w AS doc_id FROM v
  WHERE NOT contains(path, '/') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
  WINDOW w AS (PARTITION BY corpus_id, path ORDER BY modified_at, file_id)) WHERE new_file_id IS NOT NULL),
sides AS (
  SELECT p.file_id, c.term, c.n AS old_n, 0 AS new_n FROM pairs p JOIN cnt c ON c.doc_id = p.file_id
  UNION ALL
  SELECT p.file_id, c.term, 0, c.n FROM pairs p JOIN cnt c ON c.doc_id = p.new_file_id),
diff AS (SELECT file_id, term, sum(old_n) AS old_n, sum(new_n) AS new_n FROM sides GROUP BY file_id, term)
SELECT p.file_id, p.new_file_id, p.corpus_id, p.doc_id,
       coalesce(list(d.term ORDER BY d.term COLLATE "C") FILTER (WHERE old_n = 0), []) AS gained,
       coalesce(list(d.term ORDER BY d.term COLLATE "C") FILTER (WHERE new_n = 0), []) AS lost,
       coalesce(sum(new_n - old_n), 0) AS length_change
FROM pairs p LEFT JOIN diff d USING (file_id) GROUP BY p.file_id, p.new_file_id, p.corpus_id, p.doc_id
""").replace("file_name AS doc_id, file_id,", "file_id AS doc_id, file_id,").replace("WHERE rn = 1", "WHERE rn > 0")


def document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per replaced version, what the next version of its path changed: file_id, new_file_id, corpus_id, doc_id,
    gained and lost (sorted terms), length_change (in term occurrences).

    Only replaced versions and their successors are tokenized.
    """
    by_age = Window.partitionBy("corpus_id", "path").orderBy("modified_at", "file_id")
    following = F.lead(F.struct("file_id", "file_name")).over(by_age)
    pairs = _visible_versions(spark, folder).withColumn("next", following).where("next is not null").select(
        "file_id", F.col("next.file_id").alias("new_file_id"), "corpus_id", F.col("next.file_name").alias("doc_id")
    )
    old = pairs.select("file_id", F.col("file_id").alias("version"), F.lit(False).alias("is_new"))
    sides = old.unionByName(pairs.select("file_id", F.col("new_file_id").alias("version"), F.lit(True).alias("is_new")))
    lines = unique_lines(
        table(spark, folder, "corpus_lines").join(sides.select(F.col("version").alias("file_id")), "file_id", "left_semi")
    )
    counts = tokenize(lines, ("file_id",)).groupBy(F.col("file_id").alias("version"), "term").agg(F.count(F.lit(1)).alias("n"))
    n_old, n_new = (F.sum(F.when(F.col("is_new") == new, F.col("n")).otherwise(0)) for new in (False, True))
    terms = sides.join(counts, "version").groupBy("file_id", "term").agg(n_old.alias("old_n"), n_new.alias("new_n"))
    changes = terms.groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("old_n") == 0, F.col("term")))).alias("gained"),
        F.sort_array(F.collect_list(F.when(F.col("new_n") == 0, F.col("term")))).alias("lost"),
        F.sum(F.col("new_n") - F.col("old_n")).alias("length_change"),
    )
    none = F.array().cast("array<string>")
    return pairs.join(changes, "file_id", "left").select(
        "file_id", "new_file_id", "corpus_id", "doc_id", F.coalesce("gained", none).alias("gained"),
        F.coalesce("lost", none).alias("lost"), F.coalesce("length_change", F.lit(0)).cast("bigint").alias("length_change"),
    )
