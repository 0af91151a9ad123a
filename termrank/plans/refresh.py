"""Incremental refresh of a stored index as later file versions arrive.

The first index is built from the listing rows seen before a moment and stored. Later listing rows
are merged in by document: a newer version of a path replaces the older document, an empty newer
version leaves an empty document, and a new path adds one. Only the changed documents are read and
tokenized again. Their collections get fresh N, df and idf, recomputed from the stored counts of
the unchanged documents plus the new counts; the other collections keep their stored rows. The
result equals a full rebuild over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.operators import weights as W
from termrank.plans.index import INDEX_COLUMNS, read_stored_index, store_index
from termrank.plans.sql import with_corpus
from termrank.sources.corpus import document_lines, line_tasks
from termrank.sources.listing import current_versions
from termrank.sources.storage import committed_attempt, new_attempt, scratch_table
from termrank.sources.tables import fresh_path, stored, table

# Listing rows seen before this moment (UTC) make the first index.
FIRST_BUILD_BEFORE = "2025-07-01 00:00:00"
STORED_TABLES = ("index", "sizes", "docs", "versions")

INCREMENTAL_INDEX_REFRESH_SQL = with_corpus("SELECT corpus_id, term, doc_id, tfidf, df, n_docs FROM ix")


def file_versions(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """corpus_id, doc_id, file_id and the number of lines that have arrived for it.

    A version's lines may come after its listing row. Only their places are read to count them.
    """
    counts = lines.select("file_id", "byte_offset").distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return docs.select("corpus_id", "doc_id", "file_id").join(counts, "file_id", "left").select(
        "corpus_id", "doc_id", "file_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


def store_refreshable(weights: DataFrame, docs: DataFrame, lines: DataFrame, path: str) -> None:
    """Store an index together with the file versions it was made from."""
    store_index(weights, docs, path)
    file_versions(docs, lines).write.mode("errorifexists").parquet(f"{path}/versions")


def merge_versions(spark: SparkSession, base: str, files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged weights and documents after all of ``files`` arrived, given the index stored at ``base``."""
    old = read_stored_index(spark, base)
    docs = current_versions(files)
    known = ["corpus_id", "doc_id", "file_id", "n_lines"]
    changed = stored(file_versions(docs, lines).join(spark.read.parquet(f"{base}/versions"), known, "left_anti"), "changed-versions")
    changed_keys = changed.select("corpus_id", "doc_id")
    fresh_counts = stored(W.section_counts(document_lines(changed, lines)), "changed-counts")
    kept_counts = old.select("corpus_id", "term", "doc_id", "n").join(changed_keys, ["corpus_id", "doc_id"], "left_anti")
    # One row per collection, so the set of changed collections is broadcast.
    touched = F.broadcast(changed.select("corpus_id").distinct())
    parts = kept_counts.unionByName(fresh_counts).join(touched, "corpus_id", "left_semi")
    sizes = W.corpus_size(docs).join(touched, "corpus_id", "left_semi")
    refreshed = W.weigh_postings(W.sum_sections(W.deal_by_range(parts, line_tasks(lines))), sizes)
    cols = ["corpus_id", "term", "doc_id", "n", "tfidf", "df", "n_docs"]
    untouched = old.join(touched, "corpus_id", "left_anti").select(*cols)
    return untouched.unionByName(refreshed.select(*cols)), docs


def content_key(rows: DataFrame) -> str:
    """A name for the contents of a table, the same in any order."""
    row = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
    return f"{n}-{int(total) % (1 << 64):016x}"


def incremental_index_refresh(
    spark: SparkSession, folder: str, first_before: str = FIRST_BUILD_BEFORE, out: str | None = None
) -> DataFrame:
    """Build the first index, merge every later listing row into it, return the merged index.

    ``<out>/base`` and ``<out>/merged`` hold committed attempts for each listing, and each number of
    lines per file, that they were made from. A rerun after a stop reuses whatever was committed and
    finishes the rest, giving the same final table; a call after more rows or lines arrived merges those too.
    Columns: corpus_id, term, doc_id, tfidf, df, n_docs.
    """
    out = out or fresh_path(spark, "index-refresh")
    files = table(spark, folder, "corpus_files")
    lines = table(spark, folder, "corpus_lines")
    early = files.where(F.col("listed_at") < F.to_timestamp(F.lit(first_before)))
    first = content_key(early)
    base_path = f"{out}/base/{first}"
    merged_path = f"{out}/merged/{first}-{content_key(files)}-{content_key(file_versions(current_versions(files), lines))}"
    base = committed_attempt(spark, base_path, STORED_TABLES)
    if base is None:
        base = new_attempt(base_path)
        with scratch_table(spark, "counts") as path:
            ix = W.CorpusIndex(early, lines).stage_counts(path)
            store_refreshable(ix.weights, ix.docs, lines, base)
    merged = committed_attempt(spark, merged_path, STORED_TABLES)
    if merged is None:
        merged = new_attempt(merged_path)
        weights, docs = merge_versions(spark, base, files, lines)
        store_refreshable(weights, docs, lines, merged)
    return read_stored_index(spark, merged).select(*INDEX_COLUMNS)
