"""Streams of file versions and their lines: the documents table, per-document counts and the index.

Listing rows arrive in ``listed_at`` order, and each version's lines arrive with it or later,
possibly more than once. Every micro-batch

1. appends its listing rows and lines (repeats within the batch dropped) to the job's own
   listing and line stores; lines are split into buckets of ``file_id`` so that re-reading the
   lines of a few files scans only their buckets;
2. finds the paths it touches: paths of new listing rows, and paths of versions that got lines;
3. recomputes everything about those paths from the stores: each version's status and distinct
   line count, which version is current, and the current version's term counts. Repeated rows,
   in any batch, count once because the recomputation drops them;
4. replaces those paths' rows in merge-on-read tables (:mod:`termrank.streaming.changes`), so a
   newer version's counts replace the older ones and a superseded version's rows are gone.

The index keeps each posting's count ``n`` and, per collection and term, a running ``df`` made of
per-batch changes; N is the number of current documents. Weights are computed when the index is
read, so an arrival that changes N does not rewrite every posting of its collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.operators import weights as W
from termrank.sources import listing as L
from termrank.sources.corpus import unique_lines
from termrank.streaming.arrivals import (
    CORPUS_FILES_SCHEMA,
    CORPUS_LINES_SCHEMA,
    read_arrivals,
    read_batches,
    run_until_caught_up,
    write_batch,
)
from termrank.streaming.changes import ChangeTable

LINE_BUCKETS = 64
STATUS_SCHEMA = "file_id bigint, corpus_id bigint, path string, status string, n_lines bigint, is_empty boolean"
DOCUMENT_SCHEMA = "corpus_id bigint, doc_id string, path string, file_id bigint, size_bytes bigint, n_lines bigint"
COUNT_SCHEMA = "corpus_id bigint, doc_id string, term string, n bigint"
DF_CHANGE_SCHEMA = "corpus_id bigint, term string, change bigint"
FILE_COLUMNS = [f.split(" ")[0] for f in CORPUS_FILES_SCHEMA.split(", ")]
LINE_COLUMNS = ["file_id", "byte_offset", "line"]


def _bucket(file_id) -> F.Column:
    return F.pmod(F.xxhash64(file_id), F.lit(LINE_BUCKETS)).cast("int")


def arrivals(spark: SparkSession, files_landing: str, lines_landing: str) -> DataFrame:
    """One stream of listing rows and line rows, told apart by ``is_line``."""
    files = read_arrivals(spark, files_landing, CORPUS_FILES_SCHEMA).withColumn("is_line", F.lit(False))
    lines = read_arrivals(spark, lines_landing, CORPUS_LINES_SCHEMA).withColumn("is_line", F.lit(True))
    return files.unionByName(lines, allowMissingColumns=True)


class DocumentState:
    """The stores and tables a document stream keeps below ``out``.

    ``keep`` names the tables to maintain: ``import`` (version statuses and the documents table),
    ``counts`` (term counts per document) and ``index`` (counts plus df changes).
    """

    def __init__(self, spark: SparkSession, out: str, keep: tuple[str, ...]):
        self.spark = spark
        self.out = out.rstrip("/")
        self.keep = set(keep)
        self.statuses = ChangeTable(spark, f"{self.out}/statuses", ["file_id"], STATUS_SCHEMA, buckets=0)
        self.documents = ChangeTable(spark, f"{self.out}/documents", ["corpus_id", "doc_id"], DOCUMENT_SCHEMA, buckets=0)
        self.counts = ChangeTable(spark, f"{self.out}/counts", ["corpus_id", "doc_id"], COUNT_SCHEMA)

    def _listing(self, upto: int) -> DataFrame:
        return read_batches(self.spark, f"{self.out}/listing", CORPUS_FILES_SCHEMA, upto + 1).drop("batch_id")

    def _lines_of(self, file_ids: DataFrame, upto: int) -> DataFrame:
        """Distinct stored lines of the given versions, scanning only their buckets."""
        buckets = [r[0] for r in file_ids.select(_bucket(F.col("file_id"))).distinct().collect()]
        lines = read_batches(self.spark, f"{self.out}/lines", CORPUS_LINES_SCHEMA + ", bucket int", upto + 1)
        return (
            lines.where(F.col("bucket").isin(buckets))
            .join(file_ids, "file_id", "left_semi")
            .transform(unique_lines)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new_files = batch.where(~F.col("is_line")).select(*FILE_COLUMNS).dropDuplicates(["file_id"])
        new_lines = unique_lines(batch.where(F.col("is_line")))
        write_batch(new_files, f"{self.out}/listing", batch_id)
        write_batch(new_lines.withColumn("bucket", _bucket(F.col("file_id"))), f"{self.out}/lines", batch_id, ("bucket",))
        listing = self._listing(batch_id)
        touched = (
            new_files.select("corpus_id", "path")
            .unionByName(listing.join(new_lines.select("file_id").distinct(), "file_id", "left_semi").select("corpus_id", "path"))
            .distinct()
            .persist()
        )
        versions = L.version_status(listing.join(touched, ["corpus_id", "path"], "left_semi")).persist()
        if "import" in self.keep:
            self._write_import(versions, batch_id)
        if self.keep & {"counts", "index"}:
            self._write_counts(versions, touched, batch_id)
        versions.unpersist()
        touched.unpersist()
        batch.unpersist()

    def _write_import(self, versions: DataFrame, batch_id: int) -> None:
        ids = versions.select("file_id")
        n_lines = self._lines_of(ids, batch_id).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
        statuses = (
            versions.join(n_lines, "file_id", "left")
            .select(
                "file_id", "corpus_id", "path", "status",
                F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                "size_bytes", "file_name",
            )
            .withColumn("is_empty", F.col("n_lines") == 0)
            .persist()
        )
        self.statuses.write(batch_id, ids, statuses.select(*[c.split(" ")[0] for c in STATUS_SCHEMA.split(", ")]))
        docs = statuses.where(F.col("status") == L.READ).select(
            "corpus_id", F.col("file_name").alias("doc_id"), "path", "file_id", "size_bytes", "n_lines"
        )
        visible = versions.where(L.is_visible(versions)).select("corpus_id", F.col("path").alias("doc_id"))
        self.documents.write(batch_id, visible, docs)
        write_batch(statuses.where(F.col("status") != L.READ).drop("size_bytes", "file_name"), f"{self.out}/quarantine", batch_id)
        statuses.unpersist()

    def _write_counts(self, versions: DataFrame, touched: DataFrame, batch_id: int) -> None:
        current = versions.where(F.col("status") == L.READ).select(
            "corpus_id", F.col("file_name").alias("doc_id"), "file_id"
        )
        doc_lines = self._lines_of(current.select("file_id"), batch_id).join(current, "file_id")
        counts = W.doc_word_count(W.tokenize(doc_lines)).select("corpus_id", "doc_id", "term", "n").persist()
        changed = touched.where(~L.is_nested(F.col("path"))).select("corpus_id", F.col("path").alias("doc_id"))
        if "index" in self.keep:
            old = self.counts.current_of(changed, batch_id).select("corpus_id", "term", F.lit(-1).alias("change"))
            new = counts.select("corpus_id", "term", F.lit(1).alias("change"))
            df_change = (
                old.unionByName(new).groupBy("corpus_id", "term").agg(F.sum("change").cast("bigint").alias("change"))
                .where(F.col("change") != 0)
            )
            write_batch(df_change, f"{self.out}/df_changes", batch_id)
            if "import" not in self.keep:
                docs = current.select("corpus_id", "doc_id", F.lit(None).cast("string").alias("path"), "file_id",
                                      F.lit(None).cast("bigint").alias("size_bytes"), F.lit(None).cast("bigint").alias("n_lines"))
                self.documents.write(batch_id, changed, docs)
        self.counts.write(batch_id, changed, counts)
        counts.unpersist()

    def index(self) -> DataFrame:
        """The current index: corpus_id, term, doc_id, n, tfidf, df, n_docs."""
        dfs = (
            read_batches(self.spark, f"{self.out}/df_changes", DF_CHANGE_SCHEMA)
            .groupBy("corpus_id", "term")
            .agg(F.sum("change").cast("bigint").alias("df"))
            .where(F.col("df") > 0)
        )
        sizes = W.corpus_size(self.documents.current())
        idfs = W.inverse_document_frequency(dfs, sizes)
        counts = self.counts.current().select("corpus_id", "term", "doc_id", "n")
        return W.tfidf(counts, idfs).select("corpus_id", "term", "doc_id", "n", "tfidf", "df", "n_docs")


def _run(spark: SparkSession, files_landing: str, lines_landing: str, out: str, keep: tuple[str, ...]) -> DocumentState:
    state = DocumentState(spark, out, keep)
    run_until_caught_up(arrivals(spark, files_landing, lines_landing), state.process, f"{state.out}/_checkpoint")
    return state


def stream_doc_word_count(spark: SparkSession, files_landing: str, lines_landing: str, out: str) -> DataFrame:
    """Keep per-document term counts current as versions and lines arrive; returns the counts so far.

    Columns: corpus_id, term, doc_id, n. Calling again with the same ``out`` continues the stream.
    """
    state = _run(spark, files_landing, lines_landing, out, ("counts",))
    return state.counts.current().select("corpus_id", "term", "doc_id", "n")


def stream_corpus_import(spark: SparkSession, files_landing: str, lines_landing: str, out: str) -> DataFrame:
    """Classify arriving versions and keep the documents table current; returns every version's status.

    Keeps ``<out>/documents`` (one row per (corpus_id, doc_id): its read version and line count) and
    appends versions that are not read to ``<out>/quarantine``. Columns: file_id, corpus_id, path,
    status, n_lines, is_empty.
    """
    state = _run(spark, files_landing, lines_landing, out, ("import",))
    return state.statuses.current()


def stream_index_refresh(spark: SparkSession, files_landing: str, lines_landing: str, out: str) -> DataFrame:
    """Maintain the stored TF-IDF index as versions arrive; returns the index as it stands.

    Columns: corpus_id, term, doc_id, tfidf, df, n_docs.
    """
    state = _run(spark, files_landing, lines_landing, out, ("index",))
    return state.index().select("corpus_id", "term", "doc_id", "tfidf", "df", "n_docs")
