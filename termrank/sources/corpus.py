"""Documents of a collection: from a file listing plus raw lines, or from a real folder of files.

The index jobs never build a document's whole text. They work on its lines, because no term spans
a line break; a file that holds a tenth of all lines is then spread over many tasks like any other
rows. Only :func:`read_corpus` joins a document's lines into one text, for callers that ask for
documents as texts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.sources.listing import current_versions, is_hidden

#: Bytes of a file whose lines are kept in one task.
SECTION = 1 << 18
#: Lines that a task takes at most, so that it can count their terms in memory however large the collections are.
TASK_LINES = 1 << 17


def unique_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with repeated ``(file_id, byte_offset)`` rows kept once.

    Such rows are exact copies, so they are compared as a whole. That needs hash aggregates only,
    where keeping the first line of each key would sort all lines.
    """
    return lines.select("file_id", "byte_offset", "line").distinct()


def line_tasks(lines: DataFrame) -> int:
    """How many tasks to deal ``lines``, or the counts of their terms, to."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // TASK_LINES))


def document_lines(docs: DataFrame, lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines of each document's current version: corpus_id, doc_id, file_id, section, byte_offset, line.

    ``docs`` is the output of :func:`current_versions`. The rows are dealt by ``file_id`` and ``section``, a
    stretch of the file, and repeated ones are dropped there. A usual file is one section, so that its terms
    can be counted in place, while one large file spreads evenly. Without ``tasks`` their number follows the lines.
    """
    held = lines.select("file_id", "byte_offset", "line").join(docs.select("file_id", "corpus_id", "doc_id"), "file_id")
    return held.select(
        "corpus_id", "doc_id", "file_id", F.expr(f"byte_offset div {SECTION}").alias("section"), "byte_offset", "line"
    ).repartition(tasks or line_tasks(lines), "file_id", "section").distinct()


def read_corpus(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each collection's current documents, one text per document.

    Columns: corpus_id, doc_id, file_id, text. The text is the chosen version's lines in
    ``byte_offset`` order joined with LF; a null line reads as empty and a version without lines
    is the empty document ''.
    """
    docs = current_versions(files)
    texts = (
        document_lines(docs, lines)
        .groupBy("corpus_id", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("byte_offset", F.coalesce("line", F.lit("")).alias("line")))).alias("ls"))
        .select("corpus_id", "doc_id", F.array_join(F.col("ls.line"), "\n").alias("text"))
    )
    return (
        docs.select("corpus_id", "doc_id", "file_id")
        .join(texts, ["corpus_id", "doc_id"], "left")
        .select("corpus_id", "doc_id", "file_id", F.coalesce("text", F.lit("")).alias("text"))
    )


def folder_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The files a folder read takes (doc_id) and their lines (doc_id, line): top level, not ``_*`` or ``.*``.

    The folder is listed once, as a whole. Files without lines are in the first table only.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    # A path is a pattern to the reader; these characters would not stand for themselves. Without the
    # recursive option, a subfolder named like ``a=1`` would be taken for a partition.
    raw = spark.read.schema("value string").option("recursiveFileLookup", True).text(re.sub(r"([\\\[\]{}*?])", r"\\\1", root.toString()))
    top = F.lit(f"{root.toUri().getPath().rstrip('/')}/")

    def taken(files: DataFrame, uri: str, *columns: Column) -> DataFrame:
        decoded = files.withColumn("_path", F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))).withColumn("doc_id", F.substring_index("_path", "/", -1))
        return decoded.where(F.endswith("_path", F.concat(top, "doc_id")) & ~is_hidden(F.col("doc_id"))).select("doc_id", *columns)

    listed = spark.createDataFrame([(uri,) for uri in raw.inputFiles()], "uri string")
    return taken(listed, "uri"), taken(raw, "_metadata.file_path", F.col("value").alias("line"))


def read_corpus_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files (plain or compressed) into lines named by file base name.

    Columns: doc_id, line. Like the folder reads of the index jobs it takes only top-level files
    whose names do not start with ``_`` or ``.``; compressed files are decompressed by the codec their
    extension names and keep that extension in the id. A file without lines gets one row with a
    null line, so it still counts as a document. LF, CR and CRLF end lines; invalid UTF-8 reads as
    U+FFFD once tokenized.
    """
    names, lines = folder_documents(spark, path)
    empty = names.join(lines.select("doc_id").distinct(), "doc_id", "left_anti").select(
        "doc_id", F.lit(None).cast("string").alias("line")
    )
    return lines.unionByName(empty)
