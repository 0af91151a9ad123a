"""File listings: which listed file versions a folder read takes, and why the others are left out.

A collection's folder is known from its listing rows (``corpus_files``). A folder read takes only
top-level files whose names do not start with ``_`` or ``.``; of several versions of one path the one
with the latest ``modified_at`` is current, ties going to the larger ``file_id``. Listing rows that
repeat a ``file_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ = "read"
HIDDEN = "hidden"
NESTED = "nested"
SUPERSEDED = "superseded"


def is_nested(path: Column) -> Column:
    return path.contains("/")


def is_hidden(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


def is_visible(files: DataFrame) -> Column:
    """Listing rows a folder read takes: top level and not hidden."""
    return ~is_nested(files["path"]) & ~is_hidden(files["file_name"])


def file_versions(files: DataFrame) -> DataFrame:
    """One row per listed file version (repeated listing rows are exact copies)."""
    return files.dropDuplicates(["file_id"])


def current_versions(files: DataFrame) -> DataFrame:
    """The documents of every collection: one row per visible top-level path, its current version.

    Columns: corpus_id, path, doc_id (the file name as listed), file_id, size_bytes, modified_at,
    listed_at. Uses a grouped maximum, so repeated listing rows need no separate pass and the
    aggregation combines partially before its shuffle.
    """
    latest = (
        files.where(is_visible(files))
        .groupBy("corpus_id", "path")
        .agg(F.max(F.struct("modified_at", "file_id", "file_name", "size_bytes", "listed_at")).alias("v"))
    )
    return latest.select(
        "corpus_id",
        "path",
        F.col("v.file_name").alias("doc_id"),
        F.col("v.file_id").alias("file_id"),
        F.col("v.size_bytes").alias("size_bytes"),
        F.col("v.modified_at").alias("modified_at"),
        F.col("v.listed_at").alias("listed_at"),
    )


def version_status(files: DataFrame) -> DataFrame:
    """Every listed version with why a folder read takes it or not.

    status is the first that applies: ``nested`` (in a subfolder), ``hidden`` (name starts with
    ``_`` or ``.``), ``superseded`` (a later version of the same path exists), else ``read``.
    Columns: every corpus_files column plus status.
    """
    versions = file_versions(files)
    current = current_versions(files).select("corpus_id", "path", F.col("file_id").alias("_current"))
    joined = versions.join(current, ["corpus_id", "path"], "left")
    status = (
        F.when(is_nested(F.col("path")), F.lit(NESTED))
        .when(is_hidden(F.col("file_name")), F.lit(HIDDEN))
        .when(F.col("_current") != F.col("file_id"), F.lit(SUPERSEDED))
        .otherwise(F.lit(READ))
    )
    return joined.withColumn("status", status).drop("_current")
