"""Committed outputs: a job that may be stopped writes each attempt to its own folder.

A rerun first looks for an attempt whose every table carries Spark's ``_SUCCESS`` marker and reuses
it; otherwise it writes a new attempt. Partial attempts are left as they are and never read, so no
job deletes a folder another run made. Scratch tables are deleted by the block that made them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from termrank.sources.tables import fresh_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p))


@contextmanager
def scratch_table(spark: SparkSession, label: str) -> Iterator[str]:
    """A new path in the shared folder for a table that is needed only inside the ``with`` block."""
    path = fresh_path(spark, label)
    try:
        yield path
    finally:
        _, p, fs = _fs(spark, path)
        fs.delete(p, True)


def committed_attempt(spark: SparkSession, path: str, tables: tuple[str, ...]) -> str | None:
    """The first attempt below ``path`` whose ``tables`` were all committed, or None."""
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        attempt = status.getPath().toString()
        if status.isDirectory() and all(exists(spark, f"{attempt}/{t}/_SUCCESS") for t in tables):
            return attempt
    return None


def new_attempt(path: str) -> str:
    return f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}"
