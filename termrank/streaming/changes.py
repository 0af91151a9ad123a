"""A merge-on-read table: rows replaced by key, one micro-batch at a time.

Each batch writes the keys it changes to ``<path>/keys`` and the new rows of those keys to
``<path>/rows``, both under the batch's own ``batch_id`` folder. A key's current rows are the rows
of the latest batch that changed it; a key changed to no rows is thereby deleted. Writes only
append, so a stopped job that reruns a batch rewrites that batch's folders and leaves the
committed state of earlier batches as it was. Readers that filter on the row columns (a term, a
collection) have that filter pushed into the Parquet scan of the rows.

Rows (and keys) can be split into buckets of a hash of the key, so reading the current rows of a
few keys scans only their buckets, however many rows earlier batches wrote. A table that is only
ever read whole needs no buckets and writes one small file per batch instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.streaming.arrivals import BATCH, read_batches, write_batch

BUCKETS = 64


class ChangeTable:
    """Rows keyed by ``key`` columns; ``schema`` is the DDL of the row columns, keys included.

    ``buckets`` is the number of key buckets (0 for none).
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: str, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        types = dict(field.split(" ", 1) for field in (f.strip() for f in schema.split(",")))
        self.key_schema = ", ".join(f"{k} {types[k]}" for k in key)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(max(self.buckets, 1))).cast("int").alias("bucket")

    def _write(self, rows: DataFrame, path: str, batch_id: int) -> None:
        if self.buckets:
            write_batch(rows.withColumn("bucket", self._bucket()), path, batch_id, ("bucket",))
        else:
            write_batch(rows.withColumn("bucket", F.lit(0)).coalesce(1), path, batch_id)

    def _rows(self, before: int | None) -> DataFrame:
        return read_batches(self.spark, f"{self.path}/rows", self.schema + ", bucket int", before)

    def write(self, batch_id: int, keys: DataFrame, rows: DataFrame) -> None:
        """Replace the rows of every key in ``keys`` by the matching ``rows`` (possibly none)."""
        self._write(keys.select(*self.key).distinct(), f"{self.path}/keys", batch_id)
        self._write(rows, f"{self.path}/rows", batch_id)

    def latest(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Each key with the batch that last changed it (among batches below ``before``), from
        the given buckets only when ``buckets`` is given."""
        keys = read_batches(self.spark, f"{self.path}/keys", self.key_schema + ", bucket int", before)
        if buckets is not None:
            keys = keys.where(F.col("bucket").isin(buckets))
        return keys.groupBy(*self.key).agg(F.max(BATCH).alias(BATCH))

    def current(self, before: int | None = None) -> DataFrame:
        """The table's rows as of the end of the batches below ``before`` (all batches when None)."""
        return self._rows(before).join(self.latest(before), [*self.key, BATCH], "left_semi").drop(BATCH, "bucket")

    def current_of(self, keys: DataFrame, before: int) -> DataFrame:
        """The current rows of the given keys only, as of the batches below ``before``.

        Only the buckets of the given keys are scanned; their ids, at most ``BUCKETS`` small
        integers, are the one thing collected to the driver.
        """
        wanted = keys.select(*self.key).distinct()
        buckets = [r[0] for r in wanted.select(self._bucket()).distinct().collect()]
        latest = self.latest(before, buckets).join(wanted, self.key, "left_semi")
        rows = self._rows(before).where(F.col("bucket").isin(buckets))
        return rows.join(latest, [*self.key, BATCH], "left_semi").drop(BATCH, "bucket")
