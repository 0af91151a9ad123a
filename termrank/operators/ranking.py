"""Numbering rows in order within groups: bounded top-k and full positions.

``top_k`` keeps the first k rows of each group with a ranked window. Spark plans a per-partition
group limit before the shuffle, so no task ever holds more than k rows per group from each input
partition, however large the group.

``positions`` numbers every row of every group. A window would put a whole group into one task; a
single group may hold a third of all rows, so instead the rows are range-sorted on the group and
order keys, which spreads even one group over many tasks. The sorted rows are checkpointed to the
shared checkpoint folder, which fixes each row's partition and place. A row's position is then the
number of its group's rows in earlier partitions plus its place among its group's rows in its own
partition. The per-(partition, group) counts are a table of at most #groups + #partitions rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termrank.sources.tables import ensure_checkpoint_dir


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k in column ``name``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= k)


def positions(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Every row of every group numbered 1, 2, ... in ``order``; ``order`` must be a total order."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group = [F.col(c) for c in group_cols]
    placed = (
        df.orderBy(*group, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    firsts = placed.groupBy("_part", *group_cols).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(
        "_part", *group_cols, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    numbered = placed.join(offsets, ["_part", *group_cols], "inner")
    pos = (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("bigint")
    return numbered.withColumn(name, pos).drop("_part", "_row", "_first", "_before")
