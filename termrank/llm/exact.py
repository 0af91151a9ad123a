"""Exact duplicates by naming blocks of text.

A text is cut into blocks of fixed length. Sorting the distinct blocks gives each an integer name.
Then neighbouring names are paired, the distinct pairs are sorted and named again, and so on until
every text has one name: two texts share a name exactly when they are equal. After the first step
only integers move, and a text of n blocks needs log2(n) steps.

The blocks travel once, to be compared in full. Afterwards a SHA-256 digest finds a block's name. The
comparison proves that no two distinct blocks share a digest; the job would stop if any did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.columns import single_spaced, staged, whole_text
from termrank.operators.ranking import positions
from termrank.sources.tables import table

#: Characters of a block.
BLOCK = 8192


def _digest(block):
    return F.unhex(F.sha2(block, 256))


def _with_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with the normalised text in ``_normal`` and its blocks in ``_blocks``."""
    normal = F.col("_normal")
    cut = F.regexp_extract_all(normal, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return docs.withColumn("_normal", single_spaced(whole_text())).withColumn(
        "_blocks", F.when(F.length(normal) <= BLOCK, F.array(normal)).otherwise(cut))


def _block_names(docs: DataFrame) -> DataFrame:
    """(digest, name) of every distinct block of ``docs``."""
    blocks = _with_blocks(docs).select(F.explode_outer("_blocks").alias("block")).distinct()
    texts = blocks.select(_digest(F.col("block")).alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    single = F.when(F.col("n") == 1, F.col("digest")).otherwise(F.raise_error(F.lit("two blocks share a digest")))
    return positions(texts.select(single.cast("binary").alias("digest")), [], [F.col("digest")], "name")


def named(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_sha256, and the identity (``level``, ``name``).

    White space runs count as one space and null as empty. Equal texts have equal identities.
    """
    rows = staged(
        _with_blocks(docs.select("doc_id", "text")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            F.sha2("_normal", 256).alias("text_sha256"), F.transform("_blocks", _digest).alias("blocks"),
        ), "blocks",
    )
    most = rows.agg(F.max(F.size("blocks"))).first()[0] or 1
    exploded = rows.select("row", F.size("blocks").alias("left"), F.posexplode("blocks").alias("at", "digest"))
    parts = staged(exploded.join(_block_names(docs), "digest").select("row", "left", "at", "name"), "names")
    done, level = parts.where("left = 1").select("row", F.lit(0).alias("level"), "name"), 0
    while most > 1:
        level, most = level + 1, (most + 1) // 2
        half = (F.col("at") / 2).cast("int").alias("at")
        pairs = staged(parts.where("left > 1").groupBy("row", "left", half).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(0)).alias("b"),
        ), "pairs")
        names = positions(pairs.select("a", "b").distinct(), [], [F.col("a"), F.col("b")], "name")
        left = F.ceil(F.col("left") / 2).cast("int").alias("left")
        parts = staged(pairs.join(names, ["a", "b"]).select("row", left, "at", "name"), "names")
        done = done.unionByName(parts.where("left = 1").select("row", F.lit(level).alias("level"), "name"))
    return rows.select("row", "doc_id", "text_sha256").join(done, "row")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents`` the row that stays of its group of equal texts.

    The smallest doc_id stays; null ids come last. Of repeated rows with that id one stays.
    """
    return grouped(table(spark, folder, "documents").select("doc_id", "text"))


def grouped(docs: DataFrame) -> DataFrame:
    """keep_id, group_size and ``kept`` of every row of ``docs``."""
    rows = staged(named(docs), "identities")
    order = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), "row")
    groups = staged(rows.groupBy("level", "name").agg(
        F.min(order)["row"].alias("keep_row"), F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
    ), "groups")
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of ``docs`` for every distinct text, the one with the smallest doc_id.

    Rows that repeat both that id and the text are one document and leave one row.
    """
    known = ["_id", "_sha"]
    rows = staged(grouped(docs).groupBy(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias("_id"), F.col("text_sha256").alias("_sha"),
    ).agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")), "verdicts")
    keyed = docs.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("null")),
        "_sha": F.sha2(single_spaced(whole_text()), 256),
    })
    left = keyed.join(rows.where("not _kept or _rows > 1"), known, "left_anti")
    repeated = rows.where("_kept and _rows > 1")
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(repeated, known, "left_semi").dropDuplicates(known))
    return left.select(*docs.columns)
