"""A Merkle manifest of a dataset: one digest for all of it, and a witness for every document.

Documents are the leaves, one tree per language; the trees' roots are the leaves of a last tree. Two
neighbouring nodes are hashed into the node above them, and a node without a neighbour is hashed alone.

Witnesses grow while leaves are appended. A finished subtree stays open until its sibling is complete,
and then every leaf below it learns the sibling's digest. Each task appends the leaves of one aligned
block. The roots of the blocks are appended to the next blocks in the same way, until one root is left,
so that no task ever holds more than a block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termrank.llm.columns import staged
from termrank.operators.ranking import positions

#: The columns that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A block holds 2 ** LEVELS leaves.
LEVELS = 12

_LEFT, _RIGHT = b"\0", b"\1"


def leaf_digest(**changed: Column) -> Column:
    """The digest of a row of documents; ``changed`` replaces columns by other values.

    Every value is preceded by its length, so that no two rows give the same text. Null is ``-``.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _hash(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class Appender:
    """Appends ``n`` leaves in order; ``witness`` holds one row per leaf and one sibling per level.

    A sibling is its side and digest, or empty where a node had no neighbour.
    """

    def __init__(self, n: int) -> None:
        self.levels = (n - 1).bit_length()
        self.witness = np.full((n, self.levels), b"", dtype=object)
        self._open: list[tuple[int, str, int, int]] = []  # level, digest, first leaf, end
        self._n = 0

    def append(self, leaf: str) -> None:
        self._place(0, leaf, self._n, self._n + 1)
        self._n += 1

    def _place(self, level: int, digest: str, first: int, end: int) -> None:
        while self._open and self._open[-1][0] == level:
            _, left, start, _ = self._open.pop()
            self.witness[start:first, level] = _RIGHT + bytes.fromhex(digest)
            self.witness[first:end, level] = _LEFT + bytes.fromhex(left)
            level, digest, first = level + 1, _hash(left, digest), start
        self._open.append((level, digest, first, end))

    def root(self) -> str:
        """Completes the subtrees that are still open, the last one first."""
        while self._open[-1][0] < self.levels:
            level, digest, first, end = self._open.pop()
            self._place(level + 1, _hash(digest), first, end)
        return self._open[0][1]


def _append_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("_at")
    tree = Appender(len(block))
    for digest in block["_digest"]:
        tree.append(digest)
    return block.assign(_above=tree.root(), _path=list(tree.witness))


def _grown(nodes: DataFrame) -> DataFrame:
    """``nodes`` (_tree, _at, _digest and others) with the ``_root`` of their tree and the ``_path`` to it.

    ``_at`` counts the nodes of a tree from 0.
    """
    blocks = nodes.withColumn("_block", F.shiftright("_at", LEVELS))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
    grown = staged(blocks.groupBy("_tree", "_block").applyInPandas(_append_block, f"{schema}, _above string, _path array<binary>"), "witnesses")
    roots = grown.where(F.col("_at") % (1 << LEVELS) == 0).select("_tree", F.col("_block").alias("_at"), F.col("_above").alias("_digest"), F.size("_path").alias("_height"))
    if roots.where("_at > 0").isEmpty():
        return grown.withColumnRenamed("_above", "_root").drop("_block")
    # The last block of a tree may be lower than the others; its root is raised to their level.
    several = roots.where("_at = 1").select("_tree", F.lit(LEVELS).alias("_full"))
    missing = F.array_repeat(F.lit(b""), F.coalesce("_full", "_height") - F.col("_height"))
    raised = roots.join(several, "_tree", "left").select(
        "_tree", "_at", F.aggregate(missing, F.col("_digest"), lambda digest, _: F.sha2(digest, 256)).alias("_digest"), missing.alias("_raised"))
    above = _grown(raised).select("_tree", F.col("_at").alias("_block"), F.concat("_raised", "_path").alias("_rest"), "_root")
    return grown.join(above, ["_tree", "_block"]).withColumn("_path", F.concat("_path", "_rest")).drop("_block", "_above", "_rest")


def manifest(docs: DataFrame, **further: Column) -> DataFrame:
    """doc_id, ``leaf``, ``subroot`` of its language, ``root`` and ``path`` to it, for every row of ``docs``.

    ``further`` columns are computed from ``docs`` and handed on. Leaves are in order of doc_id, null
    first, then of their digest; languages are in bytewise order, null first. No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = staged(docs.select("doc_id", leaf_digest().alias("_digest"), tree.alias("_tree"), *[c.alias(name) for name, c in further.items()]), "leaves")
    placed = positions(leaves, ["_tree"], [F.col("doc_id").asc_nulls_first(), F.col("_digest")], "_at")
    grown = staged(_grown(placed.withColumn("_at", F.col("_at") - 1)), "tree-witnesses")
    subroots = grown.where("_at = 0").select(F.lit(0).alias("_tree"), F.col("_tree").alias("_name"), F.col("_root").alias("_digest"))
    top = _grown(positions(subroots, ["_tree"], [F.col("_name")], "_at").withColumn("_at", F.col("_at") - 1))
    above = top.select(F.col("_name").alias("_tree"), F.col("_root").alias("root"), F.col("_path").alias("_rest"))
    return grown.join(above, "_tree").select(
        "doc_id", F.col("_digest").alias("leaf"), F.col("_root").alias("subroot"), "root", F.concat("_path", "_rest").alias("path"), *further)


def _hex(sibling: Column) -> Column:
    return F.lower(F.hex(F.substring(sibling, 2, 32)))


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings on its ``path`` give; it is the true root only for a true leaf."""
    def above(digest: Column, sibling: Column) -> Column:
        left = F.when(F.substring(sibling, 1, 1) == F.lit(_LEFT), _hex(sibling)).otherwise(F.lit(""))
        right = F.when(F.substring(sibling, 1, 1) == F.lit(_RIGHT), _hex(sibling)).otherwise(F.lit(""))
        return F.sha2(F.concat(left, digest, right), 256)

    return F.aggregate(path, leaf, above)


def path_digest(path: Column) -> Column:
    """One digest of all siblings on ``path``, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, _hex), ""), 256)
