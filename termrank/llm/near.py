"""Near duplicates by order MinHash and banded alignment.

A text's words are numbered when they recur. Each sketch of a text takes a few of its words, each the
smallest by a hash function of its own, and keeps them in text order, so it reflects how the text is
arranged, not only which words it has. Texts that share a sketch are candidates.

Inside a group of candidates every text is first compared with the group's first text. The links found
join nearly all copies into classes. Groups that still hold texts of several classes are then compared
in full: every two texts of different classes, in blocks that bound a task's memory. So whatever two
candidates are alike end up in one class. Each pair is aligned word by word inside a band as wide as
the similarity allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from termrank.llm.columns import single_spaced, staged, whole_text
from termrank.sources.tables import table

SIMILARITY = 0.8
#: Words in a sketch, hash functions to draw them by, and sketches of a text. Texts at the lowest similarity have two
#: thirds of all their words in common, however the edits are spread; 0.966 of such pairs are expected to share a sketch.
PER_SKETCH, HASHES, SKETCHES = 6, 128, 48
#: Hashes worked on at a time; bounds the memory that a long text takes.
CELLS = 1 << 18
#: Most texts, and bytes of texts, in a block of a large group; a task holds two blocks.
BLOCK, BLOCK_BYTES = 256, 1 << 25

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
_DRAWN = np.array([np.random.default_rng((8, k)).choice(HASHES, PER_SKETCH, replace=False) for k in range(SKETCHES)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_ids(texts: list[str]) -> list[np.ndarray]:
    """One 32-bit hash for every word of every text, the same in every process."""
    split = [t.split() for t in texts]
    words = np.array([w for s in split for w in s], dtype=object)
    hashed = pd.util.hash_array(words, categorize=True).astype(np.uint32)
    return np.split(hashed, np.cumsum([len(s) for s in split])[:-1])


def numbered(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash for every word of a text, which differs between the occurrences of one word."""
    hashed = _mix(words.astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashed, kind="stable")
    ranked = hashed[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    if len(first) < len(words):
        occurrence = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
        hashed[order] = _mix(ranked + occurrence.astype(np.uint64))
    return hashed


def sketches(words: np.ndarray) -> np.ndarray:
    """The order MinHash sketches of a text; a text without words counts as one word."""
    hashed = numbered(words if len(words) else np.zeros(1, np.uint32))
    step = max(1, CELLS // len(hashed))
    smallest = np.concatenate([
        _mix(hashed[None, :] * _SEEDS[low : low + step, None]).argmin(axis=1) for low in range(0, HASHES, step)])
    out = _SEEDS[:SKETCHES].copy()
    for at in np.sort(smallest[_DRAWN], axis=1).T:
        out = _mix(out * np.uint64(31) + hashed[at])
    return out.view(np.int64)


def distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Word edits between ``a`` and ``b``, or ``most + 1`` if there are more.

    Follows the furthest place that d edits reach on each diagonal, for d = 0, 1, ...; only diagonals in
    a band of ``most`` around the main one can matter.
    """
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return most + 1

    def slide(x: int, y: int) -> int:
        step = 16
        while x < n and y < m:
            size = min(step, n - x, m - y)
            unlike = a[x : x + size] != b[y : y + size]
            at = int(unlike.argmax())
            if unlike[at]:
                return x + at
            x, y, step = x + size, y + size, step * 4
        return x

    # reach[k + middle] is the furthest place in ``a`` on diagonal k, or -2 if none is reached.
    middle = most + 1
    diagonal = np.arange(-middle, middle + 1)
    limit = np.minimum(n, m + diagonal)
    reach = np.full(len(diagonal), -2)
    reach[middle] = slide(0, 0)
    for d in range(most + 1):
        if reach[middle + n - m] >= n:
            return d
        low, high = max(1, middle - d - 1), min(len(reach) - 1, middle + d + 2)
        x = np.maximum(np.maximum(reach[low:high], reach[low - 1 : high - 1]) + 1, reach[low + 1 : high + 1])
        x = np.minimum(x, limit[low:high])
        x[(x < 0) | (x < diagonal[low:high])] = -2
        # Most diagonals stop at once; the few that go on are followed one by one.
        on = np.flatnonzero((x >= 0) & (x < limit[low:high]))
        for _ in range(3):
            on = on[a[x[on]] == b[x[on] - diagonal[low + on]]]
            x[on] += 1
            on = on[x[on] < limit[low + on]]
        for k in on:
            x[k] = slide(int(x[k]), int(x[k] - diagonal[low + k]))
        reach[low:high] = x
    return most + 1


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the edits are at most a fifth of the longer text's words."""
    longer = max(len(a), len(b))
    most = int((1 - SIMILARITY) * longer + 1e-9)
    if abs(len(a) - len(b)) > most:
        return False
    # Words without a counterpart anywhere in the other text need an edit each.
    values, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    common = np.minimum(np.bincount(where[: len(a)], minlength=len(values)), np.bincount(where[len(a) :], minlength=len(values))).sum()
    return longer - common <= most and distance(a, b, most) <= most


def overlaps(texts: list[np.ndarray]) -> np.ndarray:
    """How many words every two of the texts have in common, repeated ones as often as both have them."""
    hashed = np.concatenate([numbered(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    _, column, held = np.unique(hashed, return_inverse=True, return_counts=True)
    # A word that only one text has is common to none.
    owner, column = owner[held[column] > 1], (np.cumsum(held > 1) - 1)[column[held[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((len(texts), len(texts)), np.float32), max(1, 16 * CELLS // len(texts))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(texts), int(column[high - 1]) - start + 1), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has @ has.T
    return common


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = word_ids(batch["text"].tolist())
        yield pd.DataFrame({"node": batch["node"], "bytes": [w.nbytes for w in words], "words": [w.tobytes() for w in words], "keys": [sketches(w) for w in words]})


@F.pandas_udf(BooleanType())
def _alike(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([alike(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) for x, y in zip(a, b)])


def _block_links(place: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the classes of the texts in one or two blocks of a group.

    Two texts that share several groups are aligned in the one with the smallest key.
    """
    key, low, high = place
    words = [np.frombuffer(w, np.uint32) for w in rows["words"]]
    size, block, tops = np.array([len(w) for w in words]), rows["block"].to_numpy(), rows["top"].to_numpy()
    longer = np.maximum.outer(size, size)
    open_pairs = (longer - overlaps(words) <= (1 - SIMILARITY) * longer + 1e-9) & (tops[:, None] != tops)
    if low != high:
        open_pairs &= block[:, None] != block
    keys, nodes, tops, links = rows["keys"].tolist(), rows["node"].tolist(), tops.copy(), []
    for x, y in zip(*np.nonzero(np.triu(open_pairs))):
        if tops[x] != tops[y] and np.intersect1d(keys[x], keys[y])[0] == key and alike(words[x], words[y]):
            links.append((min(nodes[x], nodes[y]), max(nodes[x], nodes[y])))
            tops[tops == tops[y]] = tops[x]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_links(texts: DataFrame) -> DataFrame:
    """(a, b), a < b: links between like nodes of ``texts`` that connect all candidates which are alike, directly or through others."""
    members = texts.select("node", F.explode("keys").alias("key"))
    heads = members.groupBy("key").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = staged(members.join(heads, "key"), "groups")
    # Few pairs are written first, so that the texts need no shuffle to meet them.
    pairs = staged(groups.where("a < node").select("a", F.col("node").alias("b")).distinct(), "candidates")
    words = texts.select("node", "words")
    a, b = words.toDF("a", "words_a"), words.toDF("b", "words_b")
    links = staged(pairs.join(a, "a").join(b, "b").select("a", "b", _alike("words_a", "words_b").alias("alike")).where("alike").select("a", "b"), "head-links")

    # In a group of two, nobody is left to be compared.
    placed = groups.where("n > 2").join(components(links), "node", "left").select("key", "node", F.coalesce("root", "node").alias("top"))
    mixed = placed.groupBy("key").agg(F.min("top").alias("least"), F.max("top").alias("most")).where("least < most").select("key")
    apart = staged(placed.join(mixed, "key").join(texts.select("node", "bytes"), "node"), "mixed-groups")
    if apart.isEmpty():
        return links
    blocks = apart.groupBy("key").agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("bytes") / BLOCK_BYTES)).alias("blocks"))
    dealt = apart.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest("blocks", F.lit(1)) - 1)))
    facing = met.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "top")
    further = facing.join(texts.select("node", "words", "keys"), "node").groupBy("key", "low", "high").applyInPandas(_block_links, "a bigint, b bigint")
    return staged(links.unionByName(further).distinct(), "near-links")


def _flat(above: DataFrame) -> DataFrame:
    """(node, root): ``above`` (node, root) followed until no root has a root of its own."""
    while True:
        next_up = above.select(F.col("node").alias("root"), F.col("root").alias("_top"))
        above = staged(above.join(next_up, "root", "left").select("node", F.coalesce("_top", "root").alias("root"), F.col("_top").isNotNull().alias("moved")), "roots")
        if above.where("moved").isEmpty():
            return above.drop("moved")


def components(links: DataFrame) -> DataFrame:
    """(node, root) of the nodes in ``links`` (a, b), a < b, that are connected with a smaller node: the smallest one.

    Each round hangs every node below its smallest neighbour, replaces nodes by their roots, and goes on
    with the links that are left between different roots.
    """
    roots = None
    while True:
        merged = _flat(links.groupBy("b").agg(F.min("a").alias("root")).withColumnRenamed("b", "node"))
        top_a, top_b = merged.toDF("a", "root_a"), merged.toDF("b", "root_b")
        if roots is None:
            roots = merged
        else:
            known = roots.join(merged.toDF("root", "_top"), "root", "left").select("node", F.coalesce("_top", "root").alias("root"))
            roots = staged(known.unionByName(merged), "roots")
        ends = links.join(top_a, "a", "left").join(top_b, "b", "left").select(F.coalesce("root_a", "a").alias("x"), F.coalesce("root_b", "b").alias("y"))
        links = staged(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if links.isEmpty():
            return roots


def near_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, class_id) of every row of ``docs``.

    Rows of one text are one node of the search. ``class_id`` is the smallest doc_id in the class, null
    if it has none. Null and blank texts are alike.
    """
    text = F.btrim(single_spaced(whole_text()))
    rows = staged(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256")), "texts")
    ids = staged(rows.groupBy("text_sha256").agg(F.min("doc_id").alias("first")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    # One row of each text is sketched. Sketching all rows would spare a shuffle but align copies.
    one = docs.select(F.sha2(text, 256).alias("text_sha256"), text.alias("text")).dropDuplicates(["text_sha256"])
    texts = staged(one.join(ids, "text_sha256").select("node", "text").mapInPandas(_sketch, "node bigint, bytes bigint, words binary, keys array<bigint>"), "sketches")
    roots = components(near_links(texts))
    nodes = staged(ids.join(roots, "node", "left").select("text_sha256", "first", F.coalesce("root", "node").alias("root")), "classes")
    names = staged(nodes.groupBy("root").agg(F.min("first").alias("class_id")), "class-names")
    found = staged(nodes.join(names, "root").select("text_sha256", "class_id"), "text-classes")
    return rows.join(found, "text_sha256").select("doc_id", "text_sha256", "class_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every row of ``documents``, and whether the row stands for it."""
    found = near_classes(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest doc_id.

    Rows without doc_id stay, and so do repeated rows with the smallest id.
    """
    dropped = near_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
