"""The prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

A conversation becomes a row of fixed-size turn keys. The rows are sorted, so that conversations with a
common opening stand together and even a thousand copies of one conversation spread over several tasks.

Each task cuts its rows into shards of bounded size. A shard numbers its turns densely and packs its tree
into a double array: turn t of the node at slot s leads to slot BASE[s] + t, and CHECK there holds s.
Walking all conversations through the array gives every node's members, and a walk back up its totals.

Only the openings that a shard shares with its neighbours in the order are incomplete. Every total is a sum
in which a node counts once, where it first or last occurs, so the shards' shares are simply added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from termrank.llm.columns import staged, whole_text
from termrank.sources.tables import ensure_checkpoint_dir

#: Bytes of a turn's digest, and of its key: the digest and the size of its text.
DIGEST, KEY = 16, 20
#: A shard is complete once it holds this many turns.
SHARD = 1 << 17
#: Free slots that are tried for a node's children before they go to the end of the array.
TRIED = 512

_EMPTY = hashlib.sha256().hexdigest()
_NODES = """key string, parent_key string, shard bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint,
    n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"""


def sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) of every conversation in ``turns`` (conv_id, turn, role, text): its turn keys in order.

    Turns are in order of ``turn``, null first, then of role and digest. Null role or text is empty.
    Rows without conv_id belong to no conversation and are left out. One conversation's keys must fit
    in a row, at 20 bytes a turn.
    """
    role, text = whole_text("role"), whole_text("text")
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    key = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 2 * (KEY - DIGEST), "0"))
    listed = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), key.alias("key")))).alias("t"))
    return listed.select(F.col("conv_id").cast("bigint"), F.unhex(F.array_join("t.key", "")).alias("turns"))


class DoubleArray:
    """A trie over dense turn ids in two arrays; slot 0 is the root."""

    def __init__(self, size: int) -> None:
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1)
        self.check[0] = 0
        self._low, self._top = 1, 1  # no slot below is free, no slot from here on is taken

    def _reserve(self, end: int) -> None:
        if end > len(self.base):
            more = max(end, 2 * len(self.base)) - len(self.base)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def _free(self, start: int, end: int) -> np.ndarray:
        return np.flatnonzero(self.check[start:end] < 0) + start

    def _fit(self, turns: np.ndarray) -> int:
        """The BASE at which the slots of all ``turns`` are free."""
        lowest = int(turns.min())
        offsets = turns - lowest
        tries = self._free(self._low, self._low + max(1, min(TRIED, (1 << 20) // len(turns))))
        self._reserve(max(self._top, self._low + TRIED) + int(offsets.max()) + 1)
        fits = (self.check[tries[:, None] + offsets] < 0).all(axis=1)
        return int(tries[fits.argmax()] if fits.any() else self._top) - lowest

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Adds a child of each of ``parents`` by its turn; a node's children come together, once."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        size = np.diff(np.append(first, len(parents)))
        for start, n in zip(first[size > 1], size[size > 1]):
            children, parent = turns[start : start + n], parents[start]
            self.base[parent] = base = self._fit(children)
            self.check[base + children] = parent
            self._top = max(self._top, base + int(children.max()) + 1)
        single = first[size == 1]
        if len(single):
            self._reserve(self._top + len(single))
            slots = self._free(self._low, self._top + len(single))[: len(single)]
            self.base[parents[single]] = slots - turns[single]
            self.check[slots] = parents[single]
            self._low, self._top = int(slots[-1]) + 1, max(self._top, int(slots[-1]) + 1)

    def step(self, slots: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The slots reached from ``slots`` by ``turns``; all of them must exist."""
        reached = self.base[slots] + turns
        if (self.check[reached] != slots).any():
            raise KeyError("a turn leads to no node")
        return reached


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common at their beginning."""
    n = min(len(a), len(b))
    unlike = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return (int(unlike.argmax()) if unlike.any() else n) // KEY


def _dense(keys: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Numbers for ``keys`` in order of first use, level by level, which gives siblings numbers close together."""
    order = np.argsort(depth, kind="stable")
    _, first, number = np.unique(keys[order], return_index=True, return_inverse=True)
    dense = np.empty(len(keys), np.int64)
    dense[order] = np.argsort(np.argsort(first))[number]
    return dense


def _path_keys(turns: bytes, depth: int) -> list[str]:
    """A name for each of the first ``depth`` nodes on a conversation's path, root first; equal paths have equal names."""
    names = [""]
    for at in range(0, depth * KEY, KEY):
        names.append(hashlib.sha256(names[-1].encode() + turns[at : at + DIGEST]).hexdigest())
    return names


def shard_nodes(turns: list[bytes], convs: np.ndarray, before: int, after: int) -> pd.DataFrame:
    """All nodes of sorted conversations, with their totals inside this shard.

    ``before`` and ``after`` are the turns shared with the conversation before the first and after the last
    one, -1 if there is none. A node that lies on such an opening has a ``key``, and its ``ends`` are the
    ids of the conversations that end there; other nodes are complete, and have the digest of those ids.
    """
    length = np.array([len(t) // KEY for t in turns])
    start, last_row = np.cumsum(length) - length, len(turns) - 1
    flat = np.frombuffer(b"".join(turns), [("digest", f"S{DIGEST}"), ("size", ">u4")])
    dense = _dense(flat["digest"], np.arange(len(flat)) - np.repeat(start, length))
    trie = DoubleArray(len(flat) + 2)

    at, rows, levels, depth = np.zeros(len(turns), np.int64), np.arange(len(turns)), [], 0
    new, size = np.arange(len(turns)) == 0, np.zeros(1, np.int64)
    while len(rows):
        first = np.flatnonzero(new)
        end = np.append(first[1:], len(rows))
        level = pd.DataFrame({"slot": at[rows[first]], "depth": depth, "first": rows[first], "last": rows[end - 1], "n_convs": end - first,
                              "conv_id": np.minimum.reduceat(convs[rows], first), "size": size})
        levels.append(level)
        rows = rows[length[rows] > depth]
        if len(rows):
            here = start[rows] + depth
            parent, turn = at[rows], dense[here]
            new = np.append(True, (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1]))
            trie.add(parent[new], turn[new])
            at[rows], size = trie.step(parent, turn), flat["size"][here[new]].astype(np.int64)
        depth += 1

    nodes = pd.concat(levels, ignore_index=True)
    slot, deep = nodes["slot"].to_numpy(), nodes["depth"].to_numpy()
    seen_before = ((nodes["first"] == 0) & (deep <= before)).to_numpy()
    goes_on = ((nodes["last"] == last_row) & (deep <= after)).to_numpy()
    index = np.empty(len(trie.base), np.int64)
    index[slot] = np.arange(len(nodes))
    parent = index[trie.check[slot]]
    children = np.bincount(parent[1:], ~seen_before[1:], len(nodes)).astype(np.int64)
    leaves = ((length[nodes["last"]] == deep) & ~goes_on).astype(np.int64)
    saved = ((nodes["n_convs"] - ~seen_before) * nodes["size"]).to_numpy()
    end = len(nodes)
    for level in reversed(levels[1:]):
        below = slice(end - len(level), end)
        np.add.at(leaves, parent[below], leaves[below])
        np.add.at(saved, parent[below], saved[below])
        end -= len(level)

    names = np.full(len(nodes), None, object)
    for row, known, mark in ((0, before, seen_before), (last_row, after, goes_on)):
        names[mark] = _path_keys(turns[row], known)[: mark.sum()]
    ends = np.array([_EMPTY if name is None else "" for name in names], object)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    for low, high in zip(first, np.append(first[1:], len(at))):
        node, ids = index[at[low]], ",".join(map(str, convs[low:high]))
        ends[node] = ids if names[node] is not None else hashlib.sha256(ids.encode()).hexdigest()
    above = nodes["conv_id"].to_numpy()[parent].astype(object)
    above[[n is not None for n in names[parent]]] = None
    above[0] = None
    parent_names = names[parent]
    parent_names[0] = None
    return pd.DataFrame({
        "key": names, "parent_key": parent_names, "conv_id": nodes["conv_id"], "depth": deep, "parent_conv_id": pd.array(above, "Int64"),
        "n_convs": nodes["n_convs"], "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends": ends})


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one task's sorted conversations, shard by shard."""
    turns, convs, held, before, after, number = [], [], 0, None, -1, 0
    for batch in batches:
        if not len(batch):
            continue
        if before is None:
            before, after, number = int(batch["before"].iloc[0]), int(batch["after"].iloc[0]), int(batch["part"].iloc[0]) << 32
        if held >= SHARD:
            shared = shared_turns(turns[-1], batch["turns"].iloc[0])
            yield shard_nodes(turns, np.concatenate(convs), before, shared).assign(shard=number)
            turns, convs, held, before, number = [], [], 0, shared, number + 1
        turns += [bytes(t) for t in batch["turns"]]
        convs.append(batch["conv_id"].to_numpy())
        held += int(batch["turns"].str.len().sum()) // KEY
    if turns:
        yield shard_nodes(turns, np.concatenate(convs), before, after).assign(shard=number)


@F.pandas_udf(IntegerType())
def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([-1 if x is None or y is None else shared_turns(x, y) for x, y in zip(a, b)])


def _digest_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of the comma-joined ``ends`` of each key; its rows follow each other in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["key"], batch["ends"]):
            if name == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the ``conversations`` (conv_id, turns), the empty one included, as a node.

    conv_id is the smallest id among the conversations that begin so, and parent_conv_id that of the opening
    one turn shorter. saved_tokens are the bytes of text that need no second reading below the node when the
    conversations share their openings. ends_sha256 is the digest of the ids that end there. A repeated
    conv_id counts as often as it stands. No conversations give no nodes.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    rows = conversations.orderBy("turns", "conv_id").withColumn("part", F.spark_partition_id()).checkpoint()
    order = Window.orderBy("part")
    # Two numbers for each partition: its size is bounded by the number of tasks.
    borders = rows.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high")).select(
        "part", "low", "high", F.lag("high").over(order).alias("previous"), F.lead("low").over(order).alias("next"),
    ).select("part", _shared("previous", "low").alias("before"), _shared("high", "next").alias("after"))
    nodes = staged(rows.join(F.broadcast(borders), "part").mapInPandas(_shards, _NODES), "conversation-nodes")
    partial = nodes.where("key is not null")
    ends = partial.where("ends <> ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    shared = staged(partial.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    ).join(ends.select("key", "ends").mapInPandas(_digest_ends, "key string, ends_sha256 string"), "key", "left").fillna({"ends_sha256": _EMPTY}), "shared-nodes")
    whole = nodes.where("key is null").drop("shard").withColumnRenamed("ends", "ends_sha256").unionByName(shared)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    return whole.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
