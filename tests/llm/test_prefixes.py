"""The prefix tree of conversations against dictionaries of prefixes. All chat turns are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from termrank.llm import prefixes as p


def plain(conversations):
    """The expected rows for {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {node: [o for o in members if len(o) == len(node) + 1 and o[:-1] == node] for node in members}

    def totals(node):
        below = [totals(c) for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    out = set()
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *totals(node),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def made_up(n=300, seed=5):
    rng = np.random.default_rng(seed)
    texts = ["hello", "thanks", "", "ok ü", "why?", "42"]
    out = {0: [], 7: [("user", "hello")] * 40}
    for c in range(10, n):
        out[c] = [(str(rng.choice(["user", "bot"])), str(rng.choice(texts[: 1 + c % 6])) + (str(c) if rng.random() < 0.2 else "")) for _ in range(rng.integers(0, 7))]
    for c in range(n, n + 60):
        out[c] = [("user", "hello"), ("bot", "hello")]
    return out


@pytest.mark.parametrize("shard", [1, 50, 1 << 17])
def test_nodes_of_sorted_shards_add_up(monkeypatch, shard):
    """Shards are cut at every batch, so openings of all lengths are shared between them."""
    conversations = made_up()
    rows = sorted((b"".join(hashlib.md5(repr(t).encode()).digest() + len(t[1].encode()).to_bytes(4, "big") for t in turns), c) for c, turns in conversations.items())
    cuts = list(range(0, len(rows), shard)) + [len(rows)]
    whole, shared = [], {}
    for low, high in zip(cuts, cuts[1:]):
        before = p.shared_turns(rows[low - 1][0], rows[low][0]) if low else -1
        after = p.shared_turns(rows[high - 1][0], rows[high][0]) if high < len(rows) else -1
        nodes = p.shard_nodes([r[0] for r in rows[low:high]], np.array([r[1] for r in rows[low:high]]), before, after)
        for node in nodes.itertuples():
            if node.key is None:
                whole.append((node.conv_id, node.depth, node.n_convs, node.n_children, node.n_leaves, node.saved_tokens, node.ends))
            else:
                shared.setdefault(node.key, []).append(node)
    for parts in shared.values():
        ends = ",".join(x.ends for x in parts if x.ends)
        whole.append((min(x.conv_id for x in parts), parts[0].depth, *(sum(getattr(x, c) for x in parts) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
                      hashlib.sha256(ends.encode()).hexdigest()))
    assert sorted(whole) == sorted((r[:2] + r[3:]) for r in plain(conversations))


def test_prefix_nodes_of_a_table(spark):
    conversations = {c: t for c, t in made_up(120).items() if t}
    rows = [(c, k if k else None, role, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", "x"))
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, turns string").repartition(5)
    found = p.prefix_nodes(p.sequences(table)).collect()
    assert {tuple(r) for r in found} == plain(conversations) and len(found) == len(plain(conversations))


def test_no_and_silent_conversations(spark):
    table = spark.createDataFrame([], "conv_id bigint, turns binary")
    assert p.prefix_nodes(table).count() == 0
    silent = p.prefix_nodes(spark.createDataFrame([(3, b""), (1, b"")], "conv_id bigint, turns binary")).collect()
    assert [tuple(r) for r in silent] == [(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,3").hexdigest())]


def test_double_array_keeps_children_apart():
    rng = np.random.default_rng(1)
    trie, nodes, paths = p.DoubleArray(2), [0], {0: ()}
    for _ in range(6):
        parents, turns = [], []
        for node in nodes:
            for turn in rng.choice(400, rng.integers(1, 12), replace=False):
                parents.append(node)
                turns.append(turn)
        parents, turns = np.array(parents), np.array(turns)
        trie.add(parents, turns)
        reached = trie.step(parents, turns)
        assert len(set(reached)) == len(reached) and not set(reached) & set(paths)
        for a, t, b in zip(parents, turns, reached):
            paths[b] = (*paths[a], t)
        nodes = list(rng.choice(reached, min(40, len(reached)), replace=False))
    with pytest.raises(KeyError):
        trie.step(np.array([0]), np.array([401]))
