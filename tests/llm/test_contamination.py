"""Benchmark contamination on made-up texts against a search for every window."""

from __future__ import annotations

import re

import numpy as np

from termrank.llm.contamination import WORD, contamination, document_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    """(number of words, indices of hit words, items found) by comparing every window with every place."""
    w, hit, found = words(text), set(), set()
    for name, item in items:
        i = words(item)
        size = min(10, len(i))
        for a in range(len(i) - size + 1 if i else 0):
            for b in range(len(w) - size + 1):
                if w[b : b + size] == i[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add("" if name is None else str(name))
    return len(w), hit, sorted(found)


def made_up(seed=3):
    """Texts over few words, so that windows overlap, repeat and nearly match."""
    rng = np.random.default_rng(seed)
    vocabulary = ["a", "B", "é", "x1", "Ünd", "the"]

    def text(n, gap=" "):
        return gap.join(rng.choice(vocabulary[: rng.integers(1, 7)], n)) if n else ""

    items = [(k, text(int(n), ", ")) for k, n in enumerate(rng.integers(0, 40, 25))]
    items += [(7, "the answer is four"), (None, "only this"), (90, None), (91, " .. "), (3, items[3][1]), (92, "a b c")]
    docs = [text(int(n)) for n in rng.integers(0, 60, 60)]
    for k in range(40):
        item = items[k % 25][1]
        start = int(rng.integers(0, 20))
        docs.append(f"{text(5)} -- {item[start * 3 : start * 3 + 60].upper()}! {text(4)}")
    return items, [*docs, None, "", "...", "The answer: is FOUR", "only\nthis", "a b C", "theanswer is four", items[5][1] * 3]


def test_hits_equal_a_search_for_every_window(spark):
    items, texts = made_up()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, texts[0], "x", "y")],
                                 "doc_id bigint, text string, items string, row string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for most in (1 << 20, 300):
        found = contamination(docs, benchmark, most).collect()
        assert len(found) == len(texts) + 1
        for row in found:
            text = texts[row.doc_id or 0] or ""
            n, hit, names = plain(text, items)
            assert (row.n_words, row["items"]) == (n, names)
            assert {k for r in row.runs for k in range(r["first"], r["last"] + 1)} == hit
            for r in row.runs:
                assert words(text[r.start : r.end]) == words(text)[r["first"] : r["last"] + 1]
                assert WORD.match(text[r.start]) and WORD.match(text[r.end - 1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, doc_id bigint, text string")
    one = spark.createDataFrame([(1, 1, "some words")], "item_id bigint, doc_id bigint, text string")
    assert contamination(none, one).count() == 0
    row = contamination(one, none).first()
    assert (row.n_words, row.runs, row["items"]) == (2, [], [])


def test_figures_of_a_document(spark, scratch):
    text = " ".join(f"w{i}" for i in range(30))
    spark.createDataFrame([(1, f"So: {text}."), (2, "clean")], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(5, text), (10, text[:80])], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in document_contamination(spark, scratch).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].n_items, found[1].contaminated) == (31, 30, 2, True)
    assert found[1].spans[0].start == 4 and (found[2].n_hit, found[2].n_items, found[2].contaminated) == (0, 0, False)
