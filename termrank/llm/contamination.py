"""Benchmark contamination: passages of test questions and answers inside documents.

Texts are normalised to lower-case words. Ten consecutive words of an item form a window, and every
document word inside an occurrence of a window is hit. An item of fewer words is one window.

One Aho-Corasick automaton holds the items, cut into blocks of five words. Every window contains a
whole block, so one scan of a text finds the places where a window can be. From there the match is
extended word by word in both directions and counts if it is as long as a window. Blocks take a tenth
of the memory that all windows would. Matches are mapped back to places in the original text.

The items are broadcast. A benchmark larger than ``MOST_BYTES`` is dealt over several automata, and the
documents are scanned once with each.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.columns import staged, whole_text
from termrank.sources.tables import table

WINDOW = 10
BLOCK = 5
#: Most bytes of item text in one automaton; it takes about 60 times as much memory.
MOST_BYTES = 4 << 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: For every byte the one it counts as: letters in lower case, digits and non-ASCII as they are, others as a space.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

RUNS = "array<struct<first:int,last:int,start:int,end:int>>"


def normal_words(text: str) -> list[bytes]:
    """The words of ``text``, A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Scanner:
    """Finds the windows of ``items`` (name, text) in texts."""

    def __init__(self, items: list[tuple[str, str]]) -> None:
        self.items = [(name, normal_words(text)) for name, text in items]
        self.blocks = ahocorasick.Automaton()
        for item, (_, words) in enumerate(self.items):
            size = BLOCK if len(words) >= WINDOW else len(words)
            for at in range(0, len(words) - size + 1, size) if words else ():
                block = self._line(words[at : at + size])
                if block not in self.blocks:
                    self.blocks.add_word(block, (size, []))
                self.blocks.get(block)[1].append((item, at))
        if self.blocks:
            self.blocks.make_automaton()

    @staticmethod
    def _line(words: list[bytes]) -> str:
        # One character for each byte, so that texts are equal exactly when their bytes are.
        return f" {b' '.join(words).decode('latin-1')} "

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, int, int]], list[str]]:
        """The number of words, the runs of hit words, and the names of the items found.

        A run is its first and last word, counted from 0, and its place in ``text``, end exclusive.
        """
        words = normal_words(text)
        if not words or not self.blocks:
            return len(words), [], []
        starts, reached, matches = None, {}, {}
        for end, (size, places) in self.blocks.iter(self._line(words)):
            starts = starts or list(accumulate((len(w) + 1 for w in words), initial=0))
            low = bisect_right(starts, end - 1) - size
            for item, at in places:
                # A match already followed beyond this block is the same match.
                if reached.get((item, low - at), -1) > low:
                    continue
                sought = self.items[item][1]
                first, last = low, low + size
                while first > 0 and first - low + at > 0 and words[first - 1] == sought[first - 1 - low + at]:
                    first -= 1
                while last < len(words) and last - low + at < len(sought) and words[last] == sought[last - low + at]:
                    last += 1
                reached[item, low - at] = last
                if last - first >= min(WINDOW, len(sought)):
                    matches.setdefault((first, last), set()).add(self.items[item][0])
        if not matches:
            return len(words), [], []
        spans = [m.span() for m in WORD.finditer(text)]
        runs = [(a, b, spans[a][0], spans[b][1]) for a, b in joined((a, b - 1) for a, b in matches)]
        return len(words), runs, sorted(set().union(*matches.values()))


def joined(runs) -> list[tuple[int, int]]:
    """(first, last) runs of words in order, with those that share a word or touch made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


@lru_cache(maxsize=1)
def _scanner(items: Broadcast) -> Scanner:
    """The automaton of ``items``, built once in a worker process."""
    return Scanner(items.value)


def _scan_with(items: Broadcast):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = _scanner(items)
        for batch in batches:
            found = [scanner.scan(text) for text in batch.pop("text")]
            yield batch.assign(n_words=[f[0] for f in found], runs=[f[1] for f in found], items=[f[2] for f in found])

    return scan


def _item_sets(benchmark: DataFrame, most: int) -> list[Broadcast]:
    """The items of ``benchmark``, broadcast in sets of about ``most`` bytes."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), whole_text().alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = max(1, math.ceil(size / most))
    dealt = items.withColumn("set", F.pmod(F.xxhash64("name", "text"), F.lit(sets)))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast([(r.name, r.text) for r in dealt.where(F.col("set") == k).select(F.col("name"), "text").collect()])
            for k in range(sets)]


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        merged = []
        for runs in batch["runs"]:
            start, end = {r["first"]: r["start"] for r in runs}, {r["last"]: r["end"] for r in runs}
            merged.append([(a, b, start[a], end[b]) for a, b in joined((r["first"], r["last"]) for r in runs)])
        yield batch.assign(runs=merged)


def contamination(docs: DataFrame, benchmark: DataFrame, most: int = MOST_BYTES) -> DataFrame:
    """doc_id, n_words, ``runs`` of hit words and ``items`` found, for every row of ``docs``.

    ``runs`` holds first and last word and the place in the text. ``items`` are the distinct item_ids as
    sorted strings; a null item_id is an empty string. Null texts have no words. Repeated rows of
    either table change nothing but the number of rows; other columns are not read.
    """
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    texts = docs.select("doc_id", whole_text().alias("text"))
    sets = _item_sets(benchmark, most)
    if len(sets) == 1:
        return texts.mapInPandas(_scan_with(sets[0]), f"{key}, n_words bigint, runs {RUNS}, items array<string>")
    rows = staged(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    scans = [rows.mapInPandas(_scan_with(s), f"{key}, row bigint, n_words bigint, runs {RUNS}, items array<string>") for s in sets]
    together = reduce(DataFrame.unionByName, scans).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("runs")).alias("runs"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("row")
    return together.mapInPandas(_merge, together.schema)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every text of ``documents`` stands in items of ``benchmark``, and in which."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"),
        F.transform("runs", lambda r: F.struct(r["start"], r["end"])).alias("spans"),
    )
