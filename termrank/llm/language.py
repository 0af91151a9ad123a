"""Language identification by cross-parsing.

For every language a suffix automaton holds sample text. A document is cut into phrases, each the
longest that occurs somewhere in the sample. Text in the sample's language needs few, long phrases.
The language with the fewest bits per character, phrases * log2(sample length) / characters, wins.

All automata are merged into one transition table and all texts of a batch are walked side by side,
one character a step. Long texts are walked in pieces; a phrase ends where a piece does.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.columns import groups, whole_text
from termrank.sources.tables import table

#: Sample size per language: this many documents, and at most this many characters of each and in all.
SAMPLE_DOCS, SAMPLE_PART, SAMPLE_CHARS = 60, 1_000, 30_000
#: The most frequent characters of the samples have symbols of their own. The next ``DIGITS ** 3`` are spelled
#: with three digits each, which is enough for scripts of thousands of characters; symbol 0 is any other.
SYMBOLS, DIGITS = 64, 16
PIECE = 1024
#: Texts are parsed in groups of about this many characters.
GROUP = 4_000_000
UNDETERMINED = "und"


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a row is kept from training; a row without doc_id is neither trained on nor held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def language_samples(docs: DataFrame) -> dict[str, str]:
    """Sample text for each value of ``lang``, from the documents with the lowest hashes."""
    from termrank.operators.ranking import top_k

    labelled = docs.where("lang is not null and doc_id is not null and length(text) > 0")
    part = F.substring("text", 1, SAMPLE_PART)
    chosen = top_k(labelled.select("lang", "doc_id", part.alias("part")), ["lang"], [F.xxhash64("doc_id"), "part"], SAMPLE_DOCS)
    texts: dict[str, list[str]] = {}
    for lang, part in chosen.orderBy("lang", "position").select("lang", "part").collect():
        texts.setdefault(lang, []).append(part.lower())
    return {lang: "\n".join(parts)[:SAMPLE_CHARS] for lang, parts in texts.items()}


def suffix_automaton(text: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``, and its links."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = links[at]
        if at >= 0:
            target = moves[at][symbol]
            if lengths[target] == lengths[at] + 1:
                links[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                links[target] = links[new] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = links[at]
        last = new
    return moves, links


class CrossParser:
    """Counts the phrases that each language's sample needs for a text."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.langs = [lang for lang, _ in samples]
        self.bits = np.array([np.log2(len(text) + 2) for _, text in samples])
        points, counts = np.unique(np.frombuffer("".join(t for _, t in samples).encode("utf-32-le"), np.uint32), return_counts=True)
        single = SYMBOLS - 2 - DIGITS
        ranked = points[np.argsort(-counts, kind="stable")][: single + DIGITS**3]
        rank = np.arange(len(ranked))
        self.spelling = np.zeros((0x110000, 3), np.uint8)
        self.spelling[ranked[:single], 0] = rank[:single] + 1
        for k, digits in enumerate(np.unravel_index(rank[single:] - single, (DIGITS,) * 3)):
            self.spelling[ranked[single:], k] = digits + single + 1
        tables, self.roots, size = [], [], 0
        for _, text in samples:
            moves, _ = suffix_automaton(self.symbols(text).tolist())
            steps = np.full((len(moves), SYMBOLS), -1, np.int64)
            for state, out in enumerate(moves):
                for symbol, to in out.items():
                    steps[state, symbol] = to
            # Where no phrase goes on, a new one starts from the root; bit 0 of an entry counts it.
            first = np.where(steps[0] >= 0, steps[0], 0)
            new = (steps < 0) | (np.arange(SYMBOLS) == 0)
            tables.append((np.where(new, first, steps) + size) * SYMBOLS * 2 + new)
            self.roots.append(size * SYMBOLS * 2)
            size += len(moves)
        # Padding keeps the state and counts nothing.
        self.table = np.concatenate(tables)
        self.table[:, SYMBOLS - 1] = np.arange(size) * SYMBOLS * 2
        self.table = self.table.astype(np.int32).ravel()

    def symbols(self, text: str) -> np.ndarray:
        spelled = self.spelling[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        return spelled[(spelled > 0) | (np.arange(3) == 0)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text (rows) for each language (columns)."""
        spelled = [self.symbols(t) for t in texts]
        lengths = np.array([len(s) for s in spelled], np.int64)
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        total = np.zeros((len(texts), len(self.langs)), np.int64)
        if not len(owner):
            return total
        grid = np.full(pieces.sum() * PIECE, SYMBOLS - 1, np.uint8)
        at = np.repeat((np.cumsum(pieces) - pieces) * PIECE - (np.cumsum(lengths) - lengths), lengths)
        grid[at + np.arange(lengths.sum())] = np.concatenate(spelled)
        size = np.minimum(PIECE, lengths[owner] - (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]) * PIECE)
        order = np.argsort(-size, kind="stable")
        columns = np.ascontiguousarray(grid.reshape(-1, PIECE)[order].T)
        live = len(order) - np.searchsorted(np.sort(size), np.arange(PIECE), side="right")
        for k, root in enumerate(self.roots):
            state = np.full(len(order), root, np.int32)
            count = np.ones(len(order), np.int32)
            for column, n in zip(columns, live):
                if not n:
                    break
                entry = self.table.take((state[:n] >> 1) + column[:n])
                count[:n] += entry & 1
                state[:n] = entry & -2
            total[:, k] = np.bincount(owner[order], count, len(texts))
        return total

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language and its score: the runner-up's share of the two lowest costs."""
        cost = self.phrases([t.lower() for t in texts]) * self.bits
        ranked = np.sort(cost, axis=1)
        second = ranked[:, min(1, ranked.shape[1] - 1)]
        score = np.where(second > 0, second / np.maximum(second + ranked[:, 0], 1e-9), 0.0)
        known = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        best = [self.langs[i] if ok else UNDETERMINED for i, ok in zip(cost.argmin(axis=1), known)]
        return best, np.where(known, score, 0.0)


@lru_cache(maxsize=2)
def parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(samples)


def with_language(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; texts without a letter are undetermined."""
    shared = tuple(sorted(samples.items()))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        if not shared:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
        best, score = zip(*(parser(shared).predict(group) for group in groups(texts.tolist(), GROUP))) if len(texts) else ([], [[]])
        return pd.DataFrame({"lang_pred": sum(best, []), "score": np.concatenate(score)}, index=texts.index)

    return docs.withColumn("_found", predicted(whole_text(text))).select(*docs.columns, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every whole text of ``documents``, learned from the rows that aren't held out."""
    docs = table(spark, folder, "documents")
    apart = held_out(4, 2)
    samples = language_samples(docs.where(~apart))
    return with_language(docs.select("doc_id", apart.alias("held_out"), "text"), samples).drop("text")
