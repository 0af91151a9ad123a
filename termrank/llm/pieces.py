"""SentencePiece encoding and decoding with a suffix array.

A batch's distinct text parts are laid end to end and their suffixes sorted. A binary search finds
each vocabulary piece's occurrences, which are edges from one text position to another. The edges are
relaxed by position: an edge is taken if its piece can follow the piece that ends where it starts.

For byte-pair models, two pieces can be neighbours if no merge across their border would have come
before the merges that formed them. Exactly one edge into each position passes, so the last one leads
back through the encoding that merging step by step would give. Characters without a piece become bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.columns import groups, whole_text
from termrank.sources.tables import table

SPACE = "▁"
#: A worker forgets encoded parts once it holds more than this many.
KNOWN_PARTS = 250_000
#: Texts are encoded in groups of about this many characters.
GROUP = 1_000_000


def piece_file(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def first_at_least(values: np.ndarray, low: np.ndarray, high: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """For each sought number, the first place of its range low..high, where ``values`` rise, that is not below it."""
    low, high = low.copy(), high.copy()
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        below = values[middle] < sought[todo]
        low[todo[below]] = middle[below] + 1
        high[todo[~below]] = middle[~below]
        todo = todo[low[todo] < high[todo]]
    return low


class Pieces:
    """A byte-pair vocabulary, with what is needed to tell which pieces can be neighbours."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.names = [model.id_to_piece(i) for i in range(self.size)]
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(self.size) if model.is_byte(i)}
        plain = [i for i in range(self.size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {self.names[i]: i for i in plain}
        # Rank 0 is that of characters, which no merge forms; better scores merge earlier.
        self.rank = np.zeros(self.size + 1, np.int64)
        for rank, i in enumerate(sorted((i for i in plain if len(self.names[i]) > 1), key=lambda i: -model.get_score(i)), 1):
            self.rank[i] = rank
        merges = {(ids[p[:k]], ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.left, self.right = np.arange(self.size + 1), np.arange(self.size + 1)
        whole = []
        for piece, i in ids.items():
            parts = [ids.get(c, -1) for c in piece]
            while len(parts) > 1 and -1 not in parts:
                found = [(self.rank[merges[pair]], k) for k, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
                if not found:
                    break
                k = min(found)[1]
                self.left[i], self.right[i] = parts[k], parts[k + 1]
                parts[k : k + 2] = [merges[parts[k], parts[k + 1]]]
            if parts == [i]:
                whole.append(i)
        keys = np.array([a * self.size + b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.int64(1 << 62))
        self.merged = np.append(self.rank[np.array(list(merges.values()))][order], 0)
        self.usable = np.array(whole)
        self.length = np.array([len(name) for name in self.names])
        self.longest = int(self.length[self.usable].max())
        #: The code points of the usable pieces, a row each, filled up with zeros.
        self.spelling = np.array([[ord(c) for c in self.names[i].ljust(self.longest, "\0")] for i in whole], np.int32)
        # Two characters that are neighbours in no piece are never merged: texts are cut between them.
        letters = sorted({c for p in ids if len(p) > 1 for c in p})
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for p in ids:
            row = self.letter[[ord(c) for c in p]]
            self.joined[row[:-1], row[1:]] = True
        self.known: dict[str, int] = {}
        self.codes: list[np.ndarray] = []

    def neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``b`` can follow piece ``a``. Undoes the later merge of the two step by step."""
        good = np.ones(len(a), bool)
        todo = np.arange(len(a))
        limit = np.full(len(a), 1 << 40)
        while len(todo):
            key = a * self.size + b
            at = np.searchsorted(self.keys, key)
            broken = (self.keys[at] == key) & (self.merged[at] < limit)
            good[todo[broken]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~broken & ((rank_a > 0) | (rank_b > 0))
            undo_a = rank_a > rank_b
            # Of equal merges the left one comes first.
            limit = np.where(undo_a, rank_a, rank_b + 1)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            todo = todo[go]
        return good

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every occurrence of every piece in ``text``, an array of code points.

        Suffixes and pieces are compared as numbers that hold several characters each. All pieces are
        searched for at once, one such number after the other.
        """
        letters, codes = np.unique(text, return_inverse=True)
        width = int(len(letters) + 1).bit_length()
        per, n = 62 // width, len(text)
        code = np.zeros(0x110000, np.int64)
        code[letters] = np.arange(1, len(letters) + 1)
        spelled = np.where(self.spelling > 0, code[self.spelling], -1)
        present = np.flatnonzero((spelled != 0).all(axis=1))
        piece, spelled = self.usable[present], np.maximum(spelled[present], 0)
        length = self.length[piece]
        padded = np.append(codes + 1, np.zeros(self.longest + per, np.int64))
        words, sought = [], []
        for first in range(0, self.longest, per):
            word, part = np.zeros(n, np.int64), np.zeros(len(piece), np.int64)
            for k in range(first, first + per):
                word = (word << width) | padded[k : k + n]
                part = (part << width) | (spelled[:, k] if k < self.longest else 0)
            words.append(word)
            sought.append(part)
        suffixes = np.lexsort(words[::-1])
        low, high = np.zeros(len(piece), np.int64), np.full(len(piece), n)
        for first, word, part in zip(range(0, self.longest, per), words, sought):
            reached = np.flatnonzero((length > first) & (low < high))
            free = np.int64(1) << (width * np.maximum(first + per - length[reached], 0))
            word, part = word[suffixes], part[reached]
            start = first_at_least(word, low[reached], high[reached], part)
            high[reached] = first_at_least(word, start, high[reached], part + free)
            low[reached] = start
        count = high - low
        total = np.cumsum(count)
        return suffixes[np.repeat(high - total, count) + np.arange(count.sum())], np.repeat(piece, count)

    def encode_parts(self, parts: list[str]) -> list[np.ndarray]:
        """The pieces of each part."""
        lengths = np.array([len(p) for p in parts])
        text = np.frombuffer("".join(p + "\0" for p in parts).encode("utf-32-le"), np.uint32)
        begin = np.cumsum(lengths + 1) - lengths - 1
        offset = np.arange(len(text)) - np.repeat(begin, lengths + 1)
        start, piece = self.edges(text)
        size = self.length[piece]
        # A character without a piece of its own is an edge too; it merges with nothing.
        single = np.zeros(len(text), bool)
        single[start[size == 1]] = True
        bare = np.flatnonzero(~single)
        start, piece = np.append(start, bare), np.append(piece, np.full(len(bare), self.size))
        end = start + np.append(size, np.ones(len(bare), np.int64))
        order = np.argsort(offset[end - 1], kind="stable")
        start, piece, end = start[order], piece[order], end[order]
        steps = np.flatnonzero(np.diff(offset[end - 1])) + 1
        last = np.full(len(text) + 1, -1)
        back = np.zeros(len(text) + 1, np.int64)
        for s, p, e in zip(np.split(start, steps), np.split(piece, steps), np.split(end, steps)):
            before = last[s]
            first = offset[s] == 0
            free = first | (((before == self.size) | (p == self.size)) & (before >= 0))
            test = np.flatnonzero(~free & (before >= 0))
            free[test[self.neighbours(before[test], p[test])]] = True
            last[e[free]], back[e[free]] = p[free], s[free]
        out: list[list[int]] = [[] for _ in parts]
        owner, at = np.flatnonzero(lengths), (begin + lengths)[lengths > 0]
        taken = []
        while len(owner):
            taken.append((owner, last[at], at))
            at = back[at]
            more = at > begin[owner]
            owner, at = owner[more], at[more]
        if not taken:
            return [np.zeros(0, np.int32) for _ in parts]
        owner, ids, at = (np.concatenate(x) for x in zip(*taken))
        order = np.lexsort((at, owner))
        ids, at = ids[order], at[order]
        counts = np.bincount(owner, minlength=len(parts))
        out = np.split(ids.astype(np.int32), np.cumsum(counts)[:-1])
        for k in np.unique(owner[order][ids == self.size]):
            ends = np.split(at, np.cumsum(counts)[:-1])[k] if len(parts) < 64 else at[counts[:k].sum() : counts[: k + 1].sum()]
            out[k] = np.array([i for p, e in zip(out[k], ends) for i in (
                [self.bytes[b] for b in chr(text[e - 1]).encode()] if p == self.size else [p])], np.int32)
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and each text's number of ids."""
        if len(self.codes) > KNOWN_PARTS:
            self.known.clear()
            self.codes.clear()
        joined = "\0".join(SPACE + t.replace(" ", SPACE) if t else "" for t in texts)
        letters = self.letter[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        lengths = np.array([len(t) + (len(t) > 0) for t in texts])
        begin = np.cumsum(lengths + 1) - lengths - 1
        cut = np.ones(len(joined) + 1, bool)
        cut[1:-1] = ~self.joined[letters[:-1], letters[1:]]
        cut[begin] = cut[begin + lengths] = True
        cuts = np.flatnonzero(cut)
        bounds = cuts.tolist()
        parts = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
        new = [p for p in dict.fromkeys(parts) if p not in self.known]
        for p, ids in zip(new, self.encode_parts(new)) if new else ():
            self.known[p] = len(self.codes)
            self.codes.append(ids)
        # The separators between texts are parts of their own and are left out.
        start = cuts[:-1]
        inside = np.ones(len(parts), bool)
        inside[np.searchsorted(start, (begin + lengths)[:-1])] = False
        used = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))[inside]
        present = np.bincount(used, minlength=len(self.codes)) > 0
        arrays = [self.codes[i] for i in np.flatnonzero(present)]
        used = (np.cumsum(present) - 1)[used]
        sizes = np.array([len(x) for x in arrays], np.int64)
        pool = np.concatenate(arrays) if arrays else np.zeros(0, np.int32)
        at, n = (np.cumsum(sizes) - sizes)[used], sizes[used]
        total = np.cumsum(n)
        flat = pool[np.repeat(at - (total - n), n) + np.arange(n.sum())]
        owner = np.searchsorted(begin, start[inside], side="right") - 1
        return flat, np.bincount(owner, n, len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> list[bytes]:
    """What each piece stands for. Decoding needs no more, which keeps its workers small."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.encode() for i, name in enumerate(names)]


def decoded(ids: list[int], names: list[bytes]) -> str:
    """The text that has these ids."""
    return b"".join(map(names.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def encoded(batches: Iterator[pd.Series], path: str) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """The texts in groups of bounded size, each with its texts' ids."""
    vocabulary = pieces(path)
    for texts in batches:
        for group in groups(texts.tolist(), GROUP):
            ids, counts = vocabulary.encode(group)
            yield group, np.split(ids, np.cumsum(counts)[:-1])


def with_pieces(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the text's piece ids; null counts as empty and has none."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for _, found in encoded(batches, path):
            yield pd.Series(found, dtype=object)

    return docs.withColumn("ids", encode(whole_text(text)))


def with_decoded(docs: DataFrame, path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text that has these ids; null ids give null."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        names = piece_bytes(path)
        return values.map(lambda x: None if x is None else decoded(x, names))

    return docs.withColumn(name, decode(F.col(ids)))


def with_checked_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids`` and ``restored``, whether the ids decode to the same text.

    One worker does both, so the ids are not sent to a second one.
    """

    @F.pandas_udf("ids array<int>, restored boolean")
    def check(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = piece_bytes(path)
        for texts, found in encoded(batches, path):
            yield pd.DataFrame({"ids": found, "restored": [decoded(ids.tolist(), names) == text for ids, text in zip(found, texts)]})

    return docs.withColumn("_pieces", check(whole_text())).select(*docs.columns, "_pieces.ids", "_pieces.restored")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every whole text of ``documents``, and whether they decode to the same text."""
    docs = with_checked_pieces(table(spark, folder, "documents").select("doc_id", "text"), piece_file())
    return docs.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_ids"), "restored")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with ``ids`` in addition; an ``ids`` column that is there already is replaced."""
    return with_pieces(docs, piece_file())
