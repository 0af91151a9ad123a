"""Toxicity scores that see through disguised spelling.

Writers hide words with look-alike digits and signs (``1d10t``), spaces (``i d i o t``) and repeated
letters (``iddiiiot``). Each such word is a noisy channel's output: a lattice holds the letters that
every character may stand for, and the Viterbi path under a character language model restores the
word. Gaps between single letters are part of the lattice, which drops them or keeps them as word borders.
The model's counts come from every document. The text as written is kept beside the restored words, so
that a word with a rightful double letter still counts as itself.

A restored text is scored by the telling word beginnings it contains. These are learned from labelled
documents: the beginning that covers most toxic documents is taken first, then the one that covers most
of the rest, so that the other words of a much-copied toxic text tell nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.columns import staged, whole_text
from termrank.llm.language import held_out
from termrank.sources.tables import table

#: Letters that digits and signs stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "€": "e",
}
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäçèéêëíîïñóôõöùúûü"
#: Labelled documents used to learn weights: at most this many of either label.
SAMPLE = 5_000
#: A beginning must be this precise, and explain this many toxic documents and this share of them.
LEAST_PRECISION, LEAST_DOCS, LEAST_SHARE = 0.9, 3, 0.003
PREFIXES = (4, 5, 6)
TOXIC_AT = 0.7

_INDEX = np.zeros(0x110000, np.uint8)
_INDEX[[ord(c) for c in LETTERS]] = np.arange(1, len(LETTERS) + 1)
_SIZE = len(LETTERS) + 1
_SIGNS = "@$!|+*€"
_GAP = r"[\s._,/-]"
#: Three or more single characters with gaps between them.
_SPACED = re.compile(rf"(?<![^\s._,/-])(?:[^\W_]|[{_SIGNS}])(?:{_GAP}+(?:[^\W_]|[{_SIGNS}])(?![^\s._,/-])){{2,}}")
_RUN = re.compile(r"(.)\1*", re.S)
_STEP = re.compile(rf"({_GAP})+|(.)", re.S)
_WORD = re.compile(r"\S+")
_LETTER = re.compile(r"[^\W\d_]")
_DISGUISED = re.compile(rf"[0-9{_SIGNS}]|([^\W\d_])\1")


def _trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(_SIZE**3, np.int64)
    for batch in batches:
        for text in batch["text"]:
            x = _INDEX[np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)].astype(np.int32)
            np.add.at(total, (x[:-2] * _SIZE + x[1:-1]) * _SIZE + x[2:], 1)
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"trigram": seen, "n": total[seen]})


def character_model(docs: DataFrame) -> np.ndarray:
    """log p(c | a, b) for every three characters, from all texts of ``docs``; all but letters are one."""
    counts = docs.select(whole_text().alias("text")).mapInPandas(_trigrams, "trigram bigint, n bigint")
    table = np.full(_SIZE**3, 0.01)
    for trigram, n in counts.groupBy("trigram").agg(F.sum("n")).collect():
        table[trigram] += n
    table = table.reshape(_SIZE, _SIZE, _SIZE)
    return np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)


def restore(word: str, model: np.ndarray, spaced: bool = False) -> str:
    """The most likely letters behind a disguised word, by Viterbi over its lattice.

    A run of one letter may stand for one or two of it; signs at the word's ends may stand for nothing.
    In a ``spaced`` word every gap is either dropped or a border between words.
    """
    if spaced:
        runs = [(" " if m.group(1) else m.group(), 1) for m in _STEP.finditer(word.lower())]
    else:
        runs = [(m.group(1), len(m.group())) for m in _RUN.finditer(word.lower())]
    # A path's text is a chain of its parts, the last one first.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for k, (char, length) in enumerate(runs):
        options = [char * n for n in ((1, 2) if length > 1 else (1,))] if _INDEX[ord(char)] else list(LOOKALIKES.get(char, char))
        if spaced and char == " " or not _INDEX[ord(char)] and k in (0, len(runs) - 1) and char in "!*$@+|":
            options.append("")
        new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in paths.items():
            for option in options:
                x, y, s = a, b, score
                for c in option:
                    z = int(_INDEX[ord(c)])
                    s += float(model[x, y, z])
                    x, y = y, z
                if (x, y) not in new or s > new[x, y][0]:
                    new[x, y] = s, (text, option)
        paths = new
    chain = max(((score + float(model[a, b, 0]), text) for (a, b), (score, text) in paths.items()), key=lambda p: p[0])[1]
    parts = []
    while chain:
        chain, part = chain
        parts.append(part)
    return "".join(reversed(parts))


def restored(text: str, model: np.ndarray, known: dict[str, str]) -> str:
    """``text`` in lower case, followed by what its spaced-out and disguised words stand for."""
    text = text.lower()

    def plain(word: str, spaced: bool) -> str:
        if word not in known:
            if len(known) > 200_000:
                known.clear()
            known[word] = restore(word, model, spaced)
        return known[word]

    found = [plain(m.group(), True) for m in _SPACED.finditer(text) if _LETTER.search(m.group())]
    if _DISGUISED.search(text):
        found += (plain(w, False) for w in dict.fromkeys(_WORD.findall(text)) if _DISGUISED.search(w) and _LETTER.search(w))
    return "\n".join([text, *found])


def beginnings(text: str) -> set[str]:
    """The words of a text, and their first letters followed by ``*``."""
    words = set(re.findall(r"[^\W\d_]+", text))
    return words.union(*({w[:k] + "*" for w in words if len(w) >= k} for k in PREFIXES))


def learn(docs: DataFrame, labels: DataFrame, model: np.ndarray, sample: int = SAMPLE) -> tuple[dict[str, float], float]:
    """The precision of each telling word beginning, and the share of toxic texts that have none.

    ``labels`` are used up to ``sample`` documents of either kind, those with the lowest hashes.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = lambda label: known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = F.broadcast(pick(0).unionByName(pick(1)).withColumnRenamed("doc_id", "_id"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: dict[str, str] = {}
        for batch in batches:
            found = [sorted(beginnings(restored(t, shared.value, done))) for t in batch["text"]]
            yield pd.DataFrame({"text": batch["text"].map(hash), "toxic": batch["toxic"], "words": found})

    rows = staged(
        docs.join(chosen, F.col("doc_id") == F.col("_id")).select(whole_text().alias("text"), "toxic").distinct()
        .mapInPandas(present, "text bigint, toxic int, words array<string>"), "word-beginnings",
    )
    size, bad = rows.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    least = max(LEAST_DOCS, LEAST_SHARE * bad)
    words = rows.select("text", "toxic", F.explode("words").alias("word"))
    telling = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("toxic").alias("all")).where(
        (F.col("bad") >= least) & (F.col("bad") >= LEAST_PRECISION * F.col("all")))
    pairs = words.where("toxic = 1").join(telling, "word").select("word", "text", "bad", "all").toPandas()
    covers = {w: (set(g["text"]), int(g["bad"].iloc[0]), int(g["all"].iloc[0])) for w, g in pairs.groupby("word")}
    weights, left = {}, bad
    while covers:
        best = max(covers, key=lambda w: (len(covers[w][0]), len(w), w))
        texts, hits, total = covers.pop(best)
        if len(texts) < least:
            break
        weights[best], left = (hits + 0.5) / (total + 1), left - len(texts)
        covers = {w: (rest, h, n) for w, (t, h, n) in covers.items() if len(rest := t - texts) >= least}
    return weights, (max(left, 0) + 0.5) / (size - bad + max(left, 0) + 1)


def with_toxicity(docs: DataFrame, model: np.ndarray, weights: dict[str, float], rest: float) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is toxic given the telling beginnings in it."""
    shared = docs.sparkSession.sparkContext.broadcast((model, weights))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model, weights = shared.value
        done: dict[str, str] = {}
        ends = [re.escape(w[:-1]) if w[-1] == "*" else re.escape(w) + r"(?![^\W\d_])" for w in sorted(weights, key=len, reverse=True)]
        find = re.compile(r"(?<![^\W\d_])(?:" + "|".join(ends or ["(?!)"]) + ")").findall
        clean = lambda text: math.prod(1 - weights.get(w, weights.get(w + "*", 0)) for w in set(find(restored(text, model, done))))
        return pd.Series([1 - (1 - rest) * clean(t) for t in texts], index=texts.index, dtype=float)

    return docs.withColumn("score", score(whole_text()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every whole text of ``documents``, learned from rows that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    apart = held_out(3, 1)
    model = character_model(docs)
    weights, rest = learn(docs.where(~apart), table(spark, folder, "labels"), model)
    scored = with_toxicity(docs.withColumn("held_out", apart), model, weights, rest).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))
