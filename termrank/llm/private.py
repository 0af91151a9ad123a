"""Personal data, and the words that give it away.

Addresses, card and phone numbers are found by their form. Other words can disclose them too: a name
that keeps appearing beside one phone number tells whose it is. How much a word reveals is estimated
from the corpus: the mutual information of word and entity, as a share of the entity's information.
A word that reveals nearly everything is removed, one that reveals much is replaced by its kind.

A word is counted over whole texts, however far it stands from the entity, and a telling word is taken out
of every text that holds it. Copies count once, near copies too, so that the words of a much-copied text
don't look telling.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.columns import staged, whole_text
from termrank.llm.near import near_classes
from termrank.sources.tables import table

KINDS = ("email", "ip", "card", "phone", "term")
#: Share of an entity's information from which a word is replaced by its kind, or removed.
REPLACE_AT, REMOVE_AT = 0.8, 0.95
#: A word must share this many different texts with an entity.
LEAST_TEXTS = 2
#: Bits of the table that tells which words are worth looking up, and of each of its parts.
SLOTS, PART = 1 << 27, 1 << 15

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
_TERM = re.compile(r"[^\W_]{3,}")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the personal data in ``text``, by start and kind; kinds may overlap."""
    found, last, floor = [], 0, 0
    for at in _DOMAIN.finditer(text):
        # The local part reaches back to the nearest other character, or to the match before.
        start = at.start()
        while start > last and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        if start < at.start():
            found.append((start, 0, at.end()))
            last = at.end()
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m.group())
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _named(text: str, spans: list[tuple[int, int, int]]) -> list[int]:
    """One hash for each different entity of ``text``, the same however it is written."""
    return sorted({_hash(f"{k}:{text[s:e].lower() if k < 2 else _DIGITS.sub('', text[s:e])}") for s, k, e in spans})


def _terms(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """The words of ``text`` that are not part of an entity."""
    at, covered = 0, 0
    for m in _TERM.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            covered = max(covered, spans[at][2])
            at += 1
        if m.start() >= covered:
            yield m


def _with_entities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts that hold entities, with these and all their other words."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            if spans := entities(text):
                rows.append((_hash(text), text, _named(text, spans), sorted({m.group().lower() for m in _terms(text, spans)})))
        yield pd.DataFrame(rows, columns=["id", "text", "entities", "terms"])


SPAN = "struct<start: int, kind: int, end: int>"
TERM = "struct<term: string, start: int, end: int>"


def _share(n_both, n_entity, n_term, n_texts):
    """The mutual information of word and entity, as a share of the entity's information."""
    n = F.greatest(n_texts, F.lit(2)).cast("double")
    information = F.log2(n / F.least(n_entity, n / 2))
    return F.log2(n_both * n / (n_entity * F.greatest(n_term, n_both))) / information


def suspects(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(n_entity, term, n_both) of the words that may disclose an entity, and (id, copy_of) of near copies.

    Entities that stand in the same texts are counted together. A word that is too common already among
    the texts with entities is left out, since counting all texts can only lower its share.
    """
    found = docs.select(whole_text().alias("text")).mapInPandas(_with_entities, "id bigint, text string, entities array<bigint>, terms array<string>")
    texts = staged(found.dropDuplicates(["id"]), "entity-texts")
    owned = texts.select("id", F.explode("entities").alias("entity"))
    often = owned.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_TEXTS).select("entity")
    owned = staged(owned.join(often, "entity"), "recurring-entities")
    shared = texts.join(owned.select("id").distinct(), "id", "left_semi")
    classes = near_classes(shared.select(F.col("id").alias("doc_id"), "text"))
    copies = staged(classes.select(F.col("doc_id").alias("id"), F.col("class_id").alias("copy_of")), "copies")
    once = F.coalesce("copy_of", "id").alias("once")
    words = texts.select("id", F.explode("terms").alias("term")).join(copies, "id", "left").select(once, "term").distinct()
    counts = words.groupBy("term").agg(F.count(F.lit(1)).alias("n_least")).where(F.col("n_least") >= LEAST_TEXTS)
    words = staged(words.join(counts, "term"), "recurring-words")
    holders = owned.join(copies, "id", "left").select("entity", once).distinct()
    sizes = holders.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_entity"), F.sum(F.xxhash64("once").cast("decimal(20, 0)")).alias("group"))
    groups = holders.join(sizes.where(F.col("n_entity") >= LEAST_TEXTS), "entity").select("once", "group", "n_entity").distinct()
    return staged(_telling_pairs(groups, words, docs.count()), "suspects"), copies


def _telling_pairs(groups: DataFrame, words: DataFrame, n_texts: int) -> DataFrame:
    """(n_entity, term, n_both) of the words that share enough texts with a group of entities and may disclose it.

    ``groups`` is (once, group, n_entity) and ``words`` (once, term, n_least). A word must share two texts with
    a group, so one of them is not the group's longest. Only the words of the others are paired with the
    group, and then looked up in the longest: a directory of many entities is never paired with all its words.
    """
    lengths = words.groupBy("once").agg(F.count(F.lit(1)).alias("length"))
    sized = groups.join(lengths, "once")
    longest = staged(sized.groupBy("group", "n_entity").agg(F.max(F.struct("length", "once"))["once"].alias("longest")), "longest-texts")
    others = groups.join(longest, ["group", "n_entity"]).where("once <> longest")
    # No word can reach the share if it is too common for even n_both = n_entity.
    possible = _share(F.col("n_entity"), F.col("n_entity"), F.col("n_least"), F.lit(n_texts)) >= REPLACE_AT
    paired = others.join(words, "once").where(possible).groupBy("group", "n_entity", "longest", "term", "n_least").agg(F.count(F.lit(1)).alias("n_others"))
    there = words.select(F.col("once").alias("longest"), "term", F.lit(1).alias("there"))
    both = paired.join(there, ["longest", "term"], "left").withColumn("n_both", F.col("n_others") + F.coalesce("there", F.lit(0)))
    share = _share(F.col("n_both"), F.col("n_entity"), F.col("n_least"), F.lit(n_texts))
    return both.where((F.col("n_both") >= LEAST_TEXTS) & (share >= REPLACE_AT)).select("n_entity", "term", "n_both").distinct()


def _slots(terms: DataFrame) -> bytes:
    """A bit for each hash of a word in ``terms``; its size does not depend on their number."""
    slot = F.crc32(F.encode("term", "UTF-8")) % SLOTS + 1
    parts = terms.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((SLOTS // PART, PART // 8), np.uint8)
    for part, bits in parts.collect():
        table[part - 1] = np.frombuffer(bits, np.uint8)
    return table.tobytes()


def find_private(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``spans`` (personal data) and ``telling`` (disclosing words).

    Null texts are empty. Every row stands for itself, repeated or not.
    """
    pairs, copies = suspects(docs)
    slots = docs.sparkSession.sparkContext.broadcast(_slots(pairs))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = slots.value

        @lru_cache(1 << 17)
        def suspect(word: str) -> bool:
            slot = zlib.crc32(word.lower().encode()) % SLOTS
            return bool(table[slot >> 3] >> (slot & 7) & 1)

        for batch in batches:
            spans, terms = [], []
            for text in batch["text"]:
                base = entities(text)
                asked = set(filter(suspect, set(_TERM.findall(text))))
                places = [m for m in _terms(text, base) if m.group() in asked] if asked else []
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in base])
                terms.append([{"term": m.group().lower(), "start": m.start(), "end": m.end()} for m in places])
            yield pd.DataFrame({"kept": batch["kept"], "id": batch["text"].map(_hash), "spans": spans, "terms": terms})

    rows = docs.select(F.struct(*keep).alias("kept"), whole_text().alias("text"))
    packed = rows.select(F.to_json("kept", {"ignoreNullFields": "false"}).alias("kept"), "text")
    found = packed.mapInPandas(scan, f"kept string, id bigint, spans array<{SPAN}>, terms array<{TERM}>")
    found = staged(found.select(F.monotonically_increasing_id().alias("row"), "id", F.from_json("kept", rows.schema["kept"].dataType).alias("kept"), "spans", "terms"), "entities")
    places = found.select("row", "id", F.explode("terms").alias("t")).select("row", "id", "t.*")
    once = places.select("id", "term").distinct().join(copies, "id", "left").select("term", F.coalesce("copy_of", "id").alias("once")).distinct()
    common = once.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    n_texts = found.select("id").distinct().count()
    share = _share(F.col("n_both"), F.col("n_entity"), F.col("n_term"), F.lit(n_texts)).alias("share")
    telling = staged(pairs.join(common, "term").select("term", share).where(F.col("share") >= REPLACE_AT)
                     .groupBy("term").agg(F.max("share").alias("share")), "telling-terms")
    by_row = places.join(telling, "term").groupBy("row").agg(F.collect_list(F.struct("start", F.lit(4).alias("kind"), "end", "share")).alias("telling"))
    return found.join(by_row, "row", "left").select("kept.*", "spans", F.coalesce("telling", F.array().cast(
        "array<struct<start: int, kind: int, end: int, share: double>>")).alias("telling"))


def redact(text: str, spans: list, telling: list) -> str:
    """``text`` with personal data and telling words replaced by their kind, or removed."""
    marks = [(s["start"], s["end"], f"<{KINDS[s['kind']]}>") for s in spans]
    for t in telling:
        kind = "<number>" if text[t["start"] : t["end"]].isdigit() else "<word>"
        marks.append((t["start"], t["end"], "" if t["share"] >= REMOVE_AT else kind))
    out, at = [], 0
    for start, end, new in sorted(marks):
        if start >= at:
            out += text[at:start], new
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and the words that disclose it taken out of ``text``."""
    clean = F.pandas_udf(lambda t, s, w: pd.Series(list(map(redact, t, s, w)), index=t.index, dtype=object), "string")
    found = find_private(docs, docs.columns)
    return found.withColumn("text", F.when(F.col("text").isNotNull(), clean(whole_text(), "spans", "telling"))).select(*docs.columns)


def _digest(spans):
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]))
    return F.array_join(named, ",")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data and disclosing words in every whole text of ``documents``."""
    found = find_private(table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    words = F.transform("telling", lambda t: F.struct(t["start"], t["kind"], t["end"]))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{KINDS[k]}")
    return found.select(
        "doc_id", *map(count, range(4)), F.sha2(_digest(F.col("spans")), 256).alias("base_sha256"),
        _digest(F.array_sort(F.concat("spans", words))).alias("spans"), F.size("telling").cast("bigint").alias("n_term"))
