"""Token counts with a cache of counts by content.

A text's count is stored under the digests of its content and of the tokenizer's file. A run looks
all texts up, encodes each distinct text that the cache lacks once, appends the new counts, and reads
every document's count from the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.columns import groups, whole_text
from termrank.sources.storage import exists
from termrank.sources.tables import fresh_path, shared_folder, table

LIMIT = 512
CACHE = "content binary, tokenizer string, n_tokens bigint"
#: Texts are encoded in groups of about this many characters.
GROUP = 4_000_000
#: A worker forgets the counts of parts once it holds more than this many.
KNOWN_PARTS = 1_000_000


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def counter(path: str):
    """A function from texts to token counts, without begin, end or other added tokens."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    whole = lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]
    return by_parts(whole) if splits_before_spaces(path) else whole


def splits_before_spaces(path: str) -> bool:
    """Whether no token of the tokenizer holds a space after another visible character."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    splitter = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
    )


def by_parts(whole):
    """Counts texts as sums over parts, encoding parts that recur only once.

    Texts are cut only where a token always ends: between a visible character and a blank, between a
    letter or digit and a stop, and after a lone line feed.
    """
    cut = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[.,;:!?])|(?<=\S\n)(?=\S)").split
    blank_then_space = re.compile(r"\s ").search
    words: dict[str, int] = {}
    parts: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        if len(words) + len(parts) > KNOWN_PARTS:
            words.clear()
            parts.clear()
        # Where a space follows a blank, a token may span both; such a text is cut as a whole.
        split = [[text] if blank_then_space(text) else text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text] for text in texts]
        new = {w: cut(w) for w in set().union(*split).difference(words)}
        unknown = list(set().union(*new.values()).difference(parts))
        parts.update(zip(unknown, whole(unknown)))
        words.update((w, sum(map(parts.__getitem__, p))) for w, p in new.items())
        return [sum(map(words.__getitem__, s)) for s in split]

    return count


def _count(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(path)
        for batch in batches:
            n = [k for texts in groups(batch["text"].tolist(), GROUP) for k in count(texts)]
            yield pd.DataFrame({"content": batch["content"], "n_tokens": n})

    return run


def with_token_counts(docs: DataFrame, path: str, cache: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``; null counts as empty.

    ``cache`` is the folder of a table of counts, made if missing; without it the run has its own.
    """
    spark = docs.sparkSession
    cache = cache or fresh_path(spark, "token-counts")
    with open(path, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    digest = F.unhex(F.sha2(whole_text(), 256))
    misses = docs.select(digest.alias("content"), whole_text().alias("text"))
    if exists(spark, cache):
        known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        misses = misses.join(known, "content", "left_anti")
    counts = misses.dropDuplicates(["content"]).mapInPandas(_count(path), "content binary, n_tokens bigint")
    counts.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    stored = (
        spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        .select(F.col("content").alias("_content"), F.col("n_tokens"))
    )
    # Two runs that append at once may both store a text's count.
    return docs.withColumn("_key", digest).join(
        stored.dropDuplicates(["_content"]), F.col("_key") == F.col("_content")).drop("_key", "_content")


def document_tokens(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every whole text of ``documents``, and whether it has more than 512 tokens.

    Unless ``cache`` names another folder, counts are kept in the cluster's shared folder for later runs.
    """
    cache = cache or f"{shared_folder(spark)}/token-counts"
    size = F.octet_length(whole_text()).cast("bigint")
    docs = table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), "text")
    return with_token_counts(docs, tokenizer_file(), cache).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
