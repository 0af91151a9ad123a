"""Token counts and the cache that keeps them between runs."""

from __future__ import annotations

import shutil

import tokenizers

from termrank.llm import tokens

#: Made up for the test: null, blank, repeated and odd texts.
TEXTS = [None, "", "  \n\n x", "a cat sat.", "a cat sat.", "naïve 猫 <|endoftext|>", "word " * 2000]


def test_counts_are_kept_until_the_tokenizer_changes(spark, tmp_path, monkeypatch):
    plain = tokens.tokenizer_file()
    changed = shutil.copy(plain, tmp_path / "changed.json")
    with open(changed, "a", encoding="utf-8") as f:
        f.write("\n")
    folder = str(tmp_path)
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    model = tokenizers.Tokenizer.from_file(plain)
    expected = {i: len(model.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}
    cache = f"{folder}/kept"
    for path, stored in ((plain, 5), (plain, 5), (changed, 10)):
        monkeypatch.setattr(tokens, "tokenizer_file", lambda path=path: str(path))
        found = tokens.document_tokens(spark, folder, cache).collect()
        assert {r.doc_id: r.n_tokens for r in found} == expected
        assert spark.read.parquet(cache).count() == stored


def test_runs_share_a_cache_by_default(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "shared_folder", lambda _: str(tmp_path))
    spark.createDataFrame([(1, "one text")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for _ in range(2):
        assert tokens.document_tokens(spark, str(tmp_path)).count() == 1
        assert spark.read.parquet(f"{tmp_path}/token-counts").count() == 1
