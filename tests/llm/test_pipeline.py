"""The whole pipeline on small made-up documents, whose final rows are known."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run(spark, folder, texts):
    rows = [(i, t, None if i % 2 else "en", "web", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    good = [(i, 1, 0) for i in texts if i < 20]
    spark.createDataFrame(good, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_each_stage_takes_effect(spark, scratch):
    import sentencepiece

    rng = np.random.default_rng(11)
    texts = {i: " ".join(f"tale{x}" for x in rng.integers(0, 400, 80)) for i in range(20)}
    texts |= {
        100: texts[3].replace(" ", " \n"),  # an exact copy but for white space
        101: texts[4] + " more",  # a near copy
        102: "again and " * 40,  # repeats itself
        103: "too short",
        104: None,
        105: "",
        106: " ".join(f"%%{x}$ #{x}|" for x in rng.integers(0, 9999, 60)),  # unlike all trusted text
    }
    found = run(spark, scratch, texts)
    # There is one source, so its target is its own size and each document is taken once.
    assert sorted(r.doc_id for r in found) == list(range(20))
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(list(r.ids) == model.encode(texts[r.doc_id]) for r in found)


def test_no_documents_give_no_rows(spark, scratch):
    assert run(spark, scratch, {}) == []
