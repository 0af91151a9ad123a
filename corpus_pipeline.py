"""A training corpus from raw documents: each stage works on what the one before it kept.

Every stage takes the session, the documents so far and the folder of the source tables. Its result is
written as Parquet and read again, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termrank.llm.columns import staged
from termrank.llm.exact import drop_exact_copies
from termrank.llm.mixing import mix_sources
from termrank.llm.near import drop_near_copies
from termrank.llm.pieces import encode_documents
from termrank.llm.quality import keep_good_documents
from termrank.sources.tables import table

STAGES = [
    ("quality rules", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
