"""Index, search and rank real folders of text files, each step reading the files of the one before.

``folders`` maps a collection's id to its folder; a single folder is ``{1: path}``. Every step writes
one sub-folder of lines per collection below ``out``, which must not exist yet, and reports the
documents whose ids the lines cannot carry in ``<out>/_unwritable``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.functions.text import query_pieces
from termrank.operators import search as S
from termrank.operators import weights as W
from termrank.operators.ranking import positions, top_k
from termrank.plans.index import read_term_folder
from termrank.sources.corpus import folder_documents
from termrank.sources.sinks import write_doc_scores, write_term_scores
from termrank.sources.storage import scratch_table
from termrank.sources.tables import stored


def index_folders(spark: SparkSession, folders: dict[int, str], out: str) -> None:
    """Write each folder's TF-IDF index as ``term#####doc<TAB>tfidf`` lines.

    Files without lines count in N. The counts are stored once, so the text is tokenized once.
    """
    read = [[t.withColumn("corpus_id", F.lit(c).cast("bigint")) for t in folder_documents(spark, path)] for c, path in folders.items()]
    docs, lines = (reduce(DataFrame.unionByName, tables) for tables in zip(*read))
    with scratch_table(spark, "counts") as kept:
        W.doc_word_count(W.tokenize(lines)).write.parquet(kept)
        counts = spark.read.parquet(kept)
        idfs = W.inverse_document_frequency(W.document_frequency(counts), W.corpus_size(docs))
        write_term_scores(W.tfidf(counts, idfs), out, "tfidf")


def search_folders(spark: SparkSession, index: str, query: str, out: str) -> None:
    """Score the documents of a written index against ``query`` and write ``doc<TAB>score`` lines."""
    query_pieces(query)  # refuses a blank query before anything is read
    weights = read_term_folder(spark, index, "tfidf")
    scores = stored(S.search(S.match_postings(weights, spark, query), value="value"), "scores")
    write_doc_scores(scores, out, [F.col("doc_id")])


def rank_folders(spark: SparkSession, scores: str, out: str, k: int | None = None) -> DataFrame:
    """Write score lines in rank order, the first ``k`` per collection or all.

    A document with several scores keeps the largest. Returns corpus_id, position, doc_id, score.
    """
    rows = read_term_folder(spark, scores, "search").withColumnRenamed("value", "score")
    best = S.dedupe_scores(rows, keys=("corpus_id", "doc_id"))
    order = S.rank_order()
    ranked = positions(best, ["corpus_id"], order) if k is None else top_k(best, ["corpus_id"], order, k)
    write_doc_scores(ranked, out, [F.col("position")])
    return ranked.select("corpus_id", "position", "doc_id", "score")
