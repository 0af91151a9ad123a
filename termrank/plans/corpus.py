"""Corpus jobs: documents, terms and per-collection term statistics over a folder of tables.

Every function takes ``(spark, folder)``, where ``folder`` holds ``corpora``, ``corpus_files`` and
``corpus_lines`` as Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.operators import weights as W
from termrank.operators.ranking import top_k
from termrank.plans.sql import with_corpus
from termrank.sources.corpus import read_corpus as _read_corpus
from termrank.sources.sinks import unwritable_reason
from termrank.sources.tables import table


def corpus_index(
    spark: SparkSession, folder: str, with_corpora: bool = False, only: DataFrame | None = None
) -> W.CorpusIndex:
    """The lazy documents, counts and weights of every collection in ``folder``; with ``only``
    (corpus_id, term pairs), the statistics of just those terms."""
    corpora = table(spark, folder, "corpora") if with_corpora else None
    return W.CorpusIndex(table(spark, folder, "corpus_files"), table(spark, folder, "corpus_lines"), corpora, only)


READ_CORPUS_SQL = with_corpus("""
SELECT d.corpus_id, d.doc_id, d.file_id,
       coalesce(string_agg(coalesce(l.line, ''), chr(10) ORDER BY l.byte_offset), '') AS text
FROM docs d LEFT JOIN ln l USING (file_id)
GROUP BY d.corpus_id, d.doc_id, d.file_id
""")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents as texts: corpus_id, doc_id, file_id, text."""
    return _read_corpus(table(spark, folder, "corpus_files"), table(spark, folder, "corpus_lines"))


TOKENIZE_SQL = with_corpus("SELECT corpus_id, doc_id, term FROM tok")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per term occurrence: corpus_id, doc_id, term."""
    return corpus_index(spark, folder).terms


CORPUS_SIZE_SQL = with_corpus("""
SELECT c.corpus_id, coalesce(sz.n_docs, 0) AS n_docs FROM corpora c LEFT JOIN sz USING (corpus_id)
""")


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """N of every collection, empty documents included: corpus_id, n_docs."""
    return corpus_index(spark, folder, with_corpora=True).sizes


DOCUMENT_FREQUENCY_SQL = with_corpus("SELECT corpus_id, term, df FROM dfs")


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """df per collection and term: corpus_id, term, df."""
    return corpus_index(spark, folder).dfs


INVERSE_DOCUMENT_FREQUENCY_SQL = with_corpus("SELECT corpus_id, term, df, idf FROM idfs")


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """idf with integer division: corpus_id, term, df, idf."""
    return corpus_index(spark, folder).idfs.select("corpus_id", "term", "df", "idf")


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Posting lists with tf, sorted by doc_id: corpus_id, term, postings."""
    return W.inverted_index(W.term_frequency(corpus_index(spark, folder).counts))


def forward_index(spark: SparkSession, folder: str) -> DataFrame:
    """One sparse tfidf vector per document, sorted by term: corpus_id, doc_id, terms."""
    return W.forward_index(corpus_index(spark, folder).index)


def vocabulary_of(ix: W.CorpusIndex) -> DataFrame:
    """corpus_id, term, df, cf, idf from one aggregation of the counts."""
    stats = ix.counts.groupBy("corpus_id", "term").agg(F.count("n").alias("df"), F.sum("n").alias("cf"))
    return stats.join(F.broadcast(W.corpus_size(ix.docs)), "corpus_id").select(
        "corpus_id", "term", "df", "cf", F.log10(F.lit(1) + F.expr("n_docs div df")).alias("idf")
    )


VOCABULARY_SQL = with_corpus("SELECT corpus_id, term, df, cf, idf FROM idfs")


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Each collection's vocabulary: corpus_id, term, df, cf, idf."""
    return vocabulary_of(corpus_index(spark, folder))


CORPUS_STATS_SQL = with_corpus("""
SELECT c.corpus_id,
       coalesce(sz.n_docs, 0) AS n_docs,
       coalesce(sz.n_docs, 0) - coalesce(p.docs_with_terms, 0) AS empty_docs,
       coalesce(p.tokens, 0) AS tokens,
       coalesce(p.postings, 0) AS postings,
       coalesce(t.terms, 0) AS terms
FROM corpora c
LEFT JOIN sz USING (corpus_id)
LEFT JOIN (SELECT corpus_id, count(DISTINCT doc_id) AS docs_with_terms, sum(n) AS tokens, count(*) AS postings
           FROM cnt GROUP BY corpus_id) p USING (corpus_id)
LEFT JOIN (SELECT corpus_id, count(*) AS terms FROM dfs GROUP BY corpus_id) t USING (corpus_id)
""")


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection: n_docs, empty_docs, tokens, postings, terms (zeros when empty)."""
    ix = corpus_index(spark, folder, with_corpora=True)
    # One aggregate over the counts, so that the text is tokenized once.
    found = ix.counts.groupBy("corpus_id").agg(
        F.sum("n").alias("tokens"), F.count("n").alias("postings"),
        F.count_distinct("doc_id").alias("docs_with_terms"), F.count_distinct("term").alias("terms"))
    out = ix.sizes.join(found, "corpus_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "corpus_id",
        "n_docs",
        (F.col("n_docs") - F.coalesce("docs_with_terms", zero)).alias("empty_docs"),
        F.coalesce("tokens", zero).cast("bigint").alias("tokens"),
        F.coalesce("postings", zero).alias("postings"),
        F.coalesce("terms", zero).alias("terms"),
    )


TOP_TERMS_BY_DF_SQL = with_corpus("""
SELECT corpus_id, position, term, df, cf FROM (
  SELECT corpus_id, term, df, cf,
         row_number() OVER (PARTITION BY corpus_id ORDER BY df DESC, cf DESC, term COLLATE "C" ASC) AS position
  FROM idfs)
WHERE position <= 100
""")


def top_terms_by_df(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 terms in most documents per collection: corpus_id, position, term, df, cf."""
    vocab = vocabulary_of(corpus_index(spark, folder))
    ranked = top_k(vocab, ["corpus_id"], [F.col("df").desc(), F.col("cf").desc(), F.col("term").asc()], 100)
    return ranked.select("corpus_id", "position", "term", "df", "cf")


DOCUMENT_KEYWORDS_SQL = with_corpus("""
SELECT corpus_id, doc_id, position, term, tfidf FROM (
  SELECT corpus_id, doc_id, term, tfidf,
         row_number() OVER (PARTITION BY corpus_id, doc_id ORDER BY tfidf DESC, term COLLATE "C" ASC) AS position
  FROM ix)
WHERE position <= 10
""")


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-weighted terms of every document: corpus_id, doc_id, position, term, tfidf."""
    index = corpus_index(spark, folder).index
    ranked = top_k(index, ["corpus_id", "doc_id"], [F.col("tfidf").desc(), F.col("term").asc()], 10)
    return ranked.select("corpus_id", "doc_id", "position", "term", "tfidf")


TERM_TOP_DOCUMENTS_SQL = with_corpus("""
SELECT corpus_id, term, position, doc_id, tfidf FROM (
  SELECT corpus_id, term, doc_id, tfidf,
         row_number() OVER (PARTITION BY corpus_id, term ORDER BY tfidf DESC, doc_id COLLATE "C" ASC) AS position
  FROM ix)
WHERE position <= 10
""")


def term_top_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Impact-ordered postings, ten per term: corpus_id, term, position, doc_id, tfidf."""
    index = corpus_index(spark, folder).index
    ranked = top_k(index, ["corpus_id", "term"], [F.col("tfidf").desc(), F.col("doc_id").asc()], 10)
    return ranked.select("corpus_id", "term", "position", "doc_id", "tfidf")


DOCUMENT_LENGTHS_SQL = with_corpus("""
SELECT d.corpus_id, d.doc_id,
       coalesce(l.lines, 0) AS lines,
       coalesce(l.chars, 0) AS chars,
       coalesce(t.tokens, 0) AS tokens,
       coalesce(t.distinct_terms, 0) AS distinct_terms
FROM docs d
LEFT JOIN (SELECT file_id, count(*) AS lines,
                  sum(length(coalesce(line, ''))) + count(*) - 1 AS chars
           FROM ln GROUP BY file_id) l USING (file_id)
LEFT JOIN (SELECT corpus_id, doc_id, sum(n) AS tokens, count(*) AS distinct_terms
           FROM cnt GROUP BY corpus_id, doc_id) t USING (corpus_id, doc_id)
""")


def document_lengths_of(ix: W.CorpusIndex) -> DataFrame:
    """corpus_id, doc_id, file_id, lines, chars, tokens, distinct_terms for every document."""
    per_lines = ix.lines.groupBy("corpus_id", "doc_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.length(F.coalesce("line", F.lit("")))).alias("line_chars")
    )
    per_terms = ix.counts.groupBy("corpus_id", "doc_id").agg(
        F.sum("n").alias("tokens"), F.count("n").alias("distinct_terms")
    )
    zero = F.lit(0).cast("bigint")
    lines = F.coalesce("lines", zero)
    chars = F.when(lines == 0, zero).otherwise(F.col("line_chars") + lines - 1)
    return (
        ix.docs.select("corpus_id", "doc_id", "file_id")
        .join(per_lines, ["corpus_id", "doc_id"], "left")
        .join(per_terms, ["corpus_id", "doc_id"], "left")
        .select(
            "corpus_id",
            "doc_id",
            "file_id",
            lines.alias("lines"),
            chars.cast("bigint").alias("chars"),
            F.coalesce("tokens", zero).cast("bigint").alias("tokens"),
            F.coalesce("distinct_terms", zero).alias("distinct_terms"),
        )
    )


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, chars (code points of its text), tokens, distinct_terms."""
    return document_lengths_of(corpus_index(spark, folder)).drop("file_id")


EMPTY_DOCUMENTS_SQL = with_corpus("""
SELECT d.corpus_id, d.doc_id, d.file_id,
       CASE WHEN EXISTS (SELECT 1 FROM ln WHERE ln.file_id = d.file_id) THEN 'no_tokens' ELSE 'no_lines' END AS reason
FROM docs d
WHERE NOT EXISTS (SELECT 1 FROM cnt WHERE cnt.corpus_id = d.corpus_id AND cnt.doc_id = d.doc_id)
""")


def empty_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with no term: corpus_id, doc_id, file_id, reason ('no_lines' or 'no_tokens')."""
    lengths = document_lengths_of(corpus_index(spark, folder))
    return lengths.where(F.col("tokens") == 0).select(
        "corpus_id",
        "doc_id",
        "file_id",
        F.when(F.col("lines") == 0, F.lit("no_lines")).otherwise(F.lit("no_tokens")).alias("reason"),
    )


HAPAX_TERMS_SQL = with_corpus("""
SELECT corpus_id, term, min(doc_id) AS doc_id FROM cnt GROUP BY corpus_id, term HAVING sum(n) = 1
""")


def hapax_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms occurring exactly once in their collection: corpus_id, term, doc_id."""
    counts = corpus_index(spark, folder).counts
    once = counts.groupBy("corpus_id", "term").agg(F.sum("n").alias("cf"), F.min("doc_id").alias("doc_id"))
    return once.where(F.col("cf") == 1).select("corpus_id", "term", "doc_id")


DF_HISTOGRAM_SQL = with_corpus("SELECT corpus_id, df, count(*) AS terms FROM dfs GROUP BY corpus_id, df")


def df_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many terms have each document frequency: corpus_id, df, terms."""
    return corpus_index(spark, folder).dfs.groupBy("corpus_id", "df").agg(F.count(F.lit(1)).alias("terms"))


GLOBAL_VOCABULARY_SQL = with_corpus("""
SELECT term, count(*) AS collections, sum(df) AS docs, sum(cf) AS occurrences FROM idfs GROUP BY term
""")


def global_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every term over all collections: term, collections, docs, occurrences."""
    counts = corpus_index(spark, folder).counts
    per_corpus = counts.groupBy("corpus_id", "term").agg(F.count("n").alias("df"), F.sum("n").alias("cf"))
    return per_corpus.groupBy("term").agg(
        F.count(F.lit(1)).alias("collections"), F.sum("df").alias("docs"), F.sum("cf").alias("occurrences")
    )


UNWRITABLE_DOC_IDS_SQL = with_corpus("""
SELECT corpus_id, doc_id, reason FROM (
  SELECT corpus_id, doc_id,
         CASE WHEN starts_with(doc_id, '#') THEN 'leading_hash'
              WHEN contains(doc_id, '#####') THEN 'separator'
              WHEN contains(doc_id, chr(9)) THEN 'tab'
              WHEN contains(doc_id, chr(10)) OR contains(doc_id, chr(13)) THEN 'line_break' END AS reason
  FROM docs)
WHERE reason IS NOT NULL
""")


def unwritable_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose ids text results cannot carry: corpus_id, doc_id, reason."""
    docs = corpus_index(spark, folder).docs
    return docs.select("corpus_id", "doc_id", unwritable_reason(F.col("doc_id")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


DOC_WORD_COUNT_SQL = with_corpus("SELECT corpus_id, term, doc_id, n FROM cnt")


def doc_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """n per (corpus_id, term, doc_id), without writing anything."""
    return corpus_index(spark, folder).counts


TERM_FREQUENCY_SQL = with_corpus("SELECT corpus_id, term, doc_id, tf FROM ix")


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """tf = 1 + log10(n) per (corpus_id, term, doc_id), without writing anything."""
    return W.term_frequency(corpus_index(spark, folder).counts)


TFIDF_SQL = with_corpus("SELECT corpus_id, term, doc_id, tf, idf, tfidf FROM ix")


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Weights per posting: corpus_id, term, doc_id, tf, idf, tfidf."""
    return corpus_index(spark, folder).weights.select("corpus_id", "term", "doc_id", "tf", "idf", "tfidf")
