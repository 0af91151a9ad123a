"""DuckDB statements that state what the corpus jobs compute, over the same tables as views.

They serve as independent checks of the Spark jobs. DuckDB's regular expressions have no
look-behind, so the word rule uses a plain greedy blank run, which gives the same pieces.
The pieces below are common table expressions shared by the statements of every plan module.
"""

# Current document versions, their de-duplicated lines, terms, counts and weights.
CORPUS_CTES = r"""
v AS (SELECT DISTINCT * FROM corpus_files),
docs AS (
  SELECT corpus_id, path, file_name AS doc_id, file_id, size_bytes, modified_at FROM (
    SELECT *, row_number() OVER (PARTITION BY corpus_id, path ORDER BY modified_at DESC, file_id DESC) AS rn
    FROM v
    WHERE NOT contains(path, '/') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.'))
  WHERE rn = 1),
ln AS (SELECT DISTINCT file_id, byte_offset, line FROM corpus_lines),
dl AS (SELECT d.corpus_id, d.doc_id, l.file_id, l.byte_offset, l.line FROM ln l JOIN docs d USING (file_id)),
tok AS (
  SELECT corpus_id, doc_id, lower(t) AS term FROM (
    SELECT corpus_id, doc_id, unnest(regexp_split_to_array(regexp_replace(coalesce(line, ''),
      '[ \t\x0B\f]*([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)[ \t\x0B\f]*', chr(10) || '\1' || chr(10), 'g'),
      '[\r\n]+')) AS t
    FROM dl)
  WHERE t <> ''),
cnt AS (SELECT corpus_id, term, doc_id, count(*) AS n FROM tok GROUP BY corpus_id, term, doc_id),
sz AS (SELECT corpus_id, count(*) AS n_docs FROM docs GROUP BY corpus_id),
dfs AS (SELECT corpus_id, term, count(*) AS df, sum(n) AS cf FROM cnt GROUP BY corpus_id, term),
idfs AS (SELECT corpus_id, term, df, cf, n_docs, log10(1 + n_docs // df) AS idf FROM dfs JOIN sz USING (corpus_id)),
ix AS (
  SELECT corpus_id, term, doc_id, n, 1 + log10(n) AS tf, df, n_docs, idf, (1 + log10(n)) * idf AS tfidf
  FROM cnt JOIN idfs USING (corpus_id, term))
"""


def with_corpus(select: str) -> str:
    """A full statement: the corpus expressions followed by ``select``."""
    return "WITH " + CORPUS_CTES.strip() + "\n" + select.strip()

# Saved result lines with their parsed fields and, for unreadable lines, the first reason.
SAVED_CTES = r"""
s0 AS (
  SELECT *, contains(line, chr(9)) AS has_tab,
         length(line) - length(replace(line, chr(9), '')) AS tabs,
         regexp_extract(line, '^((?s).*)\t', 1) AS head,
         regexp_extract(line, '([^\t]*)$', 1) AS val
  FROM saved_lines),
s1 AS (
  SELECT *, regexp_extract(head, '^((?s).*)#####', 1) AS t_term,
         regexp_extract(head, '^(?s).*#####(.*)$', 1) AS t_doc,
         regexp_full_match(val, '(?:[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)') AS is_num,
         CASE WHEN tabs >= 1 THEN split_part(line, chr(9), 1) END AS s_doc
  FROM s0),
cls AS (
  SELECT run_id, kind, part_file, line_no, line,
         CASE WHEN kind IN ('counts', 'tf', 'tfidf') THEN t_term END AS term,
         CASE WHEN kind IN ('counts', 'tf', 'tfidf') THEN t_doc ELSE s_doc END AS doc_id,
         val,
         CASE WHEN kind IN ('counts', 'tf', 'tfidf') THEN
                CASE WHEN NOT has_tab THEN 'no_tab'
                     WHEN NOT contains(head, '#####') THEN 'no_separator'
                     WHEN t_term = '' THEN 'empty_term'
                     WHEN t_doc = '' THEN 'empty_doc'
                     WHEN contains(t_doc, chr(9)) THEN 'tab_in_doc'
                     WHEN NOT is_num THEN 'bad_value' END
              ELSE
                CASE WHEN tabs < 1 THEN 'no_tab'
                     WHEN tabs > 1 THEN 'extra_tab'
                     WHEN s_doc = '' THEN 'empty_doc'
                     WHEN NOT is_num THEN 'bad_value' END
         END AS reason
  FROM s1
  WHERE kind IN ('counts', 'tf', 'tfidf', 'search', 'rank')),
terms_ok AS (
  SELECT run_id, kind, part_file, line_no, term, doc_id, CAST(val AS DOUBLE) AS value
  FROM cls WHERE kind IN ('counts', 'tf', 'tfidf') AND reason IS NULL),
scores_ok AS (
  SELECT run_id, kind, part_file, line_no, doc_id, CAST(val AS DOUBLE) AS score
  FROM cls WHERE kind IN ('search', 'rank') AND reason IS NULL)
"""


def with_saved(select: str) -> str:
    """A full statement: the saved-line expressions followed by ``select``."""
    return "WITH " + SAVED_CTES.strip() + "\n" + select.strip()

# Distinct requests with their normal form, piece count and validity; pieces of valid requests.
REQUEST_CTES = r"""
r0 AS (SELECT request_id, any_value(corpus_id) AS corpus_id, any_value(user_id) AS user_id,
              any_value(query_text) AS query_text, any_value(k) AS k, any_value(submitted_at) AS submitted_at,
              any_value(received_at) AS received_at, count(*) AS copies
       FROM search_requests GROUP BY request_id),
r1 AS (SELECT *, lower(regexp_replace(regexp_replace(query_text, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'),
                                      '[ \t\n\r\x0B\f]+', ' ', 'g')) AS normal FROM r0),
req AS (SELECT *, CASE WHEN coalesce(normal, '') = '' THEN 0 ELSE len(string_split(normal, ' ')) END AS n_pieces,
               CASE WHEN query_text IS NULL THEN 'null_query'
                    WHEN coalesce(normal, '') = '' THEN 'blank_query'
                    WHEN k < 1 THEN 'bad_k' END AS reason
        FROM r1),
vreq AS (SELECT * FROM req WHERE reason IS NULL),
pcs AS (SELECT request_id, corpus_id, term, count(*) AS multiplicity
        FROM (SELECT request_id, corpus_id, unnest(string_split(normal, ' ')) AS term FROM vreq)
        GROUP BY request_id, corpus_id, term)
"""


def with_requests(select: str, corpus: bool = False) -> str:
    """A full statement over the request expressions (and the corpus ones when asked)."""
    ctes = (CORPUS_CTES.strip() + ",\n" if corpus else "") + REQUEST_CTES.strip()
    return "WITH " + ctes + "\n" + select.strip()
