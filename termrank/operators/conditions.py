"""Boolean queries: terms joined by AND, OR, NOT and brackets, as a condition on a document's terms."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINDS = {"OR": 1, "AND": 2, "NOT": 3}


def postfix(query: str) -> list[tuple[str, str]]:
    """The query's parts in the order of their evaluation, as ("term", text) or ("operator", name).

    NOT binds before AND, and AND before OR. Raises ``ValueError`` for a blank or malformed query.
    """
    out: list[tuple[str, str]] = []
    waiting: list[str] = []
    operand_next = True
    for part in re.findall(r"[()]|[^() \t\n\r\x0b\f]+", query or ""):
        if (part in ("AND", "OR", ")")) == operand_next:
            raise ValueError(f"{part!r} is out of place in the query {query!r}")
        if part in ("(", "NOT"):
            waiting.append(part)
        elif part == ")":
            while waiting and waiting[-1] != "(":
                out.append(("operator", waiting.pop()))
            if not waiting:
                raise ValueError(f"a bracket is closed but not opened in the query {query!r}")
            waiting.pop()
        elif part in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[part]:
                out.append(("operator", waiting.pop()))
            waiting.append(part)
            operand_next = True
        else:
            out.append(("term", part.lower()))
            operand_next = False
    if operand_next or "(" in waiting:
        raise ValueError(f"the query {query!r} is blank or not complete")
    return out + [("operator", name) for name in reversed(waiting)]


def condition(query: str, terms: Column) -> Column:
    """Whether ``query`` is true for a document whose asked terms are in the array ``terms``."""
    stack: list[Column] = []
    for kind, text in postfix(query):
        if kind == "term":
            stack.append(F.array_contains(terms, text))
        elif text == "NOT":
            stack.append(~stack.pop())
        else:
            right, left = stack.pop(), stack.pop()
            stack.append(left & right if text == "AND" else left | right)
    return stack[0]


def matching_documents(docs: DataFrame, terms: DataFrame, queries: list[str]) -> DataFrame:
    """query, corpus_id, doc_id for every query that is true for a document of ``docs``.

    ``terms`` holds corpus_id, doc_id and term. Only the terms that the queries name are shuffled, and a
    document keeps no more of them than the queries have. Documents without any term take part.
    """
    named = sorted({text for query in queries for kind, text in postfix(query) if kind == "term"})
    held = terms.where(F.col("term").isin(named)).groupBy("corpus_id", "doc_id").agg(F.collect_set("term").alias("held"))
    every = docs.select("corpus_id", "doc_id").join(held, ["corpus_id", "doc_id"], "left").withColumn("held", F.coalesce("held", F.array().cast("array<string>")))
    true = F.array_compact(F.array(*[F.when(condition(q, F.col("held")), F.lit(q)) for q in dict.fromkeys(queries)]))
    return every.select(F.explode(true).alias("query"), "corpus_id", "doc_id")
