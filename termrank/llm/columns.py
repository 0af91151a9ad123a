"""Column expressions and scratch tables that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termrank.sources.tables import fresh_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"
#: The gaps that are not a single space already.
WIDE_GAP = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def whole_text(name: str = "text") -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The runs of characters that are not white space, in order; an empty array if there are none."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.filter(F.split(trimmed, GAP), lambda w: w != "")


def single_spaced(text: Column) -> Column:
    """``text`` with one space for every run of white space."""
    return F.regexp_replace(text, WIDE_GAP, " ")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def groups(texts: list[str], size: int) -> Iterator[list[str]]:
    """``texts`` in order, in lists that end once they hold ``size`` characters; bounds a task's memory."""
    start = held = 0
    for end, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or end == len(texts):
            yield texts[start:end]
            start, held = end, 0


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new table in the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs a reread of the files, not a second run of the job.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
