"""Numbers as they appear in saved text results, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with an optional fraction or a fraction alone, an optional exponent;
# or exactly NaN, Infinity or -Infinity. No blanks anywhere.
NUMBER = r"\A(?:[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"


def is_number(text: Column) -> Column:
    """True when ``text`` is a number in the saved-result syntax; false for null."""
    return F.coalesce(text.rlike(NUMBER), F.lit(False))


def parse_number(text: Column) -> Column:
    """The double value of a valid number, null otherwise."""
    return F.when(is_number(text), text.try_cast("double"))


def value_text(value: Column) -> Column:
    """A value as written in result lines.

    Doubles use the JVM's decimal form (``1.0``, ``2.3010299956639813``, ``1.0E-4``), which reads
    back to the same bits; integers are written plainly.
    """
    return value.cast("string")
