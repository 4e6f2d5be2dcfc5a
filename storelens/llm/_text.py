"""Shared column expressions over document texts.

A word is a maximal run of characters other than the six ASCII white-space
characters (space and U+0009 to U+000D).  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def as_documents(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Unpack a struct column named ``row`` back into the given document columns."""
    return rows.select(*[F.col("row").getField(c).alias(c) for c in columns])
