"""Exact-match value replacement."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(c: Column | str, mapping: Mapping[str | None, str | None]) -> Column:
    """Replace values that equal a key of ``mapping`` exactly (case and spaces count).

    A ``None`` key matches null; a ``None`` value turns the match into null.
    Each value is matched once against its original text, so replacements do
    not chain.  Values matching no key are returned unchanged.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for raw, clean in mapping.items():
        cond = c.isNull() if raw is None else (c == F.lit(raw))
        value = F.lit(clean).cast("string")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return c if expr is None else expr.otherwise(c)


def fill_null(c: Column | str, value: str) -> Column:
    """Replace null only; every other value, empty text included, stays as it is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(value))
