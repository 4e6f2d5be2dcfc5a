"""Differences between two versions of a table, as a feed of added and removed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from storelens.operators._util import colref

CHANGE = "n_change"


def change_feed(old: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """One row per distinct row that the two versions hold in different numbers of copies, and ``n_change``, new less old.

    Rows are compared over all columns of ``old``, nulls equal.  Each task first adds up
    its own copies, so what both versions share and rows with many copies travel once.
    Rows of both versions that come from one table can be given together, without ``new``, so
    that it is read once: ``n_change`` is then -1 for a row of the old version, 1 for one of the new.
    """
    columns = [colref(c) for c in old.columns if new is not None or c != CHANGE]
    both = old if new is None else old.select(*columns, F.lit(-1).alias(CHANGE)).unionAll(new.select(*columns, F.lit(1).alias(CHANGE)))
    return both.groupBy(*columns).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)


def apply_feed(old: DataFrame, feed: DataFrame) -> DataFrame:
    """The new version: ``old`` with every row of ``feed`` added or removed as often as it says."""
    columns = [colref(c) for c in old.columns]
    both = old.select(*columns, F.lit(1).cast("long").alias(CHANGE)).unionAll(feed.select(*columns, CHANGE))
    copies = both.groupBy(*columns).agg(F.sum(CHANGE).cast("int").alias(CHANGE)).where(F.col(CHANGE) > 0)
    return copies.select(*columns, F.explode(F.array_repeat(F.lit(1), F.col(CHANGE)))).drop("col")


def _checksum(columns: list[str], copies: Column) -> list[Column]:
    """Number of rows and sum of their hashes: equal for tables with the same rows, in whatever order."""
    copies = copies.cast("decimal(10,0)")
    flags = [colref(c).isNull() for c in columns]  # the hash passes over nulls
    row = F.xxhash64(*[colref(c) for c in columns], *flags).cast("decimal(38,0)")
    return [F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in (("n_rows", copies), ("hashes", row * copies))]


def with_checksum(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df``, to be written, and what ``feed_is_complete`` needs to know of it afterwards without reading it again."""
    seen = Observation()
    return df.observe(seen, *_checksum(df.columns, F.lit(1))), seen


def feed_is_complete(old: DataFrame | Observation, feed: DataFrame, new: DataFrame | Observation) -> bool:
    """Whether ``old`` with the feed applied equals ``new``, told by checksums, without a shuffle.

    A version is read once, or not at all if its checksum was taken while it was written (see ``with_checksum``).
    """
    columns = [c for c in feed.columns if c != CHANGE]
    known = lambda version: version.get if isinstance(version, Observation) else version.agg(*_checksum(columns, F.lit(1))).first().asDict()
    before, change, after = known(old), feed.agg(*_checksum(columns, F.col(CHANGE))).first(), known(new)
    return all(before[x] + change[x] == after[x] for x in ("n_rows", "hashes"))
