"""Ordering, top-k, seeded sampling and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators._util import colref


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based gap-free position following ``order``.

    Positions need one global ordering, so the rows meet in one task: use this
    on aggregated or limited results (one row per group, or the k rows of a
    top-k), never on a raw table.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def distributed_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add 1-based gap-free positions following ``order`` without gathering rows into one task.

    For inputs too large for ``with_positions``.  The rows are sorted into
    range partitions and checkpointed (to the shared checkpoint folder, so
    partition numbers and row order are fixed from then on).  Each partition
    is counted; the running offsets, one row per partition, are broadcast
    (their size is bounded by the partition count) and added to each row's
    index within its partition.  ``order`` must be a total order for the
    positions to be repeatable.
    """
    ranged = df.orderBy(*order).checkpoint(eager=True)
    tagged = ranged.withColumns({"_pid": F.spark_partition_id(), "_rid": F.monotonically_increasing_id()})
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    position = (F.col("_offset") + F.col("_rid") - F.col("_first") + F.lit(1)).cast("long")
    return numbered.withColumn(name, position).drop("_pid", "_rid", "_first", "_offset")


def top_k(df: DataFrame, n: int, order: Sequence[Column], name: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: every partition
    keeps its own best n rows and only those are merged, so the table is never
    fully sorted.  The positions are numbered over the n survivors.
    """
    return with_positions(df.orderBy(*order).limit(n), order, name)


def sample_key(seed: int, columns: Sequence[str]) -> Column:
    """Pseudo-random 64-bit key of a row, fixed by ``seed`` and the row's values.

    Each value is hashed together with its null flag, so rows differing only
    in where a null sits get different keys.
    """
    parts: list[Column] = [F.lit(int(seed))]
    for c in columns:
        parts += [colref(c), colref(c).isNull()]
    return F.xxhash64(*parts)


def sample_rows(df: DataFrame, n: int, key: Column, tie_break: Sequence[Column] = ()) -> DataFrame:
    """``n`` rows without replacement: those with the smallest ``key``.

    With a key from ``sample_key`` over distinct rows, every row is equally
    likely and the choice depends only on the seed and the data, not on
    partitioning.  Runs as a distributed top-k; no full sort.
    """
    return df.withColumn("_sample_key", key).orderBy("_sample_key", *tie_break).limit(n).drop("_sample_key")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, untruncated, in no defined order (reads only as much input as it needs)."""
    return df.limit(n)
