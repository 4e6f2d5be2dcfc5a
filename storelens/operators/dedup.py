"""Whole-row deduplication and its audit."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators._util import colref, require_comparable


ROWS_TOGETHER = 1_000_000  # rows that one task compares, or fewer; copies of one row come on top


def equal_rows_together(df: DataFrame, columns: Sequence[str] = (), n_rows: int | None = None) -> DataFrame:
    """``df`` dealt out so that rows equal in ``columns`` (default: all) share a partition, for a group-by on these to follow.

    Most rows of a table are distinct, so a group-by straight after the scan would hold
    nearly all rows of a file split in memory before it passes one on.  After this shuffle
    it holds one shuffle partition's distinct rows, and needs no further shuffle.

    Where ``spark.sql.shuffle.partitions`` is too small for ``ROWS_TOGETHER``, there are as
    many partitions as that takes, so a task's memory does not grow with the table.  The rows
    are counted for this, which reads no column of a Parquet table; give ``n_rows``, about
    their number, where counting would cost more.
    """
    by = [colref(c) for c in columns or df.columns]
    if df.isStreaming:
        return df.repartition(*by)
    needed = math.ceil((df.count() if n_rows is None else n_rows) / ROWS_TOGETHER)
    if needed <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*by)  # without a number, so that Spark can merge small partitions
    return df.repartition(needed, *by)


def dedup_rows(df: DataFrame, flags: Sequence[str] = (), n_rows: int | None = None, together: bool = False) -> DataFrame:
    """Keep one row of each set of rows equal in every column (nulls equal each other), with one shuffle of the rows.

    The boolean columns ``flags`` are not compared: each is true if it is true in any of the equal rows.
    ``n_rows`` is as in ``equal_rows_together``.  ``together`` says that equal rows of ``df``
    share a partition already, so that they need no shuffle here.
    """
    compared = [c for c in df.columns if c not in flags]
    require_comparable(df, compared, "dedup_rows")
    rows = df if together else equal_rows_together(df, compared, n_rows)
    if not flags:
        return rows.dropDuplicates()
    return rows.groupBy(*[colref(c) for c in compared]).agg(*[F.bool_or(colref(c)).alias(c) for c in flags])


def dedup_audit(df: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after (distinct whole rows) and rows_removed.

    Both counts come out of a single group-by on all columns, so the table is
    scanned and shuffled once.
    """
    require_comparable(df, df.columns, "dedup_audit")
    groups = equal_rows_together(df).groupBy(*[colref(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    counts = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    )
    return counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
