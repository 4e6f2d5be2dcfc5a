"""Binning, histograms, correlation and grouped summaries, all as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators._util import AggregateReport, colref, rows_to_frame


def bucket_of(c: Column, edges: Sequence[float], include_lowest: bool = False) -> Column:
    """1-based bin of ``c`` over ascending ``edges``; bins exclude their lower edge.

    Bin i holds values v with edges[i-1] < v <= edges[i].  With
    ``include_lowest`` the first bin is closed on the left as well.  Values
    outside the edges, and null, give null.
    """
    expr = None
    for i in range(1, len(edges)):
        lo, hi = float(edges[i - 1]), float(edges[i])
        lower = (c >= F.lit(lo)) if (include_lowest and i == 1) else (c > F.lit(lo))
        cond = lower & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def bucket_label(bucket: Column, labels: Sequence[str]) -> Column:
    """Label of a 1-based bucket number; null for a null bucket."""
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = bucket == F.lit(i)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bucketize(
    df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str], include_lowest: bool = False
) -> DataFrame:
    """Add ``bucket`` (int) and ``label`` columns for the value of ``column``."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin: len(labels) == len(edges) - 1")
    return df.withColumn("bucket", bucket_of(colref(column), edges, include_lowest)).withColumn(
        "label", bucket_label(F.col("bucket"), labels)
    )


def histogram_report(
    column: str, edges: Sequence[float], labels: Sequence[str], include_lowest: bool = False, tag: str = "hg"
) -> AggregateReport:
    """``histogram`` as an aggregate report, to be fused with others over the same table."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin: len(labels) == len(edges) - 1")
    b = f"_{tag}_b"
    aggs = tuple(F.count_if(F.col(b) == F.lit(i)).alias(f"_{tag}_n{i}") for i in range(1, len(edges)))

    def rows(agg: DataFrame) -> DataFrame:
        return rows_to_frame(
            agg,
            [
                F.struct(
                    F.lit(i).cast("int").alias("bucket"),
                    F.lit(labels[i - 1]).alias("label"),
                    F.col(f"_{tag}_n{i}").alias("n"),
                )
                for i in range(1, len(edges))
            ],
        )

    return AggregateReport(aggs, rows, {b: bucket_of(colref(column), edges, include_lowest)})


def histogram(
    df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str], include_lowest: bool = False
) -> DataFrame:
    """Counts per bin, every bin present (empty bins give 0): (bucket, label, n).

    One scan and one aggregate with a counter per bin; no shuffle of rows and
    nothing collected to the driver, whatever the input size.
    """
    return histogram_report(column, edges, labels, include_lowest).run(df)


def correlation_report(columns: Sequence[str], tag: str = "cm") -> AggregateReport:
    """``correlation_matrix`` as an aggregate report, to be fused with others over the same table."""
    cols = {c: colref(c).cast("double") for c in columns}

    def a(name: str) -> str:
        return f"_{tag}{name}"

    aggs = []
    for i, c in enumerate(columns):
        x = cols[c]
        aggs += [F.count(x).alias(a(f"_n{i}")), F.min(x).alias(a(f"_lo{i}")), F.max(x).alias(a(f"_hi{i}"))]
    for i, j in combinations(range(len(columns)), 2):
        x, y = cols[columns[i]], cols[columns[j]]
        both = x.isNotNull() & y.isNotNull()
        aggs += [
            F.count_if(both).alias(a(f"_n{i}_{j}")),
            F.min(F.when(both, x)).alias(a(f"_xlo{i}_{j}")),
            F.max(F.when(both, x)).alias(a(f"_xhi{i}_{j}")),
            F.min(F.when(both, y)).alias(a(f"_ylo{i}_{j}")),
            F.max(F.when(both, y)).alias(a(f"_yhi{i}_{j}")),
            F.regr_sxy(y, x).alias(a(f"_sxy{i}_{j}")),
            F.regr_sxx(y, x).alias(a(f"_sxx{i}_{j}")),
            F.regr_syy(y, x).alias(a(f"_syy{i}_{j}")),
        ]

    def diagonal(i: int) -> Column:
        defined = (F.col(a(f"_n{i}")) >= 2) & (F.col(a(f"_lo{i}")) < F.col(a(f"_hi{i}")))
        return F.when(defined, F.lit(1.0))

    def off_diagonal(i: int, j: int) -> Column:
        defined = (
            (F.col(a(f"_n{i}_{j}")) >= 2)
            & (F.col(a(f"_xlo{i}_{j}")) < F.col(a(f"_xhi{i}_{j}")))
            & (F.col(a(f"_ylo{i}_{j}")) < F.col(a(f"_yhi{i}_{j}")))
        )
        moments = [F.col(a(f"_{m}{i}_{j}")) for m in ("sxy", "sxx", "syy")]
        # Values so large that their squares overflow leave no usable sums; NaN compares as larger than infinity.
        for moment in moments:
            defined = defined & (F.abs(moment) < F.lit(float("inf")))
        sxy, sxx, syy = moments
        r = F.try_divide(F.try_divide(sxy, F.sqrt(sxx)), F.sqrt(syy))
        return F.when(defined & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    def rows(agg: DataFrame) -> DataFrame:
        structs = []
        for i, x in enumerate(columns):
            for j, y in enumerate(columns):
                r = diagonal(i) if i == j else off_diagonal(min(i, j), max(i, j))
                structs.append(F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), r.cast("double").alias("r")))
        return rows_to_frame(agg, structs)

    return AggregateReport(tuple(aggs), rows)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``: (col_a, col_b, r).

    Each pair uses only the rows where both values are present.  r is null
    when fewer than two such rows exist or when either column is constant over
    them (checked with min < max, which is exact, rather than a variance that
    rounding may leave slightly above zero), and when values are so large that
    their squares overflow.  The coefficient comes from the
    distributed co-moments ``regr_sxy``/``regr_sxx``/``regr_syy``, is clipped
    to [-1, 1] and mirrored, so the matrix is symmetric with 1.0 on a defined
    diagonal.  One scan and one aggregate; no column is collected.
    """
    return correlation_report(columns).run(df)


def group_summary(df: DataFrame, key: str, sum_column: str, mean_column: str,
                  sum_name: str = "total", mean_name: str = "mean") -> DataFrame:
    """Per value of ``key`` (null a group): sum of ``sum_column`` and mean of ``mean_column``.

    Nulls in the measures are skipped; a group with none gives null.  Planned
    as partial aggregation per partition, then one shuffle of one row per key
    and partition, so a key holding a large share of all rows is no hotspot.
    """
    return df.groupBy(colref(key)).agg(
        F.sum(colref(sum_column)).alias(sum_name), F.avg(colref(mean_column)).alias(mean_name)
    )
