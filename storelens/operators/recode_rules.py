"""Table-driven exact-match recoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators._util import colref


def recode_by_rules(
    df: DataFrame,
    rules: DataFrame,
    column_name: str = "column_name",
    raw_value: str = "raw_value",
    clean_value: str = "clean_value",
    rule_order: str = "rule_id",
) -> DataFrame:
    """Apply exact-match rules ``(column_name, raw_value, clean_value)`` to ``df``.

    A value of column ``column_name`` equal to ``raw_value`` (case and spaces
    significant; a null ``raw_value`` matches null) becomes ``clean_value``,
    null included.  Every value is matched once against its original text, so
    rules do not chain.  Should two rules share a column and raw value, the
    lowest ``rule_order`` wins.

    Each ruled column is one left lookup join against its rules.  The names of
    the ruled columns are read on the driver (at most one per column of
    ``df``); the rules themselves stay distributed, and Spark picks the join from
    their measured size.
    """
    ruled = [
        r[0]
        for r in rules.filter(F.col(column_name).isin(list(df.columns))).select(column_name).distinct().collect()
    ]
    if not ruled:
        return df
    winners = (
        rules.filter(F.col(column_name).isin(ruled))
        .groupBy(column_name, raw_value)
        .agg(F.min_by(F.col(clean_value), F.col(rule_order)).alias("_clean"))
    )
    out = df
    for c in ruled:
        lookup = winners.filter(F.col(column_name) == c).select(
            F.col(raw_value).alias("_raw"), F.col("_clean"), F.lit(True).alias("_hit")
        )
        joined = out.join(lookup, colref(c).eqNullSafe(lookup["_raw"]), "left")
        out = joined.select(
            *[
                (F.when(F.col("_hit"), F.col("_clean")).otherwise(colref(x)) if x == c else colref(x)).alias(x)
                for x in out.columns
            ]
        )
    return out
