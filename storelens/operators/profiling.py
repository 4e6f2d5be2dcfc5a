"""Column profiles of a table: schema, shape, distinct values, missing values, summary statistics.

Each report is one aggregate over one scan of its input, unpivoted into one
row per column afterwards; the per-column loop of a naive profile (one Spark
job per column and measure) never happens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from storelens.functions.missing import is_missing
from storelens.operators._util import AggregateReport, colref, require_comparable, rows_to_frame

SCHEMA_REPORT_SCHEMA = StructType(
    [
        StructField("stage", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
    ]
)


def schema_report(spark: SparkSession, stages: Mapping[str, DataFrame]) -> DataFrame:
    """Column names and simple type names of several tables, in column order.

    Only the schemas are read (they are metadata, known to the planner without
    running a job); one row per column of each stage.
    """
    rows = [
        (stage, i + 1, field.name, field.dataType.simpleString())
        for stage, df in stages.items()
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (every row counted) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _distinct_expr(name: str):
    c = colref(name)
    # count_distinct skips null; null counts as one more value when present.
    return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: rows ``_n``, and distinct values ``_d{i}`` (null being one) and missing values ``_m{i}`` of each column.

    Text columns are unpivoted to (column, value) pairs, counted per task before
    the one shuffle and again by column; values of other types cannot share a
    column and are counted in one aggregate.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if any(types[c] != StringType() for c in columns):
        return df.agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(is_missing(colref(c), types[c])).alias(f"_m{i}") for i, c in enumerate(columns)],
            *[_distinct_expr(c).alias(f"_d{i}") for i, c in enumerate(columns)],
        )
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), colref(c).alias("value")) for i, c in enumerate(columns)])))
    values = pairs.groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    missing = F.when(is_missing(F.col("value"), StringType()), F.col("n")).otherwise(F.lit(0))
    measures = values.groupBy("i").agg(F.sum("n").alias("_n"), F.sum(missing).alias("_m"), F.count(F.lit(1)).alias("_d"))
    of = lambda name, i: F.coalesce(F.max(F.when(F.col("i") == i, F.col(name))), F.lit(0).cast("long"))
    return measures.agg(of("_n", 0).alias("_n"), *[of(name, i).alias(f"{name}{i}") for i in range(len(columns)) for name in ("_m", "_d")])


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct values per column, null counting as one value: (column_name, n_distinct).

    All columns are counted in one scan; a value that repeats many times in a
    partition is shuffled once per partition.
    """
    columns = list(columns or df.columns)
    require_comparable(df, columns, "distinct_counts")
    return rows_to_frame(
        _value_counts(df, columns),
        [F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("n_distinct")) for i, c in enumerate(columns)],
    )


def duplicate_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns holding some value (null included) more than once: (column_name)."""
    columns = list(columns or df.columns)
    require_comparable(df, columns, "duplicate_columns")
    flagged = rows_to_frame(
        _value_counts(df, columns),
        [
            F.struct(F.lit(c).alias("column_name"), (F.col(f"_d{i}") < F.col("_n")).alias("dup"))
            for i, c in enumerate(columns)
        ],
    )
    return flagged.filter("dup").select("column_name")


def _percent(part, whole):
    """100 * part / whole in double arithmetic, multiplying first; null when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def _missing_agg(df: DataFrame, columns: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(is_missing(colref(c), types[c])).alias(f"_m{i}") for i, c in enumerate(columns)],
    )


def missing_counts_report(df: DataFrame, columns: Sequence[str] | None = None, tag: str = "mc") -> AggregateReport:
    """``missing_counts`` as an aggregate report, to be fused with others over the same table."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    n = f"_{tag}_n"
    aggs = (F.count(F.lit(1)).alias(n),) + tuple(
        F.count_if(is_missing(colref(c), types[c])).alias(f"_{tag}_m{i}") for i, c in enumerate(columns)
    )

    def rows(agg: DataFrame) -> DataFrame:
        return rows_to_frame(
            agg,
            [
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_{tag}_m{i}").alias("n_missing"),
                    (F.col(n) - F.col(f"_{tag}_m{i}")).alias("n_present"),
                )
                for i, c in enumerate(columns)
            ],
        )

    return AggregateReport(aggs, rows)


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing and present values per column: (column_name, n_missing, n_present).

    Missing follows ``storelens.functions.is_missing``: null or empty text for
    strings, null or NaN for integer, double and float columns, null otherwise.
    One scan, no shuffle beyond merging one partial row per partition.
    """
    return missing_counts_report(df, columns).run(df)


def missing_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns with missing values: (column_name, n_missing, pct_missing), pct unrounded 0..100."""
    columns = list(columns or df.columns)
    agg = _missing_agg(df, columns)
    rows = rows_to_frame(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_m{i}").alias("n_missing"),
                _percent(F.col(f"_m{i}"), F.col("_n")).alias("pct_missing"),
            )
            for i, c in enumerate(columns)
        ],
    )
    return rows.filter(F.col("n_missing") > 0)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Full per-column profile in one scan.

    Columns: position, column_name, data_type, n_rows, n_distinct (null a
    value), has_duplicates, n_missing, n_present, pct_missing (0 when nothing
    is missing).
    """
    columns = list(columns or df.columns)
    require_comparable(df, columns, "column_profile")
    fields = {f.name: f for f in df.schema.fields}
    positions = {name: i + 1 for i, name in enumerate(df.columns)}
    agg = _value_counts(df, columns)
    n = F.col("_n")
    return rows_to_frame(
        agg,
        [
            F.struct(
                F.lit(positions[c]).cast("int").alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(fields[c].dataType.simpleString()).alias("data_type"),
                n.alias("n_rows"),
                F.col(f"_d{i}").alias("n_distinct"),
                (F.col(f"_d{i}") < n).alias("has_duplicates"),
                F.col(f"_m{i}").alias("n_missing"),
                (n - F.col(f"_m{i}")).alias("n_present"),
                F.coalesce(_percent(F.col(f"_m{i}"), n), F.lit(0.0)).alias("pct_missing"),
            )
            for i, c in enumerate(columns)
        ],
    )


def describe_report(columns: Sequence[str], tag: str = "dn") -> AggregateReport:
    """``describe_numeric`` as an aggregate report, to be fused with others over the same table."""
    aggs = []
    for i, c in enumerate(columns):
        v = colref(c).cast("double")
        aggs += [
            F.count(v).alias(f"_{tag}_n{i}"),
            F.avg(v).alias(f"_{tag}_a{i}"),
            F.stddev_samp(v).alias(f"_{tag}_s{i}"),
            F.min(v).alias(f"_{tag}_lo{i}"),
            F.max(v).alias(f"_{tag}_hi{i}"),
        ]

    def rows(agg: DataFrame) -> DataFrame:
        return rows_to_frame(
            agg,
            [
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_{tag}_n{i}").alias("n"),
                    F.col(f"_{tag}_a{i}").alias("mean"),
                    F.when(F.col(f"_{tag}_n{i}") >= 2, F.col(f"_{tag}_s{i}")).alias("stddev"),
                    F.col(f"_{tag}_lo{i}").alias("min"),
                    F.col(f"_{tag}_hi{i}").alias("max"),
                )
                for i, c in enumerate(columns)
            ],
        )

    return AggregateReport(tuple(aggs), rows)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed summary statistics per column, values read as doubles.

    Columns: column_name, n (non-null values), mean, stddev (sample, divisor
    n - 1, null below two values), min, max.  Unlike ``DataFrame.describe``,
    the result keeps numeric types.  One aggregate, one scan.
    """
    return describe_report(columns).run(df)


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per column: (column_name, n_distinct_approx).

    One scan, no shuffle of rows: each partition builds one compact sketch
    per column (2^lg_config_k buckets; relative standard error about
    1.04 / 2^(lg_config_k / 2), 0.8% at the default 14, so estimates stay
    within 5%) and only the sketches are merged.  Values enter the sketch as
    their 64-bit hash, so empty text counts as a value like any other.
    """
    columns = list(columns or df.columns)
    estimates = []
    for i, c in enumerate(columns):
        value = colref(c)
        sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), lg_config_k)
        estimates.append(F.hll_sketch_estimate(sketch).alias(f"_a{i}"))
    agg = df.agg(*estimates)
    return rows_to_frame(
        agg,
        [
            F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").cast("double").alias("n_distinct_approx"))
            for i, c in enumerate(columns)
        ],
    )
