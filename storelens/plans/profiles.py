"""Profile reports of the raw and cleaned listing tables.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``app_listings`` (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import profiling as P
from storelens.operators.ranking import preview
from storelens.plans import listings as L
from storelens.sources.files import read_table
from storelens.plans.cleaning import CLEANED_CTE_SQL

CLEAN_DOUBLE_COLUMNS = tuple(c for c, t in L.CLEAN_TYPES.items() if t.simpleString() == "double")


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


SCHEMA_REPORT_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('raw', {i + 1}, '{c}', 'string')" for i, c in enumerate(L.RAW_COLUMNS)]
    + [f"('clean', {i + 1}, '{f.name}', '{f.dataType.simpleString()}')" for i, f in enumerate(L.CLEAN_SCHEMA.fields)]
) + ") AS t(stage, position, column_name, data_type)"

TABLE_SHAPE_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n_rows, {len(L.RAW_COLUMNS)} AS n_columns FROM app_listings"


def _distinct_sql(c: str) -> str:
    return f"count(DISTINCT {c}) + coalesce(max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0)"


DISTINCT_COUNTS_SQL = _union(
    [f"SELECT '{c}' AS column_name, CAST({_distinct_sql(c)} AS BIGINT) AS n_distinct FROM app_listings" for c in L.RAW_COLUMNS]
)
DUPLICATE_COLUMNS_SQL = _union(
    [f"SELECT '{c}' AS column_name FROM app_listings HAVING {_distinct_sql(c)} < count(*)" for c in L.RAW_COLUMNS]
)
MISSING_COUNTS_SQL = _union(
    [
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL OR length({c}) = 0) AS BIGINT) AS n_missing, "
        f"CAST(count(*) FILTER (WHERE NOT ({c} IS NULL OR length({c}) = 0)) AS BIGINT) AS n_present FROM app_listings"
        for c in L.RAW_COLUMNS
    ]
)
MISSING_REPORT_SQL = f"""
SELECT column_name, n_missing, n_missing::DOUBLE * 100.0 / (n_missing + n_present)::DOUBLE AS pct_missing
FROM ({MISSING_COUNTS_SQL}) WHERE n_missing > 0
"""
RAW_PROFILE_JOB_SQL = _union(
    [
        f"""SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST({_distinct_sql(c)} AS BIGINT) AS n_distinct, {_distinct_sql(c)} < count(*) AS has_duplicates,
       CAST(count(*) FILTER (WHERE {c} IS NULL OR length({c}) = 0) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE NOT ({c} IS NULL OR length({c}) = 0)) AS BIGINT) AS n_present,
       coalesce((count(*) FILTER (WHERE {c} IS NULL OR length({c}) = 0))::DOUBLE * 100.0 / nullif(count(*), 0)::DOUBLE, 0.0) AS pct_missing
FROM app_listings"""
        for i, c in enumerate(L.RAW_COLUMNS)
    ]
)
DESCRIBE_NUMERIC_SQL = CLEANED_CTE_SQL + _union(
    [
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}::DOUBLE) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev, "
        f"min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max FROM cleaned"
        for c in L.NUMERIC_COLUMNS
    ]
)


def _clean_missing_pred(c: str) -> str:
    if c in CLEAN_DOUBLE_COLUMNS:
        return f"{c} IS NULL OR isnan({c})"
    if c in L.CLEAN_TYPES:
        return f"{c} IS NULL"
    return f"{c} IS NULL OR length({c}) = 0"


CLEAN_MISSING_COUNTS_SQL = CLEANED_CTE_SQL + _union(
    [
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_clean_missing_pred(c)}) AS BIGINT) AS n_missing, "
        f"CAST(count(*) FILTER (WHERE NOT ({_clean_missing_pred(c)})) AS BIGINT) AS n_present FROM cleaned"
        for c in L.RAW_COLUMNS
    ]
)


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of the raw and the cleaned listing table, in column order."""
    raw = read_table(spark, L.listings_path(tables_dir))  # the types that the table itself states
    return P.schema_report(spark, {"raw": raw, "clean": L.cleaned_listings(spark, tables_dir)})


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the raw listing table."""
    return P.table_shape(read_table(spark, L.listings_path(tables_dir)))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values per raw column, null counted as a value."""
    return P.distinct_counts(L.read_listings(spark, tables_dir))


def duplicate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw columns that hold some value (null included) more than once."""
    return P.duplicate_columns(L.read_listings(spark, tables_dir))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing (null or empty text) and present counts per raw column."""
    return P.missing_counts(L.read_listings(spark, tables_dir))


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw columns with missing values, with count and percentage of all rows."""
    return P.missing_report(L.read_listings(spark, tables_dir))


def raw_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full profile of every raw column in one report, computed in one aggregate."""
    return P.column_profile(L.read_listings(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the five numeric cleaned columns."""
    return P.describe_numeric(L.cleaned_listings(spark, tables_dir), L.NUMERIC_COLUMNS)


def clean_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and present counts of every cleaned column (numeric doubles count NaN as missing)."""
    return P.missing_counts(L.cleaned_listings(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per raw column, within 5%."""
    return P.approx_distinct_counts(L.read_listings(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty raw rows, untruncated, in no defined order."""
    return preview(L.read_listings(spark, tables_dir), 20)
