"""Batch jobs over listing exports: CSV line ingest, writing cleaned copies, and the cleaning job.

Jobs that write take their output folder as an argument; by default they use
a folder under the session's shared checkpoint location.  Every table is
written as a fresh version (``storelens.sources.versions``), so a rerun on
the same input leaves readers of the latest version the same rows, and no
existing file is ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from storelens.functions import parse_written_date, written_date_format
from storelens.operators.dedup import dedup_rows
from storelens.operators.profiling import column_profile
from storelens.plans import listings as L
from storelens.session import output_root
from storelens.sources.csv_lines import parse_csv_lines
from storelens.sources.files import CSV_COPY_OPTIONS, CSV_WRITE_OPTIONS, read_csv, read_table
from storelens.sources.versions import read_latest, write_version

# Delivered CSV lines: one row per text line of a delivered file.
LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("line", StringType(), True),
    ]
)

# The CSV line parse in plain SQL: fields are taken with a regular
# expression (quoted field or run of non-commas after each comma), enclosing
# quotes stripped and doubled quotes undone; empty fields become null.
_FIELDS_SQL = r"""regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)"""


def _field_sql(i: int) -> str:
    f = f"fields[{i}]"
    return (
        f"nullif(CASE WHEN {f} LIKE '\"%' THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END, '')"
    )


# The last-updated parse in plain SQL: the format is told by its separators, the day checked by the cast.
LAST_UPDATED_PARSE_SQL = r"""
WITH written AS (
    SELECT last_updated AS raw, trim(last_updated, ' ') AS t,
           CASE WHEN regexp_full_match(t, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN 'Month D, YYYY'
                WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'YYYY-MM-DD'
                WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'DD/MM/YYYY' END AS f
    FROM app_listings
), dated AS (
    SELECT raw, f, CAST(CASE f WHEN 'Month D, YYYY' THEN try_strptime(t, '%B %-d, %Y')
                               WHEN 'YYYY-MM-DD' THEN try_strptime(t, '%Y-%m-%d')
                               WHEN 'DD/MM/YYYY' THEN try_strptime(t, '%d/%m/%Y') END AS DATE) AS d
    FROM written
)
SELECT raw AS raw_last_updated, d AS last_updated, CASE WHEN d IS NOT NULL THEN f END AS format FROM dated
"""

def listing_rows_sql(keep: str) -> str:
    """Delivered lines parsed into raw listing rows in plain SQL, after the ``keep`` columns."""
    fields = ", ".join(f"{_field_sql(i + 1)} AS {c}" for i, c in enumerate(L.RAW_COLUMNS))
    return f"SELECT {keep}, {fields} FROM (SELECT *, {_FIELDS_SQL} AS fields FROM listing_csv_lines WHERE line_no > 1 AND length(line) > 0)"


LISTING_CSV_INGEST_SQL = listing_rows_sql("file_name, line_no")


def lines_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/listing_csv_lines.parquet"


def parse_listing_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Raw eleven-field listing rows from delivered CSV lines (header lines and blank lines give none)."""
    return parse_csv_lines(lines, L.RAW_SCHEMA, keep=keep)


def listing_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV lines parsed into raw listing rows: file_name, line_no and the eleven text fields."""
    lines = read_table(spark, lines_path(tables_dir), LINES_SCHEMA)
    return parse_listing_lines(lines)


def write_clean_copies(cleaned: DataFrame, parquet_dir: str, csv_dir: str) -> DataFrame:
    """Write ``cleaned`` as a new version of a Parquet table and of a headed CSV table; return the Parquet copy.

    The CSV copy is produced from the written Parquet copy, so the cleaning
    work (and its shuffle) runs once for both outputs.
    """
    written = read_table(cleaned.sparkSession, write_version(cleaned, parquet_dir), cleaned.schema)
    write_version(written, csv_dir, fmt="csv", options=CSV_WRITE_OPTIONS)
    return written


def read_clean_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the latest headed CSV copy of the cleaned table back with the cleaned schema."""
    return read_latest(spark, csv_dir, L.CLEAN_SCHEMA, fmt="csv", options=CSV_COPY_OPTIONS)


def write_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned listing table as Parquet and as headed CSV; return the Parquet copy read back.

    Each run writes fresh versions under ``out_dir``/parquet and ``out_dir``/csv
    (see ``storelens.sources.versions``); readers of either take the latest.
    """
    out_dir = out_dir or output_root(spark, "write_clean")
    return write_clean_copies(L.cleaned_listings(spark, tables_dir), f"{out_dir}/parquet", f"{out_dir}/csv")


def run_listing_clean_job(raw: DataFrame, out_dir: str) -> DataFrame:
    """Profile, deduplicate, clean and write a raw listing table; return the written cleaned rows.

    Outputs under ``out_dir``; every run writes a fresh version of each,
    which replaces the previous one for readers (``read_latest``):
      raw_profile  one row per raw column (see ``column_profile``)
      dedup_audit  rows_before, rows_after, rows_removed
      listings     the cleaned listing table

    The profile is one aggregate over the raw scan.  The cleaned table is one
    dedup shuffle; the number of distinct rows is observed while that same
    write runs (before rows with invalid reviews are dropped), so the audit
    needs no second pass over the data.
    """
    spark = raw.sparkSession
    raw = raw.select(*L.RAW_COLUMNS)
    profile = read_table(spark, write_version(column_profile(raw), f"{out_dir}/raw_profile"))
    rows_before = profile.agg(F.max("n_rows")).first()[0] or 0

    seen = Observation("dedup")
    deduped = dedup_rows(raw).observe(seen, F.count(F.lit(1)).alias("rows_after"))
    listings = write_version(L.clean_rows(deduped), f"{out_dir}/listings")
    rows_after = int(seen.get.get("rows_after", 0) or 0)

    audit = spark.createDataFrame(
        [(int(rows_before), rows_after, int(rows_before) - rows_after)],
        "rows_before bigint, rows_after bigint, rows_removed bigint",
    )
    write_version(audit.coalesce(1), f"{out_dir}/dedup_audit")
    return read_table(spark, listings, L.CLEAN_SCHEMA)


def listing_clean_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch job over the raw listing table under ``tables_dir`` (see ``run_listing_clean_job``)."""
    out_dir = out_dir or output_root(spark, "listing_clean_job")
    return run_listing_clean_job(L.read_listings(spark, tables_dir), out_dir)


def last_updated_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Last-updated text of every raw listing as a date: raw_last_updated, last_updated and the format it is written in.

    Text in no known format, and days the calendar lacks, have neither date nor
    format.  The number of rows per format (null being one) is written as a new
    version of the table at ``out_dir``/formats.
    """
    text = L.read_listings(spark, tables_dir).select(F.col("last_updated").alias("raw_last_updated"))
    dated = text.withColumn("last_updated", parse_written_date("raw_last_updated"))
    parsed = dated.withColumn("format", F.when(F.col("last_updated").isNotNull(), written_date_format("raw_last_updated")))
    counts = parsed.groupBy("format").agg(F.count("*").alias("n_rows"))
    write_version(counts, f"{out_dir or output_root(spark, 'last_updated_parse')}/formats")
    return parsed


def read_listing_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read delivered listing CSV files: the header line of each file is skipped, fields map by position.

    By default the eleven fields are read with the explicit all-text schema
    (no inference pass, and every dirty value survives as text).  With
    ``infer_types`` Spark infers column types from the data instead, costing
    an extra scan.  Files are read line by line, so large ones split; partition
    folders such as ``file_name=...`` become columns.
    """
    if infer_types:
        return read_csv(spark, path)
    return read_csv(spark, path, L.RAW_SCHEMA)
