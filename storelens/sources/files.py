"""Table readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options for reading and writing listing CSV files: doubled-quote escaping,
# a header line, and text kept exactly as it stands.
# Spark's CSV writer trims leading and trailing white space unless told not to.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "maxColumns": "1000000", **_KEEP_SPACES}
# Our own copies may hold line breaks inside quoted fields.  Delivered files are read line by line,
# so that an unclosed quote spoils one line and large files split.
CSV_COPY_OPTIONS = {**CSV_READ_OPTIONS, "multiLine": "true"}
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true", "quoteAll": "false", **_KEEP_SPACES}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, **options: str) -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` the columns are typed directly and the inference pass is
    skipped (the right choice at scale); without it Spark infers types from
    the data, which costs an extra scan.  ``options`` are passed to the reader.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).options(**options)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed Parquet copy at ``path`` (by default refusing to touch an existing one).

    Jobs that replace tables on rerun write versions instead; see ``storelens.sources.versions``.
    """
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headed CSV files; fields with commas, quotes or line breaks are quoted, inner quotes doubled."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
