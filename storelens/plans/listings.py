"""The app-store listing model: raw schema, cleaning rules and the cleaned table.

Raw exports carry eleven text fields.  Cleaning removes whole-row repeats
first and then turns six fields into typed values, one projection and one
filter over the deduplicated rows, so the whole recipe is a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from storelens.functions import fill_null, parse_money, parse_number, parse_scaled, parse_whole, parse_written_date, recode
from storelens.operators.dedup import dedup_rows
from storelens.sources.files import read_table

# The eleven fields of a listing export, in delivered order.
RAW_COLUMNS = (
    "app",
    "category",
    "rating",
    "size",
    "reviews",
    "installs",
    "type",
    "price",
    "content_rating",
    "genre",
    "last_updated",
)
RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

# Types of the cleaned table; the other columns stay text.
CLEAN_TYPES = {"rating": DoubleType(), "size": LongType(), "reviews": DoubleType(), "installs": LongType(), "price": DoubleType()}
CLEAN_SCHEMA = StructType([StructField(c, CLEAN_TYPES.get(c, StringType()), True) for c in RAW_COLUMNS])

# Numeric columns of the cleaned table, in the order reports list them.
NUMERIC_COLUMNS = ("rating", "reviews", "size", "installs", "price")

# Exact-match rating sentinels applied before the number parse: the markers
# ' navigation' (leading space), 'Body' and 'NaN' become null and '19', a
# rating that lost its decimal point, becomes '1.9'.
RATING_SENTINELS = {" navigation": None, "Body": None, "19": "1.9", "NaN": None}

# Size suffixes in the order they are tested, with their decimal byte factors.
SIZE_UNITS = (("M", 1_000_000), ("K", 1_000), ("k", 1_000))

# Installs: 'Free' (a value shifted in from the type column) is null; commas and '+' are removed.
INSTALL_SENTINELS = ("Free",)
INSTALL_STRIP = ",+"

# The app type given to listings delivered without one.
UNKNOWN_TYPE = "Unknown"

# Half-point rating bins: edges and the labels charted for them.
RATING_EDGES = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
RATING_LABELS = ("1.0 - 1.5", "1.6 - 2.0", "2.1 - 2.5", "2.6 - 3.0", "3.1 - 3.5", "3.6 - 4.0", "4.1 - 4.5", "4.6 - 5.0")


def listings_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/app_listings.parquet"


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw listing table, read with the explicit all-text schema."""
    return read_table(spark, listings_path(tables_dir), RAW_SCHEMA)


def clean_rating(c: Column) -> Column:
    """Rating text to double: sentinels recoded, then a plain number or null; no range check."""
    return parse_number(recode(c, RATING_SENTINELS))


def clean_reviews(c: Column) -> Column:
    """Reviews text to double: a plain number or null."""
    return parse_number(c)


def clean_size(c: Column) -> Column:
    """Size text with an M, K or k suffix to whole bytes (decimal units)."""
    return parse_scaled(c, SIZE_UNITS)


def clean_installs(c: Column) -> Column:
    """Install bracket such as '10,000+' to a 64-bit whole number."""
    return parse_whole(c, strip=INSTALL_STRIP, reject=INSTALL_SENTINELS)


def clean_type(c: Column) -> Column:
    """Null type becomes 'Unknown'; every other value is kept as it is."""
    return fill_null(c, UNKNOWN_TYPE)


def clean_price(c: Column) -> Column:
    """Price text such as '$4.99' to double; sentinels and malformed amounts are null."""
    return parse_money(c, "$")


CLEANERS = {
    "rating": clean_rating,
    "reviews": clean_reviews,
    "size": clean_size,
    "installs": clean_installs,
    "type": clean_type,
    "price": clean_price,
}


def clean_rows(df: DataFrame) -> DataFrame:
    """Clean already-deduplicated raw rows: typed columns, rows without valid reviews dropped.

    Columns other than the eleven listing fields (such as sampling keys) are
    carried through after them.
    """
    extra = [c for c in df.columns if c not in RAW_COLUMNS]
    typed = df.select(
        *[(CLEANERS[c](F.col(c)) if c in CLEANERS else F.col(c)).alias(c) for c in RAW_COLUMNS],
        *[F.col(c) for c in extra],
    )
    return typed.filter(F.col("reviews").isNotNull())


def row_key(columns=RAW_COLUMNS):
    """SHA-256 of a whole listing row.

    The row is encoded as JSON with named fields, so null and empty text and
    field boundaries all stay distinct; keyed state then holds 32 bytes per
    distinct row instead of the row itself.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def realign_shifted_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with those that lost their category moved back into place, and ``shifted`` telling which they are.

    Without its category, every later value of a row sits one column too far
    left: the date stands under genre and last_updated is null.  Such a row
    gets a null category, and each value returns to its own column as it is.
    Columns other than the eleven listing fields are carried through.
    """
    extra = [c for c in raw.columns if c not in RAW_COLUMNS]
    shifted = F.col("last_updated").isNull() & parse_written_date("genre").isNotNull()
    moved = {"category": F.lit(None).cast("string")} | {c: F.col(before) for before, c in zip(RAW_COLUMNS[1:], RAW_COLUMNS[2:])}
    return raw.select(*[(F.when(shifted, moved[c]).otherwise(F.col(c)) if c in moved else F.col(c)).alias(c) for c in RAW_COLUMNS], *extra, shifted.alias("shifted"))


def clean_listings_frame(raw: DataFrame) -> DataFrame:
    """Deduplicate whole raw rows, then clean them (see ``clean_rows``)."""
    return clean_rows(dedup_rows(raw.select(*RAW_COLUMNS)))


def rejected_rows(deduped: DataFrame) -> DataFrame:
    """Deduplicated raw rows that cleaning drops because reviews is not a plain number."""
    return deduped.filter(clean_reviews(F.col("reviews")).isNull())


def cleaned_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned listing table computed from the raw table under ``tables_dir``."""
    return clean_listings_frame(read_listings(spark, tables_dir))
