"""Cleaning reports over the raw listing table: one function per cleaning step.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``app_listings`` (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import dedup as dedup_ops
from storelens.operators.recode_rules import recode_by_rules as apply_rules
from storelens.plans import listings as L
from storelens.session import output_root
from storelens.sources.files import read_table
from storelens.sources.versions import write_version

# SQL fragments for the plain-number grammar and the cleaned listing table.
PLAIN_NUMBER_SQL = r"'^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z'"
WHOLE_NUMBER_SQL = r"'^ *(-?[0-9]+)([.][0-9]+)? *\z'"


def _num(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {PLAIN_NUMBER_SQL}) THEN CAST(trim({x}) AS DOUBLE) END"


def _scaled(x: str) -> str:
    parts = []
    for suffix, factor in L.SIZE_UNITS:
        rest = f"trim(replace({x}, '{suffix}', ''))"
        parts.append(f"WHEN suffix({x}, '{suffix}') THEN CAST(trunc(({_num(rest)}) * {float(factor)}) AS BIGINT)")
    return "CASE " + " ".join(parts) + " END"


RATING_SQL_EXPR = (
    "CASE WHEN rating IN (' navigation', 'Body', 'NaN') THEN NULL WHEN rating = '19' THEN 1.9 "
    f"ELSE {_num('rating')} END"
)
REVIEWS_SQL_EXPR = _num("reviews")
SIZE_SQL_EXPR = _scaled("size")
INSTALLS_SQL_EXPR = (
    "CASE WHEN installs = 'Free' THEN NULL "
    f"WHEN regexp_matches(translate(installs, ',+', ''), {WHOLE_NUMBER_SQL}) "
    f"THEN CAST(regexp_extract(translate(installs, ',+', ''), {WHOLE_NUMBER_SQL}, 1) AS BIGINT) END"
)
TYPE_SQL_EXPR = "coalesce(type, 'Unknown')"
PRICE_SQL_EXPR = _num("replace(price, '$', '')")

# The cleaned listing table as a common table expression named ``cleaned``.
CLEANED_CTE_SQL = f"""
WITH deduped AS (SELECT DISTINCT * FROM app_listings),
typed AS (
  SELECT app, category,
         {RATING_SQL_EXPR} AS rating,
         {SIZE_SQL_EXPR} AS size,
         {REVIEWS_SQL_EXPR} AS reviews,
         {INSTALLS_SQL_EXPR} AS installs,
         {TYPE_SQL_EXPR} AS type,
         {PRICE_SQL_EXPR} AS price,
         content_rating, genre, last_updated
  FROM deduped
),
cleaned AS (SELECT * FROM typed WHERE reviews IS NOT NULL)
"""

CLEAN_LISTINGS_SQL = CLEANED_CTE_SQL + "SELECT * FROM cleaned"
CLEAN_RATING_SQL = f"SELECT rating AS raw_rating, {RATING_SQL_EXPR} AS rating FROM app_listings"
PARSE_REVIEWS_SQL = f"SELECT reviews AS raw_reviews, {REVIEWS_SQL_EXPR} AS reviews FROM app_listings"
PARSE_SIZE_SQL = f"SELECT size AS raw_size, {SIZE_SQL_EXPR} AS size FROM app_listings"
PARSE_INSTALLS_SQL = f"SELECT installs AS raw_installs, {INSTALLS_SQL_EXPR} AS installs FROM app_listings"
FILL_TYPE_SQL = f"SELECT type AS raw_type, {TYPE_SQL_EXPR} AS type FROM app_listings"
PARSE_PRICE_SQL = f"SELECT price AS raw_price, {PRICE_SQL_EXPR} AS price FROM app_listings"
DROP_INVALID_REVIEWS_SQL = f"""
SELECT app, category, rating, size, reviews, installs, type, price, content_rating, genre, last_updated
FROM (SELECT * EXCLUDE (reviews), {REVIEWS_SQL_EXPR} AS reviews FROM app_listings)
WHERE reviews IS NOT NULL
"""
PROJECT_LISTING_SQL = CLEANED_CTE_SQL + "SELECT app, category, rating, installs FROM cleaned"
NUMERIC_RATINGS_SQL = CLEANED_CTE_SQL + "SELECT rating FROM cleaned WHERE rating IS NOT NULL"
DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM app_listings"
DEDUP_AUDIT_SQL = """
SELECT CAST((SELECT count(*) FROM app_listings) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM app_listings)) AS BIGINT) AS rows_after,
       CAST((SELECT count(*) FROM app_listings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_listings)) AS BIGINT)
         AS rows_removed
"""
INVALID_REVIEWS_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM app_listings) WHERE ({REVIEWS_SQL_EXPR}) IS NULL
"""
RECODE_BY_RULES_SQL = """
WITH winners AS (
  SELECT column_name, raw_value, arg_min(clean_value, rule_id) AS clean_value, true AS hit
  FROM recode_rules GROUP BY column_name, raw_value
)
SELECT
""" + ",\n".join(
    f"  CASE WHEN r_{c}.hit THEN r_{c}.clean_value ELSE a.{c} END AS {c}" for c in L.RAW_COLUMNS
) + "\nFROM app_listings a\n" + "\n".join(
    f"LEFT JOIN (SELECT * FROM winners WHERE column_name = '{c}') r_{c} ON a.{c} IS NOT DISTINCT FROM r_{c}.raw_value"
    for c in L.RAW_COLUMNS
)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.read_listings(spark, tables_dir)


def clean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw rating with its cleaned double: sentinels recoded, plain numbers parsed, no range check."""
    raw = _raw(spark, tables_dir)
    return raw.select(F.col("rating").alias("raw_rating"), L.clean_rating(F.col("rating")).alias("rating"))


def parse_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw reviews value with its double value, null unless a plain number."""
    raw = _raw(spark, tables_dir)
    return raw.select(F.col("reviews").alias("raw_reviews"), L.clean_reviews(F.col("reviews")).alias("reviews"))


def parse_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw size with its whole number of bytes (M = 10^6, K/k = 10^3)."""
    raw = _raw(spark, tables_dir)
    return raw.select(F.col("size").alias("raw_size"), L.clean_size(F.col("size")).alias("size"))


def parse_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw install bracket with its 64-bit whole number."""
    raw = _raw(spark, tables_dir)
    return raw.select(F.col("installs").alias("raw_installs"), L.clean_installs(F.col("installs")).alias("installs"))


def fill_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw type with null replaced by 'Unknown'."""
    raw = _raw(spark, tables_dir)
    return raw.select(F.col("type").alias("raw_type"), L.clean_type(F.col("type")).alias("type"))


def parse_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw price with its double amount, null for sentinels and malformed amounts."""
    raw = _raw(spark, tables_dir)
    return raw.select(F.col("price").alias("raw_price"), L.clean_price(F.col("price")).alias("price"))


def drop_invalid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose reviews is a plain number, reviews converted to double; repeats kept."""
    raw = _raw(spark, tables_dir)
    typed = raw.withColumn("reviews", L.clean_reviews(F.col("reviews")))
    return typed.filter(F.col("reviews").isNotNull())


def recode_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the exact-match sentinel rules of ``recode_rules`` applied."""
    rules = spark.read.parquet(f"{tables_dir.rstrip('/')}/recode_rules.parquet")
    return apply_rules(_raw(spark, tables_dir), rules)


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned listing table: whole-row dedup, then typed rating, reviews, size, installs, type, price."""
    return L.cleaned_listings(spark, tables_dir)


def project_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned listings narrowed to the columns of the category and top-k reports."""
    return L.cleaned_listings(spark, tables_dir).select("app", "category", "rating", "installs")


def numeric_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null cleaned ratings, out-of-range values included: the histogram's input."""
    return L.cleaned_listings(spark, tables_dir).select("rating").filter(F.col("rating").isNotNull())


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of each set of raw rows equal in all eleven columns."""
    return dedup_ops.dedup_rows(_raw(spark, tables_dir))


def dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row counts before and after whole-row dedup, and the number removed."""
    return dedup_ops.dedup_audit(_raw(spark, tables_dir))


def invalid_reviews_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicated raw rows dropped by cleaning for a reviews value that is not a plain number.

    The rows are written as a new version of the quarantine table under
    ``out_dir`` (by default a folder of the shared checkpoint location; see
    ``storelens.sources.versions``) and returned as read back from it.
    """
    out_dir = out_dir or output_root(spark, "invalid_reviews_quarantine")
    rejected = L.rejected_rows(dedup_ops.dedup_rows(_raw(spark, tables_dir)))
    return read_table(spark, write_version(rejected, out_dir), L.RAW_SCHEMA)


def shifted_row_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw listing row, realigned where it lost its category (see ``listings.realign_shifted_rows``)."""
    return L.realign_shifted_rows(L.read_listings(spark, tables_dir))
