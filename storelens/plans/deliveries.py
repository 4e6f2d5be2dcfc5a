"""Reports over delivered listing exports: what became of every line, and how each app changed from export to export.

File names carry the export date, so exports follow each other by file name,
whenever they arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.plans import listings as L
from storelens.plans.cleaning import INSTALLS_SQL_EXPR, PRICE_SQL_EXPR, RATING_SQL_EXPR, REVIEWS_SQL_EXPR, SIZE_SQL_EXPR, TYPE_SQL_EXPR
from storelens.plans.jobs import LINES_SCHEMA, lines_path, listing_rows_sql, parse_listing_lines
from storelens.session import output_root
from storelens.sources.csv_lines import count_fields
from storelens.sources.files import read_table
from storelens.sources.versions import write_version

# Columns whose values make up a period of an app's history.
HISTORY_COLUMNS = ("category", "type", "price", "content_rating", "genre")
# Measures whose change from export to export is reported.
GROWTH_COLUMNS = ("reviews", "installs", "rating")

# The same reports in plain SQL (DuckDB dialect) over a view listing_csv_lines.
DELIVERED_CTE_SQL = f"""
WITH rows AS ({listing_rows_sql("file_name, line_no, line_id, arrived_at")}),
delivered AS (
  SELECT file_name, line_no, line_id, app, category, {RATING_SQL_EXPR} AS rating, {SIZE_SQL_EXPR} AS size, {REVIEWS_SQL_EXPR} AS reviews,
         {INSTALLS_SQL_EXPR} AS installs, {TYPE_SQL_EXPR} AS type, {PRICE_SQL_EXPR} AS price, content_rating, genre, last_updated
  FROM rows WHERE ({REVIEWS_SQL_EXPR}) IS NOT NULL
), exports AS (
  SELECT * FROM delivered WHERE app IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app, file_name ORDER BY line_no DESC, line_id DESC) = 1
)
"""
APP_GROWTH_JOB_SQL = DELIVERED_CTE_SQL + """
SELECT app, file_name, lag(file_name) OVER w AS previous_file, reviews, installs, rating,
       reviews - lag(reviews) OVER w AS reviews_change, installs - lag(installs) OVER w AS installs_change, rating - lag(rating) OVER w AS rating_change
FROM exports WINDOW w AS (PARTITION BY app ORDER BY file_name)
"""
LISTING_HISTORY_JOB_SQL = DELIVERED_CTE_SQL + """
, texts AS (SELECT *, to_json([category, type, CAST(price AS VARCHAR), content_rating, genre]) AS held FROM exports),
marked AS (SELECT *, lag(held) OVER w IS DISTINCT FROM held AS starts, max(file_name) OVER (PARTITION BY app) AS latest FROM texts WINDOW w AS (PARTITION BY app ORDER BY file_name)),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY app ORDER BY file_name) AS period FROM marked)
SELECT app, any_value(category) AS category, any_value(type) AS type, any_value(price) AS price, any_value(content_rating) AS content_rating,
       any_value(genre) AS genre, min(file_name) AS first_file, max(file_name) AS last_file, count(*) AS n_files, max(file_name) = any_value(latest) AS is_current
FROM numbered GROUP BY app, period
"""
FILE_ACCOUNTS_SQL = f"""
WITH rows AS ({listing_rows_sql("file_name, arrived_at, line_id, len(fields) AS n_fields")}),
judged AS (
  SELECT file_name, n_fields, ({REVIEWS_SQL_EXPR}) IS NOT NULL AS valid,
         row_number() OVER (PARTITION BY {", ".join(L.RAW_COLUMNS)} ORDER BY arrived_at, line_id) > 1 AS repeated
  FROM rows
), data AS (
  SELECT file_name, count_if(repeated) AS n_repeated, count_if(NOT repeated AND NOT valid) AS n_rejected, count_if(NOT repeated AND valid) AS n_loaded,
         count_if(n_fields < 11) AS n_short, count_if(n_fields > 11) AS n_surplus
  FROM judged GROUP BY file_name
), files AS (
  SELECT file_name, count(*) AS n_lines, count_if(line_no = 1) AS n_header, count_if(line_no <> 1 AND length(line) = 0) AS n_blank,
         max(line_no) - count(DISTINCT line_no) AS n_missing
  FROM listing_csv_lines GROUP BY file_name
)
SELECT file_name, n_lines, n_header, n_blank, {", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in ("n_repeated", "n_rejected", "n_loaded", "n_short", "n_surplus"))}, n_missing
FROM files LEFT JOIN data USING (file_name)
"""


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, lines_path(tables_dir), LINES_SCHEMA)


def clean_delivered_rows(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "line_id")) -> DataFrame:
    """Cleaned listing rows of delivered lines, repeats included, followed by the ``keep`` columns; rows without valid reviews are left out."""
    return L.clean_rows(parse_listing_lines(lines, keep=keep))


def app_exports(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per app and file that lists it: app, file_name and ``columns`` of the app's last line in that file.

    Each task first reduces its own lines to one per app and file, so an app with very
    many lines costs no more than others.
    """
    rows = clean_delivered_rows(lines).where("app is not null")
    last = F.max(F.struct("line_no", "line_id", *columns)).alias("last")
    return rows.groupBy("app", "file_name").agg(last).select("app", "file_name", *[F.col("last")[c].alias(c) for c in columns])


def app_growth(lines: DataFrame) -> DataFrame:
    """Every export of every app with the app's previous export and how reviews, installs and rating moved since.

    An export that leaves the app out is skipped over.  A change is null where either
    value is null, and for an app's first export.
    """
    exports = app_exports(lines, GROWTH_COLUMNS)
    in_order = Window.partitionBy("app").orderBy("file_name")  # at most one row per delivered file
    before = lambda c: F.lag(c).over(in_order)
    changes = [(F.col(c) - before(c)).alias(f"{c}_change") for c in GROWTH_COLUMNS]
    return exports.select("app", "file_name", before("file_name").alias("previous_file"), *GROWTH_COLUMNS, *changes)


def app_growth_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the growth of every app over the delivered exports as a new version of the table at ``out_dir``; return it (see ``app_growth``)."""
    growth = app_growth(read_lines(spark, tables_dir))
    return read_table(spark, write_version(growth, out_dir or output_root(spark, "app_growth_job")), growth.schema)


def listing_history(lines: DataFrame) -> DataFrame:
    """Periods in which an app kept its category, type, price, content rating and genre, over the exports that list it.

    One row per period with its first and last file, the number of files, and whether it
    is the app's latest.  Values that come back after a change start a new period.
    """
    exports = app_exports(lines, HISTORY_COLUMNS)
    in_order = Window.partitionBy("app").orderBy("file_name")
    values = F.struct(*HISTORY_COLUMNS)
    starts = F.lag(F.lit(1)).over(in_order).isNull() | ~F.lag(values).over(in_order).eqNullSafe(values)
    numbered = exports.withColumn("starts", starts).withColumn("period", F.sum(F.col("starts").cast("int")).over(in_order))
    latest = F.lead(F.lit(1)).over(in_order).isNull()
    return (
        numbered.withColumn("latest", latest)
        .groupBy("app", "period")
        .agg(
            *[F.first(c).alias(c) for c in HISTORY_COLUMNS],
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            F.count("*").alias("n_files"),
            F.max("latest").alias("is_current"),
        )
        .drop("period")
    )


def listing_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every app's history as a new version of the table at ``out_dir``; return it (see ``listing_history``).

    A rerun after a late file replaces the periods that the file extends, splits or joins.
    """
    history = listing_history(read_lines(spark, tables_dir))
    return read_table(spark, write_version(history, out_dir or output_root(spark, "listing_history_job")), history.schema)


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def file_accounts(lines: DataFrame) -> DataFrame:
    """What became of the lines of every delivered file.

    One row per file: n_lines; then header, blank, repeated, rejected and loaded lines,
    which add up to it; lines with too few or too many fields (n_short, n_surplus); and
    n_missing, the line numbers up to the file's last that no line has.  A line is
    repeated where an earlier one, by arrival and then line id, of any file has the same
    eleven fields, and rejected where its reviews are not a number.

    Two things are learned apart and joined by file.  Line numbers are kept as bitmaps of
    32,768 numbers each.  Of every distinct row only the first line counts for its file,
    and a file's repeated lines are what is left, so no line is looked up again.
    """
    data = (F.col("line_no") > 1) & (F.length("line") > 0)
    small = lines.select(  # the text itself stays out of the aggregate
        "file_name", "line_no", F.when(data, count_fields(F.col("line"))).alias("fields"), ((F.col("line_no") != 1) & (F.length("line") == 0)).alias("blank")
    )
    counted = small.groupBy("file_name", F.bitmap_bucket_number("line_no").alias("bucket")).agg(
        F.count("*").alias("n_lines"),
        _count(F.col("line_no") == 1).alias("n_header"),
        _count(F.col("blank")).alias("n_blank"),
        _count(F.col("fields").isNotNull()).alias("n_data"),
        _count(F.col("fields") < len(L.RAW_COLUMNS)).alias("n_short"),
        _count(F.col("fields") > len(L.RAW_COLUMNS)).alias("n_surplus"),
        F.max("line_no").cast("long").alias("last_line"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(F.when(F.col("line_no") > 0, F.col("line_no"))))).alias("n_numbers"),
    )
    names = ("n_lines", "n_header", "n_blank", "n_data", "n_short", "n_surplus", "n_numbers")
    files = counted.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in names], F.max("last_line").alias("last_line"))

    rows = parse_listing_lines(lines, keep=("file_name", "arrived_at", "line_id"))
    valid = L.clean_reviews(F.col("reviews")).isNotNull()
    firsts = rows.groupBy(L.row_key().alias("row")).agg(F.min(F.struct("arrived_at", "line_id", "file_name", valid.alias("valid"))).alias("first"))
    kept = firsts.groupBy("first.file_name").agg(_count(F.col("first.valid")).alias("n_loaded"), _count(~F.col("first.valid")).alias("n_rejected"))
    own = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return files.join(kept, "file_name", "left").select(
        "file_name", "n_lines", "n_header", "n_blank",
        (F.col("n_data") - F.coalesce("n_loaded", F.lit(0)) - F.coalesce("n_rejected", F.lit(0))).alias("n_repeated"),
        own("n_rejected"), own("n_loaded"), "n_short", "n_surplus",
        (F.greatest("last_line", F.lit(0)) - F.col("n_numbers")).alias("n_missing"),
    )


def reconcile_deliveries(lines: DataFrame, loaded: DataFrame, out_dir: str) -> DataFrame:
    """Account for every delivered line and compare with the listing table that the ingest wrote from these lines.

    Writes new versions of two tables under ``out_dir`` and returns the first:
      files    one row per file (see ``file_accounts``)
      balance  n_loaded by the accounts, n_written rows found, and n_unaccounted, their difference
    """
    spark, accounts = lines.sparkSession, file_accounts(lines)
    files = read_table(spark, write_version(accounts, f"{out_dir}/files"), accounts.schema)
    total = files.agg(F.coalesce(F.sum("n_loaded"), F.lit(0)).alias("n_loaded"))
    balance = total.crossJoin(loaded.agg(F.count("*").alias("n_written")))  # one row each
    write_version(balance.withColumn("n_unaccounted", F.col("n_loaded") - F.col("n_written")), f"{out_dir}/balance")
    return files
