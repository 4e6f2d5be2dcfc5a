"""Small summaries kept while export files arrive: quantiles per category, apps per month, a random sample per category.

Each summary can be merged with others of its kind.  So new lines are summarised on
their own and merged with what is stored, and earlier lines are never read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.plans import listings as L
from storelens.plans.deliveries import clean_delivered_rows
from storelens.plans.jobs import parse_listing_lines
from storelens.sources.versions import latest_version, read_batches, write_batch, write_version

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
QUANTILE_SIZE = 800  # of a sketch: ranks are off by about 0.004, merged ones too
QUANTILE_SCHEMA = "file_name string, category string, column_name string, n long, sketch binary"
OVERLAP_BITS = 14  # 16,384 hashes a month: estimates are off by about 0.8 % of the apps of both months
SAMPLE_KEY = "_row_key"


def _start(lines: DataFrame, summarise: Callable[[DataFrame, int], object], checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(lambda batch, number: summarise(batch, number) and None).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def summarise_quantiles(lines: DataFrame) -> DataFrame:
    """One quantile sketch (KLL) per file, category and numeric column of the cleaned rows, repeats included."""
    rows = clean_delivered_rows(lines, keep=("file_name",))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in L.NUMERIC_COLUMNS])
    return rows.select("file_name", "category", F.inline(values)).groupBy("file_name", "category", "column_name").agg(
        F.count("value").alias("n"), F.kll_sketch_agg_double("value", F.lit(QUANTILE_SIZE)).alias("sketch")
    )


def start_quantile_summaries(lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Add the sketches of every file that arrives to the table at ``table_dir``."""
    return _start(lines, lambda batch, number: write_batch(summarise_quantiles(batch), table_dir, number), checkpoint_dir, available_now)


def read_quantile_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, table_dir, QUANTILE_SCHEMA)


def category_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles per category and column, merged from the sketches of any choice of files; null where there are no values."""
    merged = summaries.groupBy("category", "column_name").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(QUANTILE_SIZE)).alias("sketch"))
    found = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select("category", "column_name", "n", *found)


def summarise_months(lines: DataFrame) -> DataFrame:
    """One sketch (theta) of the apps delivered in each month, UTC: month and sketch."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    rows = parse_listing_lines(lines, keep=("arrived_at",)).where("app is not null")
    return rows.groupBy(F.date_format(day, "yyyy-MM").alias("month")).agg(F.theta_sketch_agg(F.xxhash64("app"), OVERLAP_BITS).alias("sketch"))


def start_month_summaries(lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep one summary per month at ``table_dir`` (read it with ``versions.read_latest``).

    Summaries of a batch that is repeated after a failure merge into the same result.
    """

    def merge(batch: DataFrame, _number: int) -> str:
        both, stored = summarise_months(batch), latest_version(batch.sparkSession, table_dir)
        if stored:
            both = both.unionByName(batch.sparkSession.read.parquet(stored))
        return write_version(both.groupBy("month").agg(F.theta_union_agg("sketch", OVERLAP_BITS).alias("sketch")), table_dir)

    return _start(lines, merge, checkpoint_dir, available_now)


def app_overlap(months: DataFrame) -> DataFrame:
    """For every pair of months, how many apps both have, and each alone: estimates from one summary per month."""
    a = months.select(F.col("month").alias("month_a"), F.col("sketch").alias("a"))
    b = months.select(F.col("month").alias("month_b"), F.col("sketch").alias("b"))
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, F.col("month_a") <= F.col("month_b")).select(
        "month_a", "month_b",
        count(F.theta_intersection("a", "b")).alias("n_both"),
        count(F.theta_difference("a", "b")).alias("n_only_a"),
        count(F.theta_difference("b", "a")).alias("n_only_b"),
    )


def _least_keys(keyed: DataFrame, n: int, seed: int) -> DataFrame:
    """For each category, the rows with the ``n`` smallest random numbers, one of each raw row.

    The number is fixed by the seed and the raw row, so repeated lines draw the same one.
    Each task keeps its own smallest first, so large categories cost no more than others.
    """
    number = F.xxhash64(F.lit(seed), SAMPLE_KEY)
    place = F.dense_rank().over(Window.partitionBy("category").orderBy("_number", SAMPLE_KEY))
    return keyed.withColumn("_number", number).withColumn("_place", place).where(F.col("_place") <= n).drop("_number", "_place").dropDuplicates([SAMPLE_KEY])


def sample_listings(lines: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """A random sample of up to ``n`` cleaned listings per category, each with the key of its raw row."""
    keyed = parse_listing_lines(lines, keep=()).withColumn(SAMPLE_KEY, L.row_key())
    return _least_keys(L.clean_rows(keyed), n, seed)


def start_listing_sample(lines: DataFrame, table_dir: str, checkpoint_dir: str, n: int = 100, seed: int = 0, available_now: bool = True) -> StreamingQuery:
    """Keep a random sample of cleaned listings per category at ``table_dir`` (see ``read_listing_sample``).

    The sample depends on the seed and the lines alone, not on arrival, batches, stops or
    repeated lines: merging a batch twice changes nothing.
    """

    def merge(batch: DataFrame, _number: int) -> str:
        both, stored = sample_listings(batch, n, seed), latest_version(batch.sparkSession, table_dir)
        if stored:
            both = _least_keys(both.unionByName(batch.sparkSession.read.parquet(stored)), n, seed)
        return write_version(both, table_dir)

    return _start(lines, merge, checkpoint_dir, available_now)


def read_listing_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current sample: cleaned listings, up to the chosen number per category; empty before the first batch."""
    stored = latest_version(spark, table_dir)
    return spark.read.parquet(stored).select(*L.RAW_COLUMNS) if stored else spark.createDataFrame([], L.CLEAN_SCHEMA)
