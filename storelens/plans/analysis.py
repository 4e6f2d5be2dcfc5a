"""Analyses of the cleaned listing table: rating bins, correlation, category totals, rankings, samples.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``app_listings`` (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators import ranking as R
from storelens.operators import stats as S
from storelens.operators.dedup import dedup_rows
from storelens.plans import listings as L
from storelens.plans.cleaning import CLEANED_CTE_SQL

TOP_N = 5
PARTS = 100  # into which rows with the same installs or rating fall, to tell that they are not all the same row
SAMPLE_SIZE = 10
SAMPLE_SEED = 20240101
CORRELATED_COLUMNS = ("rating", "reviews", "size")

# ---------------------------------------------------------------- orderings


def installs_order() -> tuple[Column, ...]:
    """Categories by total installs, highest first; ties by category, null category last."""
    return (F.col("total_installs").desc_nulls_last(), F.col("category").asc_nulls_last())


def rating_order() -> tuple[Column, ...]:
    """Categories by mean rating rounded to six decimals, highest first; ties by category."""
    return (F.round(F.col("avg_rating"), 6).desc_nulls_last(), F.col("category").asc_nulls_last())


def top_installs_order() -> tuple[Column, ...]:
    """Rows by installs, most first; ties by app, category, rating ascending, nulls last."""
    return (
        F.col("installs").desc_nulls_last(),
        F.col("app").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("rating").asc_nulls_last(),
    )


def top_rating_order() -> tuple[Column, ...]:
    """Rows by rating, highest first; ties by app, category, installs ascending, nulls last."""
    return (
        F.col("rating").desc_nulls_last(),
        F.col("app").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("installs").asc_nulls_last(),
    )


# ---------------------------------------------------------------- equivalent SQL


def _bucket_sql(include_lowest: bool) -> str:
    e = L.RATING_EDGES
    whens = []
    for i in range(1, len(e)):
        lower = f"rating >= {e[i - 1]}" if (include_lowest and i == 1) else f"rating > {e[i - 1]}"
        whens.append(f"WHEN {lower} AND rating <= {e[i]} THEN {i}")
    return "CASE " + " ".join(whens) + " END"


_LABELS_SQL = "(VALUES " + ", ".join(f"({i}, '{lab}')" for i, lab in enumerate(L.RATING_LABELS, start=1)) + ") AS b(bucket, label)"

RATING_BUCKETS_SQL = CLEANED_CTE_SQL + f"""
SELECT c.rating, c.bucket, b.label FROM (
  SELECT rating, CAST({_bucket_sql(False)} AS INTEGER) AS bucket FROM cleaned WHERE rating IS NOT NULL
) c LEFT JOIN {_LABELS_SQL} ON c.bucket = b.bucket
"""


def _histogram_sql(include_lowest: bool) -> str:
    return CLEANED_CTE_SQL + f"""
SELECT CAST(b.bucket AS INTEGER) AS bucket, b.label, CAST(count(c.bucket) AS BIGINT) AS n
FROM {_LABELS_SQL} LEFT JOIN (SELECT {_bucket_sql(include_lowest)} AS bucket FROM cleaned) c ON c.bucket = b.bucket
GROUP BY b.bucket, b.label
"""


RATING_HISTOGRAM_SQL = _histogram_sql(False)
RATING_HISTOGRAM_INCLUDE_LOWEST_SQL = _histogram_sql(True)


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return (
            f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count({a}) >= 2 AND min({a}) < max({a}) THEN 1.0 END AS r "
            "FROM cleaned"
        )
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
        f"AND min({a}) FILTER (WHERE {both}) < max({a}) FILTER (WHERE {both}) "
        f"AND min({b}) FILTER (WHERE {both}) < max({b}) FILTER (WHERE {both}) "
        f"THEN greatest(-1.0, least(1.0, corr({a}::DOUBLE, {b}::DOUBLE))) END AS r FROM cleaned"
    )


CORRELATION_MATRIX_SQL = CLEANED_CTE_SQL + "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in CORRELATED_COLUMNS for b in CORRELATED_COLUMNS
)

_SUMMARY_CTE_SQL = CLEANED_CTE_SQL + f""",
summary AS (
  SELECT category, CAST(sum(installs) AS BIGINT) AS total_installs, avg(rating) AS avg_rating
  FROM cleaned GROUP BY category
)
"""
CATEGORY_SUMMARY_SQL = _SUMMARY_CTE_SQL + "SELECT category, total_installs, avg_rating FROM summary"
_INSTALLS_ORDER_SQL = "total_installs DESC NULLS LAST, category ASC NULLS LAST"
_RATING_ORDER_SQL = "round(avg_rating, 6) DESC NULLS LAST, category ASC NULLS LAST"
CATEGORIES_BY_INSTALLS_SQL = _SUMMARY_CTE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY {_INSTALLS_ORDER_SQL}) AS INTEGER) AS position,
       category, total_installs, avg_rating FROM summary
"""
CATEGORIES_BY_RATING_SQL = _SUMMARY_CTE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY {_RATING_ORDER_SQL}) AS INTEGER) AS position,
       category, avg_rating, total_installs FROM summary
"""
CATEGORY_REPORT_SQL = _SUMMARY_CTE_SQL + f"""
SELECT category, total_installs, avg_rating,
       CAST(row_number() OVER (ORDER BY {_INSTALLS_ORDER_SQL}) AS INTEGER) AS installs_position,
       CAST(row_number() OVER (ORDER BY {_RATING_ORDER_SQL}) AS INTEGER) AS rating_position
FROM summary
"""
_TOP_INSTALLS_ORDER_SQL = "installs DESC NULLS LAST, app ASC NULLS LAST, category ASC NULLS LAST, rating ASC NULLS LAST"
_TOP_RATING_ORDER_SQL = "rating DESC NULLS LAST, app ASC NULLS LAST, category ASC NULLS LAST, installs ASC NULLS LAST"
_TOP_CTE_SQL = CLEANED_CTE_SQL + f""",
top_installs AS (
  SELECT CAST(row_number() OVER (ORDER BY {_TOP_INSTALLS_ORDER_SQL}) AS INTEGER) AS position, app, category, rating, installs
  FROM cleaned ORDER BY {_TOP_INSTALLS_ORDER_SQL} LIMIT {TOP_N}
),
top_rating AS (
  SELECT CAST(row_number() OVER (ORDER BY {_TOP_RATING_ORDER_SQL}) AS INTEGER) AS position, app, category, rating, installs
  FROM cleaned ORDER BY {_TOP_RATING_ORDER_SQL} LIMIT {TOP_N}
)
"""
TOP_BY_INSTALLS_SQL = _TOP_CTE_SQL + "SELECT * FROM top_installs"
TOP_BY_RATING_SQL = _TOP_CTE_SQL + "SELECT * FROM top_rating"
TOP_RATED_CATEGORIES_SQL = _TOP_CTE_SQL + "SELECT position, app, rating, category FROM top_rating"
TOP_APP_MEANS_SQL = _TOP_CTE_SQL + f"""
SELECT 'installs' AS measure, app, avg(installs::DOUBLE) AS mean_value FROM top_installs GROUP BY app
UNION ALL
SELECT 'rating' AS measure, app, avg(rating) AS mean_value FROM top_rating GROUP BY app
"""

# ---------------------------------------------------------------- reports


def rating_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null cleaned rating with its half-point bin (lower edge excluded) and label."""
    ratings = L.cleaned_listings(spark, tables_dir).select("rating").filter(F.col("rating").isNotNull())
    return S.bucketize(ratings, "rating", L.RATING_EDGES, L.RATING_LABELS)


def _histogram(spark: SparkSession, tables_dir: str, include_lowest: bool) -> DataFrame:
    cleaned = L.cleaned_listings(spark, tables_dir)
    return S.histogram(cleaned, "rating", L.RATING_EDGES, L.RATING_LABELS, include_lowest=include_lowest)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ratings counted per half-point bin, all eight bins, lower edges excluded."""
    return _histogram(spark, tables_dir, include_lowest=False)


def rating_histogram_include_lowest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``rating_histogram`` with the first bin closed on the left, so 1.0 is counted."""
    return _histogram(spark, tables_dir, include_lowest=True)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of rating, reviews and size, each pair over its pairwise-complete rows."""
    return S.correlation_matrix(L.cleaned_listings(spark, tables_dir), CORRELATED_COLUMNS)


def summarize_categories(cleaned: DataFrame) -> DataFrame:
    """(category, total_installs, avg_rating) per category value, null category one group."""
    return S.group_summary(cleaned, "category", "installs", "rating", "total_installs", "avg_rating")


def rank_categories(summary: DataFrame) -> DataFrame:
    """Category totals with their position by installs and by mean rating."""
    ranked = R.with_positions(R.with_positions(summary, installs_order(), "installs_position"), rating_order(), "rating_position")
    return ranked.select("category", "total_installs", "avg_rating", "installs_position", "rating_position")


def top_rows(cleaned: DataFrame, by: str) -> DataFrame:
    """The ``TOP_N`` cleaned rows by installs or by rating, with positions."""
    order = top_installs_order() if by == "installs" else top_rating_order()
    top = R.top_k(cleaned.select("app", "category", "rating", "installs"), TOP_N, order)
    return top.select("position", "app", "category", "rating", "installs")


def reached_by_top_rows(rows: DataFrame) -> DataFrame:
    """One row: installs and rating that at least ``TOP_N`` different rows reach; null where fewer have a value.

    ``rows`` are cleaned rows that may repeat.  Copies of a row fall into the same of a few
    parts, so rows in different parts differ, and it is enough to look at the values of each part.
    """
    part = F.pmod(F.xxhash64("app", "reviews", "last_updated"), F.lit(PARTS)).alias("part")
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), part) for m in ("installs", "rating")])
    place = F.row_number().over(Window.partitionBy("measure").orderBy(F.col("value").desc_nulls_last()))
    last = rows.select(F.inline(measures)).distinct().withColumn("place", place).where(F.col("place") == TOP_N)
    return last.agg(*[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in ("installs", "rating")])


def app_means(cleaned: DataFrame) -> DataFrame:
    """Per app, the mean measure among the top rows by installs and by rating."""
    return _app_means(top_rows(cleaned, "installs"), "installs").unionByName(
        _app_means(top_rows(cleaned, "rating"), "rating")
    )


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, total installs and unweighted mean rating of the cleaned listings."""
    return summarize_categories(L.cleaned_listings(spark, tables_dir))


def categories_by_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All categories with their position by total installs, highest first."""
    ranked = R.with_positions(category_summary(spark, tables_dir), installs_order())
    return ranked.select("position", "category", "total_installs", "avg_rating")


def categories_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All categories with their position by mean rating (rounded to six decimals), highest first."""
    ranked = R.with_positions(category_summary(spark, tables_dir), rating_order())
    return ranked.select("position", "category", "avg_rating", "total_installs")


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals with the category's position in both rankings."""
    return rank_categories(category_summary(spark, tables_dir))


def top_by_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cleaned rows with the most installs, ties broken by app, category, rating."""
    return top_rows(L.cleaned_listings(spark, tables_dir), "installs")


def top_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cleaned rows with the highest rating (no minimum review count)."""
    return top_rows(L.cleaned_listings(spark, tables_dir), "rating")


def top_rated_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five top-rated rows shown as app, rating and category."""
    return top_by_rating(spark, tables_dir).select("position", "app", "rating", "category")


def _app_means(top: DataFrame, measure: str) -> DataFrame:
    mean = F.avg(F.col(measure).cast("double"))
    return top.groupBy("app").agg(mean.alias("mean_value")).select(
        F.lit(measure).alias("measure"), "app", "mean_value"
    )


def top_app_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, the mean measure among the top five rows by installs and by rating (one bar per app).

    Rows below what ``reached_by_top_rows`` tells can be in neither, and Spark drops them before the dedup.
    """
    reached = reached_by_top_rows(L.clean_rows(L.read_listings(spark, tables_dir))).select(F.struct("installs", "rating")).scalar()
    can_lead = [reached[m].isNull() | (F.col(m) >= reached[m]) for m in ("installs", "rating")]
    return app_means(L.cleaned_listings(spark, tables_dir).where(can_lead[0] | can_lead[1]))


def sample_prices(raw: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` cleaned prices drawn without replacement, repeatable for ``seed``.

    Every deduplicated raw row gets a seeded hash key before cleaning, so the
    draw depends only on the seed and the data, not on partitioning; the n
    smallest keys win through a distributed top-k.
    """
    deduped = dedup_rows(raw.select(*L.RAW_COLUMNS))
    keyed = deduped.withColumns(
        {
            "_k1": R.sample_key(seed, L.RAW_COLUMNS),
            "_k2": R.sample_key(seed + 1, L.RAW_COLUMNS),
        }
    )
    cleaned = L.clean_rows(keyed)
    tie_break: list[Column] = [F.col("_k2")] + [F.col(c).asc_nulls_last() for c in L.RAW_COLUMNS]
    return R.sample_rows(cleaned, n, F.col("_k1"), tie_break).select("price")


def random_sample(spark: SparkSession, tables_dir: str, seed: int = SAMPLE_SEED, n: int = SAMPLE_SIZE) -> DataFrame:
    """Ten cleaned prices at random without replacement, nulls included, fixed by ``seed``."""
    return sample_prices(L.read_listings(spark, tables_dir), n, seed)


PRICE_SUMMARY_BY_TYPE_SQL = CLEANED_CTE_SQL + """
SELECT type, CAST(count(*) AS BIGINT) AS n_listings, CAST(count(price) AS BIGINT) AS n_prices,
  CAST(count(*) FILTER (WHERE price > 0) AS BIGINT) AS n_above_zero, avg(price) AS mean_price, max(price) AS max_price
FROM cleaned GROUP BY type
"""

GENRE_SPLIT_COUNTS_SQL = CLEANED_CTE_SQL + """,
parts AS (
  SELECT unnest(CASE WHEN genre IS NULL THEN [NULL] ELSE list_distinct(string_split(genre, ';')) END) AS genre FROM cleaned
)
SELECT genre, CAST(count(*) AS BIGINT) AS n_listings, count(*)::DOUBLE / (SELECT count(*) FROM cleaned) AS share
FROM parts GROUP BY genre
"""


def price_summary_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned prices per app type: shows paid listings without a price and free ones with one."""
    price = F.col("price")
    return L.cleaned_listings(spark, tables_dir).groupBy("type").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count(price).alias("n_prices"),
        F.count_if(price > 0).alias("n_above_zero"),
        F.avg(price).alias("mean_price"),
        F.max(price).alias("max_price"),
    )


def genre_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings per single genre, values split at ';', with the share of all cleaned listings.

    Rows are counted per genre value first, so only one row per value is split.
    """
    values = L.cleaned_listings(spark, tables_dir).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("total", F.sum("n").over(Window.partitionBy(F.lit(1))))  # before rows multiply
    parts = F.when(F.col("genre").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array_distinct(F.split("genre", ";")))
    single = values.select("n", "total", F.explode(parts).alias("genre"))
    counted = single.groupBy("genre").agg(F.sum("n").alias("n_listings"), F.max("total").alias("total"))
    return counted.select("genre", "n_listings", (F.col("n_listings") / F.col("total")).alias("share"))
