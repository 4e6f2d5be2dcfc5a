"""The whole listing analysis as one job: clean once, then every report from the written table.

A naive script repeats the scan and the dedup shuffle for every report it
prints.  Here the raw table is scanned for its profile, deduplicated and
cleaned once into a written table (which also cuts the lineage, so a lost
executor never re-runs the dedup for a later report).  The reports that are
global aggregates share one fused aggregate, a single scan of that table;
the grouped and top-k reports read only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import profiling as P
from storelens.operators import ranking as R
from storelens.operators import stats as S
from storelens.operators import AggregateReport, fused_aggregate
from storelens.plans import analysis as A
from storelens.plans import listings as L
from storelens.plans.jobs import run_listing_clean_job
from storelens.session import output_root
from storelens.sources.files import read_table
from storelens.sources.versions import latest_version, write_version


def _price_sample(cleaned: DataFrame, seed: int) -> DataFrame:
    key = R.sample_key(seed, L.RAW_COLUMNS)
    tie_break = [F.col(c).asc_nulls_last() for c in L.RAW_COLUMNS]
    return R.sample_rows(cleaned, A.SAMPLE_SIZE, key, tie_break).select("price")


def fused_reports(cleaned: DataFrame) -> dict[str, AggregateReport]:
    """The reports that are one global aggregate each; computed together in one scan."""
    return {
        "describe_numeric": P.describe_report(L.NUMERIC_COLUMNS),
        "clean_missing_counts": P.missing_counts_report(cleaned),
        "rating_histogram": S.histogram_report("rating", L.RATING_EDGES, L.RATING_LABELS),
        "correlation_matrix": S.correlation_report(A.CORRELATED_COLUMNS),
    }


def listing_reports(cleaned: DataFrame, seed: int = A.SAMPLE_SEED) -> dict[str, DataFrame]:
    """Every report over an already cleaned listing table, by name (all lazy, each its own scan)."""
    reports = {name: part.run(cleaned) for name, part in fused_reports(cleaned).items()}
    reports.update(_grouped_reports(cleaned, seed))
    return reports


def _grouped_reports(cleaned: DataFrame, seed: int) -> dict[str, DataFrame]:
    return {
        "category_report": A.rank_categories(A.summarize_categories(cleaned)),
        "top_by_installs": A.top_rows(cleaned, "installs"),
        "top_by_rating": A.top_rows(cleaned, "rating"),
        "top_app_means": A.app_means(cleaned),
        "price_sample": _price_sample(cleaned, seed),
    }


def run_listing_report(raw: DataFrame, out_dir: str, seed: int = A.SAMPLE_SEED) -> dict[str, str]:
    """Run the full analysis of a raw listing table; return the folder of every written table.

    Writes raw_profile, dedup_audit and listings (see ``run_listing_clean_job``),
    then reads the cleaned table back.  Each table is written as a fresh
    version (``storelens.sources.versions``) and the returned folders are
    those versions.  The four global-aggregate reports are
    computed in one fused aggregate (one scan of the cleaned table), written
    as a one-row table and split into their reports; the category report, the
    top-k lists and the price sample take one column-pruned scan each.
    """
    spark = raw.sparkSession
    cleaned = run_listing_clean_job(raw, out_dir)
    written = {name: latest_version(spark, f"{out_dir}/{name}") for name in ("raw_profile", "dedup_audit", "listings")}

    parts = fused_reports(cleaned)
    aggregates = read_table(spark, write_version(fused_aggregate(cleaned, parts), f"{out_dir}/aggregates"))
    reports = {name: part.rows(aggregates) for name, part in parts.items()}
    reports.update(_grouped_reports(cleaned, seed))
    for name, report in reports.items():
        written[name] = write_version(report.coalesce(1), f"{out_dir}/{name}")
    return written


def written_tables(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(table_name, n_rows) of every written table, counted from the files (one small job)."""
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, path in written.items()
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def listing_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole analysis over the raw listing table under ``tables_dir``.

    Returns one row per written table with its row count; the tables
    themselves are under ``out_dir`` (by default a folder of the shared
    checkpoint location).
    """
    out_dir = out_dir or output_root(spark, "listing_report")
    return written_tables(spark, run_listing_report(L.read_listings(spark, tables_dir), out_dir))
