"""Physical plan checks: no Python in the hot path, one scan per report, pushed-down columns, top-k without a sort."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from storelens.plans import analysis, cleaning, jobs, profiles, report
from storelens.plans import listings as L
from tests.compare import assert_same_rows
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))


def shuffles(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", text, re.M))


QUERIES = [
    getattr(m, n)
    for m, names in (
        (cleaning, ["clean_listings", "parse_size", "recode_by_rules", "dedup_audit"]),
        (profiles, ["raw_profile_job", "missing_counts", "describe_numeric", "approx_distinct_counts"]),
        (analysis, ["category_summary", "correlation_matrix", "rating_histogram", "top_by_installs", "random_sample"]),
    )
    for n in names
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plans(spark, query):
    text = plan(query(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_clean_listings_is_one_scan_one_shuffle(spark):
    text = plan(cleaning.clean_listings(spark, data_dir("sf0.001")))
    assert scans(text) == 1 and shuffles(text) == 1


def test_cleaner_reads_only_its_column(spark):
    text = plan(cleaning.parse_price(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<price:string>" in text


def test_profiles_scan_once(spark):
    for query in (profiles.raw_profile_job, profiles.missing_counts, profiles.approx_distinct_counts):
        text = plan(query(spark, data_dir("sf0.001")))
        assert scans(text) == 1, query.__name__
    missing = plan(profiles.missing_counts(spark, data_dir("sf0.001")))
    assert "hashpartitioning" not in missing


def test_top_k_does_not_sort_the_table(spark):
    text = plan(analysis.top_by_installs(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text and "rangepartitioning" not in text


def test_top_app_means_dedup_only_rows_that_can_lead(spark, scratch):
    # Made-up listings: the leader is there thirty times, many rows tie, some have no installs or rating, or no valid reviews.
    listing = lambda i, installs, rating: (f"App {i}", "TOOLS", rating, "3M", "bad" if i % 9 == 8 else str(i), installs, "Free", "0", None, "Tools", "May 1, 2018")
    rows = [listing(0, "9,000+", "5.0")] * 30 + [listing(i, f"{i // 6}00+", f"{i % 5}.5") for i in range(60)] * 2 + [listing(i, None, None) for i in range(5)]
    for some in (rows, rows[:32], rows[-5:]):
        raw = spark.createDataFrame(some, L.RAW_SCHEMA)
        folder = f"{scratch}/{len(some)}"
        raw.write.parquet(f"{folder}/app_listings.parquet")
        found = analysis.top_app_means(spark, folder)
        assert_same_rows(found.collect(), analysis.app_means(L.clean_listings_frame(raw)).collect())
        reached, distinct = analysis.reached_by_top_rows(L.clean_rows(raw)).first(), L.clean_listings_frame(raw)
        for measure in ("installs", "rating"):
            if len(some) == len(rows):
                leading, total = distinct.where(F.col(measure) >= reached[measure]).count(), distinct.count()
                assert analysis.TOP_N <= leading < total / 2
            else:
                assert reached[measure] is None  # fewer than five different rows have a value
    # the rows are told apart before they are shuffled
    tree, details = plan(found).split("\n\n", 1)
    number = re.search(r"Filter \((\d+)\)", tree[tree.index("Exchange") :]).group(1)
    assert "Subquery" in re.search(rf"^\({number}\) Filter.*?^Condition : (.*?)$", details, re.M | re.S).group(1)


def test_histogram_and_correlation_do_not_shuffle_rows(spark):
    for query in (analysis.rating_histogram, analysis.correlation_matrix):
        text = plan(query(spark, data_dir("sf0.001")))
        # the only shuffle besides the cleaning dedup gathers one partial row per partition
        assert shuffles(text) == 2 and "SinglePartition" in text, query.__name__


def test_quarantine_filter_runs_before_the_dedup_shuffle(spark):
    from storelens.operators.dedup import dedup_rows
    from storelens.plans import listings as L

    df = L.rejected_rows(dedup_rows(L.read_listings(spark, data_dir("sf0.001"))))
    tree = plan(df).split("\n\n")[0]
    # the tree is printed top-down: a Filter listed after the Exchange runs before it, next to the scan
    assert tree.index("Filter") > tree.index("Exchange")


def test_dedup_aggregates_before_its_shuffle(spark):
    """Rows meet their copies after the one shuffle: before it, nearly every row of a file split would be held in memory."""
    from storelens.operators.dedup import dedup_audit, dedup_rows
    from storelens.plans import listings as L

    for dedup in (dedup_rows, dedup_audit):
        text = plan(dedup(L.read_listings(spark, data_dir("sf0.001"))))
        above, below_exchange = text.split("\n\n")[0].rsplit("Exchange", 1)
        assert "HashAggregate" in above and "HashAggregate" not in below_exchange
        assert text.count("hashpartitioning") == 1


# Queries over deduplicated listings, with the table they write where they are jobs.
DEDUPLICATED = {
    "listing_report": "listings",
    "random_sample": None,
    "clean_missing_counts": None,
    "correlation_matrix": None,
    "dedup_rows": None,
    "describe_numeric": None,
    "rating_histogram_include_lowest": None,
    "listing_clean_job": "listings",
    "project_listing": None,
    "rating_histogram": None,
    "top_by_rating": None,
    "top_rated_categories": None,
    "write_clean": "parquet",
    "clean_listings": None,
    "price_summary_by_type": None,
    "top_by_installs": None,
    "numeric_ratings": None,
    "rating_buckets": None,
}


def dedup_plan(spark, scratch, monkeypatch, name) -> str:
    """Plan of the query, or of the table it writes, that deduplicates the listings."""
    module = next(m for m in (analysis, cleaning, profiles, jobs, report) if getattr(getattr(m, name, None), "__module__", "") == m.__name__)
    if written := DEDUPLICATED[name]:
        trees, save = [], DataFrameWriter.save
        monkeypatch.setattr(DataFrameWriter, "save", lambda self, path, **kw: (trees.append((path, plan(self._df))), save(self, path, **kw))[1])
        getattr(module, name)(spark, data_dir("sf0.001"), scratch)
        return next(text for path, text in trees if f"/{written}/" in path)
    return plan(getattr(module, name)(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("name", DEDUPLICATED)
def test_listings_are_not_gathered_before_the_dedup_shuffle(spark, scratch, monkeypatch, name):
    text = dedup_plan(spark, scratch, monkeypatch, name)
    assert "HashAggregate" not in text.split("\n\n")[0].rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    "name",
    [
        "random_sample",
        "clean_missing_counts",
        "correlation_matrix",
        "dedup_rows",
        "describe_numeric",
        "rating_histogram_include_lowest",
        "listing_clean_job",
        "project_listing",
        "rating_histogram",
        "top_by_rating",
        "top_rated_categories",
        "write_clean",
        "clean_listings",
        "price_summary_by_type",
        "top_by_installs",
        "numeric_ratings",
        "rating_buckets",
    ],
)
def test_dedup_tasks_grow_in_number_not_in_size(spark, scratch, monkeypatch, name):
    """A task compares a bounded number of rows, however few shuffle partitions the session sets."""
    from storelens.operators import dedup
    from storelens.plans import listings as L

    monkeypatch.setattr(dedup, "ROWS_TOGETHER", 100)
    needed = -(-L.read_listings(spark, data_dir("sf0.001")).count() // 100)
    assert needed > int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = dedup_plan(spark, scratch, monkeypatch, name)
    assert re.findall(r"hashpartitioning\(app.*, (\d+)\)", text) == [str(needed)]


def test_fused_aggregate_scans_once(spark):
    from storelens.operators import fused_aggregate
    from storelens.plans import listings as L
    from storelens.plans.report import fused_reports

    raw = L.read_listings(spark, data_dir("sf0.001"))
    cleaned = L.clean_rows(raw)
    text = plan(fused_aggregate(cleaned, fused_reports(cleaned)))
    assert scans(text) == 1 and "hashpartitioning" not in text
