"""Batch jobs: written copies read back, reruns replace their outputs, counts add up."""

from __future__ import annotations

from storelens.plans import jobs
from storelens.plans import listings as L
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_csv_copy_keeps_awkward_text_and_exact_doubles(spark, scratch):
    # Made-up rows: quotes, commas, a line break and doubles that need all their digits.
    rows = [
        ('Map "Pro", routes\noffline', "MAPS", 0.1 + 0.2, 4099999, 1e-7, 3000000000, "Free", 4.99, "", "A;B", "x"),
        ("plain", None, None, None, 12.0, None, "Unknown", None, "Teen ", None, None),
    ]
    df = spark.createDataFrame(rows, L.CLEAN_SCHEMA)
    jobs.write_clean_copies(df, f"{scratch}/p", f"{scratch}/c")
    back = jobs.read_clean_csv(spark, f"{scratch}/c").collect()
    assert_same_rows(back, [tuple(None if v == "" else v for v in r) for r in rows])
    assert {r[2] for r in back} == {0.1 + 0.2, None}


def test_listing_report_writes_every_report(spark, scratch):
    from storelens.plans import analysis
    from storelens.plans.report import listing_report, run_listing_report

    tables = data_dir("sf0.001")
    counts = {r.table_name: r.n_rows for r in listing_report(spark, tables, scratch).collect()}
    assert counts["listings"] == L.cleaned_listings(spark, tables).count() and counts["rating_histogram"] == 8
    written = run_listing_report(L.read_listings(spark, tables), scratch)
    assert {"raw_profile", "dedup_audit", "listings", "rating_histogram", "category_report", "price_sample"} <= set(written)
    assert_same_rows(
        spark.read.parquet(written["category_report"]).collect(), analysis.category_report(spark, tables).collect()
    )
    assert_same_rows(spark.read.parquet(written["top_by_rating"]).collect(), analysis.top_by_rating(spark, tables).collect())
    assert spark.read.parquet(written["price_sample"]).count() == 10


def test_fused_reports_equal_single_reports(spark, scratch):
    from storelens.plans import analysis, profiles
    from storelens.plans.report import run_listing_report

    tables = data_dir("odd")
    written = run_listing_report(L.read_listings(spark, tables), scratch)
    for name, single in (
        ("describe_numeric", profiles.describe_numeric),
        ("clean_missing_counts", profiles.clean_missing_counts),
        ("rating_histogram", analysis.rating_histogram),
        ("correlation_matrix", analysis.correlation_matrix),
        ("category_report", analysis.category_report),
        ("top_app_means", analysis.top_app_means),
    ):
        assert_same_rows(spark.read.parquet(written[name]).collect(), single(spark, tables).collect())


def test_plain_writer_never_replaces(spark, scratch):
    import pytest

    from storelens.sources.files import write_table

    write_table(spark.range(2), f"{scratch}/t")
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(3), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 2
