"""Every report runs on an empty listing table and on a one-row table."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from storelens.plans import analysis, cleaning, jobs, profiles
from storelens.plans import listings as L
from tests.compare import assert_same_rows
from tests.conftest import duck

REPORTS = [
    getattr(m, name[: -len("_SQL")].lower())
    for m in (cleaning, profiles, analysis, jobs)
    for name in sorted(vars(m))
    if name.endswith("_SQL") and not name.startswith("_")
    and name not in {"PLAIN_NUMBER_SQL", "WHOLE_NUMBER_SQL", "CLEANED_CTE_SQL", "INVALID_REVIEWS_QUARANTINE_SQL"}
]


def _tables(spark, folder, listing_rows, line_rows):
    spark.createDataFrame(listing_rows, L.RAW_SCHEMA).write.parquet(f"{folder}/app_listings.parquet")
    spark.createDataFrame(line_rows, jobs.LINES_SCHEMA).write.parquet(f"{folder}/listing_csv_lines.parquet")
    rules = [(1, "rating", "NaN", None), (2, "type", None, "Unknown")]
    spark.createDataFrame(rules, "rule_id long, column_name string, raw_value string, clean_value string").write.parquet(
        f"{folder}/recode_rules.parquet"
    )
    return folder


@pytest.fixture(scope="module")
def empty_tables(spark):
    return _tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), [], [])


@pytest.fixture(scope="module")
def one_row_tables(spark):
    # A made-up listing and its delivered CSV lines.
    row = ("Solo App", "TOOLS", "4.5", "3M", "10", "1,000+", None, "$1.99", "Everyone", "Tools", "May 1, 2018")
    ts = dt.datetime(2020, 1, 1)
    lines = [(1, "f.csv", 1, ts, "App,Category"), (2, "f.csv", 2, ts, 'Solo App,TOOLS,4.5,3M,10,"1,000+",,$1.99,Everyone,Tools,"May 1, 2018"')]
    return _tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), [row], lines)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_empty_table(spark, empty_tables, report):
    sql = getattr(__import__(report.__module__, fromlist=["x"]), report.__name__.upper() + "_SQL")
    assert_same_rows(report(spark, empty_tables).collect(), duck(empty_tables).sql(sql).fetchall())


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_one_row_table(spark, one_row_tables, report):
    sql = getattr(__import__(report.__module__, fromlist=["x"]), report.__name__.upper() + "_SQL")
    assert_same_rows(report(spark, one_row_tables).collect(), duck(one_row_tables).sql(sql).fetchall())


def test_unsqlable_reports_on_empty_table(spark, empty_tables):
    assert analysis.random_sample(spark, empty_tables).count() == 0
    assert profiles.preview_rows(spark, empty_tables).count() == 0
    assert {r.n_distinct_approx for r in profiles.approx_distinct_counts(spark, empty_tables).collect()} == {0.0}
