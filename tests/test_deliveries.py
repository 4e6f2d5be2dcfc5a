"""Reports over delivered exports and the current listings, against SQL on whole tables and on made-up deliveries."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from storelens.plans import deliveries, jobs
from storelens.streaming import current
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

HEADER = "App,Category,Rating,Size,Reviews,Installs,Type,Price,Content Rating,Genre,Last Updated"


def _line(app, category="TOOLS", rating="4.0", reviews="10", installs="100+", price="0"):
    return f'{app},{category},{rating},3M,{reviews},"{installs}",Free,{price},Everyone,Tools,"May 1, 2018"'


def _made_up_lines():
    """Three exports made up for the tests; the middle one arrives last."""
    day = dt.datetime(2020, 1, 1)
    files = {
        "e1.csv": (day, [HEADER, _line("A"), _line("B"), _line("A", reviews="12"), "", _line("C", reviews="many"), _line("A")]),
        "e3.csv": (day + dt.timedelta(days=1), [HEADER, _line("A", category="GAMES", reviews="30", rating="NaN"), _line("C", price="$1.00"), _line("B"), "D,TOOLS,4.0", _line("Q") + ",x,y"]),
        "e2.csv": (day + dt.timedelta(days=2), [HEADER, _line("A", category="GAMES", reviews="20"), _line("B", category="GAMES"), _line("C"), 'E "x", open,"y', ",,,,5,,,,,,"]),
    }
    rows, line_id = [], 0
    for name, (arrived, lines) in files.items():
        for number, line in enumerate(lines, 1):
            line_id += 1
            rows.append((line_id, name, number + (number > 3), arrived, line))  # line 4 is missing everywhere
    return rows


def _expected(spark, lines, sql):
    con = duckdb.connect()
    con.register("listing_csv_lines", lines.toArrow())
    return con.sql(sql).fetchall()


REPORTS = [
    (deliveries.app_growth, deliveries.APP_GROWTH_JOB_SQL),
    (deliveries.listing_history, deliveries.LISTING_HISTORY_JOB_SQL),
    (deliveries.file_accounts, deliveries.FILE_ACCOUNTS_SQL),
    (current.current_listings, current.CURRENT_LISTINGS_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=lambda v: getattr(v, "__name__", ""))
def test_reports_match_sql(spark, report, sql):
    for dataset in ("sf0.001", "odd"):
        found = report(deliveries.read_lines(spark, data_dir(dataset)))
        expected = duck(data_dir(dataset)).sql(sql)
        assert found.columns == expected.columns
        assert_same_rows(found.collect(), expected.fetchall())
    made_up = spark.createDataFrame(_made_up_lines(), jobs.LINES_SCHEMA)
    assert_same_rows(report(made_up).collect(), _expected(spark, made_up, sql))
    assert report(made_up.limit(0)).collect() == []


def test_growth_skips_exports_without_the_app(spark):
    rows = [r for r in _made_up_lines() if not (r[1] == "e2.csv" and r[4].startswith("B"))]
    growth = {(r.app, r.file_name): r for r in deliveries.app_growth(spark.createDataFrame(rows, jobs.LINES_SCHEMA)).collect()}
    assert growth["B", "e3.csv"].previous_file == "e1.csv" and growth["B", "e1.csv"].previous_file is None
    assert (growth["A", "e2.csv"].reviews_change, growth["A", "e3.csv"].reviews_change, growth["A", "e3.csv"].rating_change) == (10.0, 10.0, None)
