"""Written dates, and raw rows realigned by the date that stands under genre."""

from __future__ import annotations

from datetime import date

import pytest

from storelens.functions import parse_written_date, written_date_format
from storelens.plans import cleaning
from storelens.plans import listings as L
from tests.compare import assert_same_rows
from tests.conftest import data_dir

DAY = date(2018, 7, 3)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("July 3, 2018", DAY), ("JULY 03, 2018", DAY), (" 2018-07-03  ", DAY), ("03/07/2018", DAY), ("February 29, 2016", date(2016, 2, 29)),
        ("0001-01-01", date(1, 1, 1)), ("0000-01-01", None), ("February 30, 2018", None), ("07/25/2018", None), ("July  3, 2018", None),
        ("July 3, 2018\n", None), ("Jul 3, 2018", None), ("3/7/2018", None), ("2018-7-3", None), ("Varies", None), ("", None), (None, None),
    ],
)
def test_written_dates(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_written_date("t"), written_date_format("t")).first()
    assert row[0] == expected
    assert expected is None or row[1] is not None


def test_shifted_rows_move_back(spark):
    # Made-up rows: one without its category, one with a null date but an ordinary genre, one whole.
    shifted = ("Runner", "4.9", "138M", "333", "", "Free", "0", None, "Arcade", "August 30, 2015", None)
    undated = ("Maps", "TOOLS", "4.1", "2M", "7", "10+", "Free", "0", "Teen", "Tools", None)
    whole = ("Chess", "GAME", "4.5", "3M", "9", "50+", "Free", "0", "Teen", "Board", "July 3, 2018")
    fixed = L.realign_shifted_rows(spark.createDataFrame([shifted, undated, whole], L.RAW_SCHEMA))
    moved = ("Runner", None, "4.9", "138M", "333", "", "Free", "0", None, "Arcade", "August 30, 2015")
    assert_same_rows(fixed.collect(), [(*moved, True), (*undated, False), (*whole, False)])
    assert_same_rows(L.realign_shifted_rows(fixed.drop("shifted")).drop("shifted").collect(), fixed.drop("shifted").collect())


def test_repair_keeps_every_row(spark):
    tables = data_dir("odd")
    assert cleaning.shifted_row_repair(spark, tables).count() == L.read_listings(spark, tables).count()
