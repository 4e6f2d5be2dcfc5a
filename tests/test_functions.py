"""Value tests of the column cleaners, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.functions import is_missing, parse_money, parse_number, parse_scaled, parse_whole, recode
from storelens.plans import listings as L


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_plain_number(ansi):
    cases = {
        "159": 159.0, " 12 ": 12.0, "1e3": 1000.0, "-4": -4.0, "12.5": 12.5, "+5": 5.0, ".5": 0.5, "1.": 1.0,
        "3.0M": None, "1,204": None, "NaN": None, "1d": None, "": None, "inf": None, "Infinity": None,
        "\t5": None, "5\n": None, "1_000": None, "0x1": None, None: None,
    }
    assert apply(ansi, parse_number, list(cases)) == list(cases.values())


def test_clean_rating(ansi):
    cases = {
        "4.1": 4.1, "19": 1.9, "7": 7.0, "NaN": None, "Body": None, " navigation": None, "navigation": None,
        "nan": None, "other": None, "5.0000001": 5.0000001, " 4.2 ": 4.2, "4,5": None, None: None,
    }
    assert apply(ansi, L.clean_rating, list(cases)) == list(cases.values())


def test_size(ansi):
    cases = {
        "19M": 19000000, "4.1M": 4099999, "8.5k": 8500, "201K": 201000, "3 M": 3000000, "3MM": 3000000,
        "2.5MM": 2500000, "3M ": None, "3m": None, "500": None, "M": None, "": None, "Varies with device": None,
        "1,000+": None, None: None,
    }
    assert apply(ansi, L.clean_size, list(cases)) == list(cases.values())


def test_installs(ansi):
    cases = {
        "10,000+": 10000, "0": 0, "4.7": 4, "Free": None, "1e3": None, "3,000,000,000+": 3000000000,
        "10,000": 10000, ".5": None, "": None, "+": None, "Paid": None, "-3": -3, None: None,
    }
    assert apply(ansi, L.clean_installs, list(cases)) == list(cases.values())


def test_price(ansi):
    cases = {
        "$4.99": 4.99, "0": 0.0, "0.0": 0.0, "$ 2.99": 2.99, "12M": None, "Everyone": None,
        "Varies with device": None, "$1,000.00": None, "NaN": None, "": None, None: None,
    }
    assert apply(ansi, L.clean_price, list(cases)) == list(cases.values())


def test_type_fill(ansi):
    cases = {None: "Unknown", "": "", "NaN": "NaN", "0": "0", "free": "free", "Paid": "Paid"}
    assert apply(ansi, L.clean_type, list(cases)) == list(cases.values())


def test_recode_does_not_chain(spark):
    mapping = {"a": "b", "b": "c", None: "z"}
    assert apply(spark, lambda c: recode(c, mapping), ["a", "b", None, "A"]) == ["b", "c", "z", "A"]


def test_generic_parsers(spark):
    assert apply(spark, lambda c: parse_scaled(c, (("G", 1e9),)), ["1.5G", "2g"]) == [1500000000, None]
    assert apply(spark, lambda c: parse_whole(c, strip=" "), ["1 000", "x"]) == [1000, None]
    assert apply(spark, lambda c: parse_money(c, "€"), ["€3.5", "3.5$"]) == [3.5, None]


def test_is_missing_by_type(spark):
    df = spark.createDataFrame(
        [(None, None, None), ("", float("nan"), 1), (" ", 0.0, None), ("NaN", 1.0, 2)], "s string, d double, l long"
    )
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(*[F.count_if(is_missing(F.col(c), types[c])).alias(c) for c in df.columns]).first()
    assert (row.s, row.d, row.l) == (2, 2, 2)
