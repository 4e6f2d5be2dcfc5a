"""The CSV line parse against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from storelens.plans import jobs
from storelens.plans import listings as L
from storelens.sources.csv_lines import parse_csv_lines
from storelens.sources.files import read_csv
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def brute_force(rows):
    """Expected rows: header lines and empty lines dropped, fields padded or cut to eleven, '' to None."""
    out = []
    for file_name, line_no, line in rows:
        if line_no <= 1 or len(line) == 0:
            continue
        fields = next(csv.reader([line]), [])
        fields = (fields + [None] * len(L.RAW_COLUMNS))[: len(L.RAW_COLUMNS)]
        out.append((file_name, line_no, *[None if f == "" else f for f in fields]))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_parse_matches_csv_module(spark, dataset):
    lines = spark.read.parquet(f"{data_dir(dataset)}/listing_csv_lines.parquet")
    raw = [(r.file_name, r.line_no, r.line) for r in lines.select("file_name", "line_no", "line").collect()]
    assert_same_rows(jobs.listing_csv_ingest(spark, data_dir(dataset)).collect(), brute_force(raw))


def test_awkward_lines(spark):
    # Made-up delivered lines covering quoting, short and long rows, blanks and a byte-order-mark header.
    lines = [
        "﻿App,Category,Rating,Size,Reviews,Installs,Type,Price,Content Rating,Genre,Last Updated",
        '"Map ""Pro"", routes, offline",MAPS,4.1,7M,3,"1,000+",Free,0,Everyone,Travel,"May 1, 2018"',
        "short,1.9,19",
        "",
        " ",
        'q,"",1,2,3,4,5,6,7,8,9,extra,more',
        r"back\slash,C\,4.0,1M,2,1+,Free,0,Teen,Tools,x",
        'Ёлка 日记 "quoted" inside,ART,,,,,,,,,',
        ",,,,,,,,,,",
    ]
    ts = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame(
        [(i + 1, "f.csv", i + 1, ts, line) for i, line in enumerate(lines)], jobs.LINES_SCHEMA
    )
    got = jobs.parse_listing_lines(df).collect()
    expected = brute_force([("f.csv", i + 1, line) for i, line in enumerate(lines)])
    assert_same_rows(got, expected)
    assert len(got) == 7


def test_read_listing_csv_with_and_without_inference(spark, scratch):
    # Made-up CSV file: a title-case header and two listings.
    text = (
        "App,Category,Rating,Size,Reviews,Installs,Type,Price,Content Rating,Genre,Last Updated\n"
        '"A, the app",TOOLS,4.5,3M,10,"1,000+",Free,0,Everyone,Tools,"May 1, 2018"\n'
        "B,GAMES,3.0,1k,7,10+,Paid,$1.99,Teen ,Arcade,x\n"
    )
    import os

    os.makedirs(f"{scratch}/f")
    with open(f"{scratch}/f/part.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    typed = jobs.read_listing_csv(spark, f"{scratch}/f")
    assert typed.schema == L.RAW_SCHEMA
    assert [tuple(r) for r in typed.orderBy("app").collect()][1] == (
        "B", "GAMES", "3.0", "1k", "7", "10+", "Paid", "$1.99", "Teen ", "Arcade", "x"
    )
    inferred = jobs.read_listing_csv(spark, f"{scratch}/f", infer_types=True)
    assert dict(inferred.dtypes)["Rating"] == "double" and inferred.count() == 2


def test_very_wide_line_keeps_its_first_fields(spark):
    lines = [("f", 1, "a,b"), ("f", 2, "x,y" + ",z" * 60_000), ("f", 3, 'p,"q,""r"""')]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = parse_csv_lines(df, StructType([StructField("a", StringType()), StructField("b", StringType())]))
    assert [tuple(r) for r in got.orderBy("line_no").collect()] == [("f", 2, "x", "y"), ("f", 3, "p", 'q,"r"')]


def test_unclosed_quote_spoils_only_its_own_line(spark, scratch):
    folder = f"{scratch}/files"
    spark.createDataFrame([("a,b\nx,\"open,1\ny,2\nz,3",)], "value string").coalesce(1).write.text(folder)
    rows = read_csv(spark, folder, StructType([StructField("a", StringType()), StructField("b", StringType())])).collect()
    assert [r["a"] for r in rows] == ["x", "y", "z"]
