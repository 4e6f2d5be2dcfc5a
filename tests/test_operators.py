"""Small hand-built cases, edge cases and properties of the generic operators."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from storelens.operators import dedup, profiling, ranking, stats
from storelens.operators.recode_rules import recode_by_rules
from storelens.plans import listings as L
from tests.compare import assert_same_rows


def test_distinct_and_duplicate_columns_count_null_as_value(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "v int")
    assert profiling.distinct_counts(df).collect()[0]["n_distinct"] == 2
    assert [r[0] for r in profiling.duplicate_columns(df).collect()] == ["v"]


def test_duplicate_columns_none_flagged(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "v int, s string")
    assert profiling.duplicate_columns(df).collect() == []


def test_missing_counts_and_report(spark):
    df = spark.createDataFrame(
        [(None, None), ("", float("nan")), (" ", 0.0), ("NaN", 1.0)], "s string, d double"
    )
    rows = {r.column_name: (r.n_missing, r.n_present) for r in profiling.missing_counts(df).collect()}
    assert rows == {"s": (2, 2), "d": (2, 2)}
    report = {r.column_name: (r.n_missing, r.pct_missing) for r in profiling.missing_report(df).collect()}
    assert report == {"s": (2, 50.0), "d": (2, 50.0)}


def test_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "a string, b double")
    prof = profiling.column_profile(df).collect()
    assert [(r.column_name, r.n_rows, r.n_distinct, r.has_duplicates, r.pct_missing) for r in prof] == [
        ("a", 0, 0, False, 0.0),
        ("b", 0, 0, False, 0.0),
    ]
    assert profiling.table_shape(df).first() == (0, 2)
    assert dedup.dedup_audit(df).first() == (0, 0, 0)


def test_odd_column_names(spark):
    df = spark.createDataFrame([(1, 2), (1, 3)], "`a.b` int, `c d` int")
    names = {r.column_name: r.n_distinct for r in profiling.distinct_counts(df).collect()}
    assert names == {"a.b": 1, "c d": 2}
    desc = {r.column_name: r.n for r in profiling.describe_numeric(df, ["a.b", "c d"]).collect()}
    assert desc == {"a.b": 2, "c d": 2}


def test_map_columns_are_rejected_by_name(spark):
    df = spark.createDataFrame([({"k": 1},)], "m map<string,int>")
    with pytest.raises(TypeError, match="m"):
        dedup.dedup_rows(df)


def test_dedup_is_exact_and_idempotent(spark):
    df = spark.createDataFrame(
        [("a", "1K"), ("a", "1K"), ("a", "1k"), ("b", None), ("b", None)], "app string, size string"
    )
    once = dedup.dedup_rows(df)
    assert once.count() == 3
    assert_same_rows(dedup.dedup_rows(once).collect(), once.collect())
    assert dedup.dedup_audit(df).first() == (5, 3, 2)


def test_dedup_in_more_partitions_than_set(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_TOGETHER", 10)
    df = spark.range(300).selectExpr("CAST(nullif(id % 100, 7) AS string) AS app", "id % 2 = 0 AS even")
    expected = {(None if i % 100 == 7 else str(i % 100), i % 2 == 0) for i in range(300)}
    once = dedup.dedup_rows(df)
    assert once.rdd.getNumPartitions() == 30
    assert sorted(map(str, map(tuple, once.collect()))) == sorted(map(str, expected))
    assert dedup.dedup_audit(df).first() == (300, 100, 200)
    assert dedup.dedup_rows(spark.readStream.format("rate").load()).isStreaming  # a stream cannot be counted


def test_describe_numeric(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None), (None, 5.0)], "x double, y double")
    rows = {r.column_name: tuple(r)[1:] for r in profiling.describe_numeric(df, ["x", "y"]).collect()}
    assert rows["x"] == (2, 2.0, math.sqrt(2.0), 1.0, 3.0)
    assert rows["y"] == (1, 5.0, None, 5.0, 5.0)


def test_histogram_bins_exclude_lower_edge(spark):
    values = [1.0, 1.5, 1.55, 4.0, 4.1, 4.5, 5.0, 5.1, None]
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    hist = stats.histogram(df, "rating", L.RATING_EDGES, L.RATING_LABELS)
    assert [r.n for r in hist.orderBy("bucket").collect()] == [1, 1, 0, 0, 0, 1, 2, 1]
    lowest = stats.histogram(df, "rating", L.RATING_EDGES, L.RATING_LABELS, include_lowest=True)
    assert [r.n for r in lowest.orderBy("bucket").collect()] == [2, 1, 0, 0, 0, 1, 2, 1]


def test_histogram_matches_pandas_cut(spark):
    values = [1.0 + i * 0.05 for i in range(90)] + [0.5, 5.2]
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    ours = [r.n for r in stats.histogram(df, "rating", L.RATING_EDGES, L.RATING_LABELS).orderBy("bucket").collect()]
    cut = pd.cut(pd.Series(values), bins=list(L.RATING_EDGES), labels=list(L.RATING_LABELS))
    assert ours == [int(n) for n in cut.value_counts().sort_index().tolist()]
    binned = stats.bucketize(df, "rating", L.RATING_EDGES, L.RATING_LABELS)
    assert binned.filter(F.col("bucket").isNull()).count() + sum(ours) == len(values)


def test_correlation_matches_pandas_with_nulls(spark):
    rows = [(1.0, 2.0), (2.0, 1.0), (3.0, 5.0), (None, 9.0), (4.0, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    expected = pd.DataFrame(rows, columns=["a", "b"]).corr()
    assert got[("a", "b")] == pytest.approx(expected.loc["a", "b"], abs=1e-12)
    assert got[("a", "b")] == pytest.approx(0.720577, abs=1e-6)
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0


@pytest.mark.parametrize("value", [1.0, 1.1, 2.3, 4.7, 5.0])
def test_correlation_constant_column_is_null(spark, value):
    rows = [(value, float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(7)
    got = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None and got[("b", "b")] == 1.0


def test_correlation_single_row_and_empty(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert all(r.r is None for r in stats.correlation_matrix(one, ["a", "b"]).collect())
    empty = spark.createDataFrame([], "a double, b double")
    assert stats.correlation_matrix(empty, ["a", "b"]).count() == 4


def test_group_summary_null_group_and_null_measures(spark):
    df = spark.createDataFrame(
        [("x", 10, 4.0), ("x", None, 2.0), ("y", None, None), (None, 5, 1.0)],
        "category string, installs long, rating double",
    )
    got = stats.group_summary(df, "category", "installs", "rating", "total_installs", "avg_rating")
    assert_same_rows(got.collect(), [("x", 10, 3.0), ("y", None, None), (None, 5, 1.0)])


def test_top_k_is_rows_with_positions(spark):
    df = spark.createDataFrame([("a", 30), ("a", 20), ("c", 10), ("b", 10), ("d", None)], "app string, installs long")
    top = ranking.top_k(df, 3, (F.col("installs").desc_nulls_last(), F.col("app").asc_nulls_last()))
    assert [(r.position, r.app) for r in top.collect()] == [(1, "a"), (2, "a"), (3, "b")]
    assert ranking.top_k(df.limit(0), 3, (F.col("installs").desc(),)).count() == 0


def test_sample_is_seeded_and_partition_independent(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(500)], "id int, price double")
    key = ranking.sample_key(7, ["id", "price"])
    one = sorted(r.id for r in ranking.sample_rows(df.repartition(1), 10, key).collect())
    many = sorted(r.id for r in ranking.sample_rows(df.repartition(13), 10, key).collect())
    other = sorted(r.id for r in ranking.sample_rows(df, 10, ranking.sample_key(8, ["id", "price"])).collect())
    assert one == many and len(set(one)) == 10 and one != other


def test_sample_key_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    assert df.select(ranking.sample_key(1, ["x", "y"]).alias("k")).distinct().count() == 2


def test_approx_distinct_within_five_percent(spark):
    df = spark.createDataFrame([(i, i % 100, None) for i in range(20000)], "a long, b long, c string")
    got = {r.column_name: r.n_distinct_approx for r in profiling.approx_distinct_counts(df).collect()}
    assert abs(got["a"] - 20000) <= 0.05 * 20000 and abs(got["b"] - 100) <= 5 and got["c"] == 0.0


def test_recode_by_rules_table(spark):
    df = spark.createDataFrame(
        [("x", None, "Free"), ("y", "NaN", "10+"), ("z", "19", None)], "app string, rating string, installs string"
    )
    rules = spark.createDataFrame(
        [(1, "rating", "NaN", None), (2, "rating", "19", "1.9"), (3, "installs", "Free", None),
         (4, "rating", None, "none"), (5, "rating", "1.9", "chained?"), (6, "nosuch", "x", "y"),
         (7, "rating", "19", "later rule loses")],
        "rule_id long, column_name string, raw_value string, clean_value string",
    )
    got = recode_by_rules(df, rules)
    assert got.columns == df.columns
    assert_same_rows(got.collect(), [("x", "none", None), ("y", None, "10+"), ("z", "1.9", None)])


def test_approx_distinct_counts_empty_text_and_listing_columns(spark):
    from tests.conftest import data_dir

    df = spark.createDataFrame([("",), ("a",), (None,)], "s string")
    assert profiling.approx_distinct_counts(df).first().n_distinct_approx == 2.0
    raw = L.read_listings(spark, data_dir("sf0.01"))
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in L.RAW_COLUMNS]).first().asDict()
    for r in profiling.approx_distinct_counts(raw).collect():
        assert abs(r.n_distinct_approx - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_distributed_positions_match_a_global_window(spark):
    df = spark.createDataFrame([(i % 97, f"k{i:05d}") for i in range(5000)], "v int, k string").repartition(9)
    order = (F.col("v").desc(), F.col("k").asc())
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = ranking.distributed_positions(df, order).select("k", "position").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = ranking.with_positions(df, order).select("k", "position").collect()
    assert sorted((r.k, r.position) for r in got) == sorted((r.k, r.position) for r in expected)
    assert sorted(r.position for r in got) == list(range(1, 5001))


def test_correlation_of_overflowing_values_is_null(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 1e200, 3.0), (3.0, 4.0, 4.0), (4.0, 5.0, 1.0)]
    for odd in (1e200, float("inf")):
        df = spark.createDataFrame([(a, odd if b == 1e200 else b, c) for a, b, c in rows], "a double, b double, c double")
        r = {(x["col_a"], x["col_b"]): x["r"] for x in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
        assert r["a", "b"] is None and r["b", "c"] is None
        assert abs(r["a", "c"] + 0.8315218406202999) < 1e-12
