"""Property tests: the number grammar against a Python brute force, and partition independence."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.functions import PLAIN_NUMBER, parse_number
from storelens.operators import dedup, profiling, stats
from storelens.plans import analysis
from storelens.plans import listings as L
from tests.compare import assert_same_rows
from tests.conftest import data_dir

PY_NUMBER = re.compile(r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *")


def brute_number(text):
    if text is None or not PY_NUMBER.fullmatch(text):
        return None
    return float(text.strip(" "))


texts = st.text(alphabet=" +-.0123456789eE,$MkKNa\t", max_size=8)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), texts), min_size=300, max_size=300))
def test_parse_number_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_number(F.col("v"))).collect()]
    expected = [brute_number(v) for v in values]
    for g, e, v in zip(got, expected, values):
        assert (g is None and e is None) or (g is not None and e is not None and math.isclose(g, e)), (v, g, e)


def test_grammar_constant_is_the_documented_one():
    assert PLAIN_NUMBER.startswith("^") and PLAIN_NUMBER.endswith(r"\z")


def test_results_do_not_depend_on_partitioning(spark):
    raw = L.read_listings(spark, data_dir("odd"))
    one, many = raw.repartition(1), raw.repartition(17)
    for build in (
        L.clean_listings_frame,
        lambda df: analysis.summarize_categories(L.clean_listings_frame(df)),
        lambda df: analysis.top_rows(L.clean_listings_frame(df), "rating"),
        lambda df: stats.histogram(L.clean_listings_frame(df), "rating", L.RATING_EDGES, L.RATING_LABELS),
        profiling.column_profile,
        dedup.dedup_audit,
        lambda df: analysis.sample_prices(df, 10, 3),
    ):
        assert_same_rows(build(one).collect(), build(many).collect())


def test_missing_plus_present_is_rows_and_dedup_is_idempotent(spark):
    raw = L.read_listings(spark, data_dir("odd"))
    n = raw.count()
    assert all(r.n_missing + r.n_present == n for r in profiling.missing_counts(raw).collect())
    once = dedup.dedup_rows(raw)
    assert dedup.dedup_rows(once).count() == once.count()
