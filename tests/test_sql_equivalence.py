"""Every report with an equivalent SQL statement is compared with it, rows and column types, on two data sets."""

from __future__ import annotations

import pytest

from storelens.plans import analysis, cleaning, jobs, profiles
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

FRAGMENTS = {"PLAIN_NUMBER_SQL", "WHOLE_NUMBER_SQL", "CLEANED_CTE_SQL"}
# Queries that write outputs get their own tests (see test_jobs.py).
WRITERS = {"invalid_reviews_quarantine"}

DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean", "DATE": "date"}


def _pairs():
    for module in (cleaning, profiles, analysis, jobs):
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and not name.startswith("_") and name not in FRAGMENTS:
                fn = name[: -len("_SQL")].lower()
                if fn not in WRITERS:
                    yield pytest.param(getattr(module, fn), getattr(module, name), id=fn)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", list(_pairs()))
def test_matches_sql(spark, dataset, query, sql):
    tables = data_dir(dataset)
    df = query(spark, tables)
    rel = duck(tables).sql(sql)
    expected_types = [DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    assert [f.dataType.simpleString() for f in df.schema.fields] == expected_types
    assert df.columns == rel.columns
    assert_same_rows(df.collect(), rel.fetchall())


def test_every_sql_has_a_query():
    assert len(list(_pairs())) >= 35


@pytest.mark.parametrize("query,sql", list(_pairs()))
def test_matches_sql_without_ansi(spark, query, sql):
    tables = data_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = query(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert_same_rows(got, duck(tables).sql(sql).fetchall())
