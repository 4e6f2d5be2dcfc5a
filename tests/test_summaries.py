"""Summaries kept over a stream against exact figures, however the lines arrive."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from storelens.plans import deliveries, jobs
from storelens.plans import listings as L
from storelens.streaming import ingest, summaries
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def lines(spark, request):
    return deliveries.read_lines(spark, data_dir(request.param))


def _stream_by_file(spark, lines, scratch, start, backwards=False):
    """Deliver file by file, stopping after each."""
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())[:: -1 if backwards else 1]
    for name in names:
        lines.where(lines.file_name == name).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        start(ingest.read_line_deliveries(spark, f"{scratch}/landing")).awaitTermination()
    return names


def test_quantiles_stay_within_their_bound(spark, lines, scratch):
    names = _stream_by_file(spark, lines, scratch, lambda s: summaries.start_quantile_summaries(s, f"{scratch}/t", f"{scratch}/ck"))
    stored = summaries.read_quantile_summaries(spark, f"{scratch}/t")
    assert stored.count() == stored.select("file_name", "category", "column_name").distinct().count()
    for chosen in (names, names[:1]):
        values = defaultdict(list)
        for r in deliveries.clean_delivered_rows(lines.where(lines.file_name.isin(chosen))).collect():
            for c in L.NUMERIC_COLUMNS:
                values[r.category, c] += [r[c]] if r[c] is not None else []
        found = summaries.category_quantiles(stored.where(stored.file_name.isin(chosen))).collect()
        assert {(r.category, r.column_name): r.n for r in found} == {k: len(v) for k, v in values.items()}
        for r in found:
            held = values[r.category, r.column_name]
            for name, q in summaries.QUANTILES.items():
                if not held:
                    assert r[name] is None
                else:
                    assert sum(v < r[name] for v in held) <= (q + 0.02) * len(held) and sum(v <= r[name] for v in held) >= (q - 0.02) * len(held)


def test_sample_does_not_depend_on_arrival(spark, lines, scratch):
    start = lambda folder: lambda s: summaries.start_listing_sample(s, f"{folder}/t", f"{folder}/ck", n=5, seed=3)
    samples = []
    for folder, backwards in ((f"{scratch}/a", False), (f"{scratch}/b", True)):
        _stream_by_file(spark, lines, folder, start(folder), backwards)
        samples.append([tuple(r) for r in summaries.read_listing_sample(spark, f"{folder}/t").collect()])
    assert_same_rows(*samples)
    assert_same_rows(samples[0], summaries.sample_listings(lines.union(lines), 5, 3).select(*L.RAW_COLUMNS).collect())
    cleaned = Counter(tuple(r) for r in L.clean_listings_frame(jobs.parse_listing_lines(lines, keep=())).collect())
    per_category = Counter()
    for row, copies in cleaned.items():
        per_category[row[1]] += copies
    assert Counter(r[1] for r in samples[0]) == {c: min(5, n) for c, n in per_category.items()}
    assert not Counter(samples[0]) - cleaned
    assert Counter(samples[0]) != Counter(map(tuple, summaries.sample_listings(lines, 5, 4).select(*L.RAW_COLUMNS).collect()))
