"""Corrections, keys, dependencies and label suggestions against SQL on whole tables and plain Python on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pytest

from storelens.operators import changes


def _near_keys(rows, names, min_share):
    rows, found = set(rows), {}
    for size in range(1, len(names) + 1):
        for s in combinations(range(len(names)), size):
            share = len({tuple(r[c] for c in s) for r in rows}) / len(rows) if rows else 0
            if rows and share >= min_share and not any(set(k) <= set(s) for k in found):
                found[s] = share
    return {(",".join(names[c] for c in s), len(s), share) for s, share in found.items()}


def _dependencies(rows, names):
    rows, found = set(rows), set()
    for a, b in permutations(range(len(names)), 2):
        best = {}
        for (x, _), n in Counter((r[a], r[b]) for r in rows).items():
            best[x] = max(best.get(x, 0), n)
        found.add((names[a], names[b], sum(best.values()) / len(rows), max(Counter(r[b] for r in rows).values()) / len(rows)))
    return found


def test_changes_lead_from_the_old_version_to_the_new(spark):
    rng = random.Random(5)
    pick = lambda n: [(rng.choice([None, "a", "b"]), rng.choice([None, 1.5, 2.0])) for _ in range(n)]
    old_rows, new_rows = pick(40), pick(60)
    old, new = (spark.createDataFrame(rows, "x string, `y.z` double") for rows in (old_rows, new_rows))
    feed = changes.change_feed(old, new)
    difference = Counter(new_rows)
    difference.subtract(Counter(old_rows))
    assert {tuple(r[:2]): r.n_change for r in feed.collect()} == {k: n for k, n in difference.items() if n}
    assert Counter(map(tuple, changes.apply_feed(old, feed).collect())) == Counter(new_rows)
    assert changes.feed_is_complete(old, feed, new) and not changes.feed_is_complete(old, feed.limit(2), new)
    assert changes.change_feed(old, old).collect() == []


def test_checksums_taken_while_writing_tell_a_feed_that_lacks_changes(spark, scratch):
    rows = [("a", None), ("a", None), (None, 1.5), ("b", 2.0)]
    old, new = (spark.createDataFrame(some, "x string, y double") for some in (rows, rows[1:] + [("c", None)]))
    feed, seen = changes.change_feed(old, new), []
    for name, df in (("old", old), ("new", new), ("none", old.limit(0))):
        checked, checksum = changes.with_checksum(df)
        checked.write.parquet(f"{scratch}/{name}")
        seen.append(checksum)
    assert changes.feed_is_complete(seen[0], feed, seen[1]) and changes.feed_is_complete(seen[0], feed, new)
    assert not changes.feed_is_complete(seen[0], feed.limit(1), seen[1])
    assert changes.feed_is_complete(seen[2], feed.limit(0), seen[2]) and not changes.feed_is_complete(seen[2], feed.limit(0), seen[0])
