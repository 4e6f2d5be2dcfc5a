"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.10g}")
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def same_rows(got, expected) -> tuple[bool, str]:
    """True when both row lists hold the same multiset (doubles compared to ten digits)."""
    g = Counter(tuple(_norm(v) for v in r) for r in got)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    if g == e:
        return True, ""
    only_g = list((g - e).elements())[:5]
    only_e = list((e - g).elements())[:5]
    return False, f"{sum(g.values())} vs {sum(e.values())} rows; only ours: {only_g}; only expected: {only_e}"


def assert_same_rows(got, expected) -> None:
    ok, msg = same_rows([tuple(r) for r in got], [tuple(r) for r in expected])
    assert ok, msg
