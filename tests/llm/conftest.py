"""Small document tables the tests build themselves."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, block string, words string, row string"


@pytest.fixture()
def documents(spark):
    """Documents from a list of (doc_id, text), with extra columns named like ones the operators use inside."""

    def build(rows):
        full = [(i, t, "en", f"s{i % 3 if i is not None else 0}", len(t or ""), "own", None, "own") for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


def prose(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    """Made-up words, the same for the same seed."""
    out, state = [], seed * 7919 + 17
    for _ in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(f"w{(state >> 8) % vocabulary}")
    return out
