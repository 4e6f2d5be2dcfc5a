"""Word boundaries and 64-bit word hashes of whole Arrow text columns, with NumPy.

A word is a maximal run of bytes other than the six ASCII white-space bytes,
which for UTF-8 text is the same as for its characters.  A word's hash is a
polynomial over random values of its bytes, taken from running sums, so no
word is ever cut out as an object.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a text column; document i has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash evenly (the finishing steps of a common integer hash)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(texts: pa.Array, fold_case: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """Words and hashes of a string column; null texts have no words.

    ``fold_case`` treats A-Z as a-z; ``breaks`` tells for each byte value whether it separates words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = ~breaks[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    opens[heads] |= inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = bounds[1:][bounds[1:] > 0] - 1
    closes[tails] |= inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.cumsum((_LOWER if fold_case else _VALUES)[data] * _power(_BASE, len(data)))
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends - 1] - before) * _power(_INVERSE, len(data))[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words (runs across documents included)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)


def slices(texts: pa.Array, max_bytes: int = 1 << 20):
    """Cut a text column into runs (start, stop) of about ``max_bytes``, so that work arrays stay small."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield start, i
            start, held = i, 0
        held += int(size)
    if start < len(texts):
        yield start, len(texts)
