"""Ragged arrays: rows of different lengths in one flat array, row i at ``first[i]`` to ``first[i + 1]``."""

from __future__ import annotations

import numpy as np


def take(flat: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows, one after another: their flat values and their own ``first``."""
    counts = (first[1:] - first[:-1])[rows]
    out = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(out[-1]) + np.repeat(first[:-1][rows] - out[:-1], counts)
    return flat[at], out
