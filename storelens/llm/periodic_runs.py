"""Periodic runs: stretches of words that repeat with a period at least four times over.

A run is found from inside.  If it has period q, then some aligned block of 2^k
words (2^k <= q < 2^(k+1)) lies in it and occurs again exactly q words later.  So
every block asks for its own occurrences in the neighbouring window of 2^k starting
points.  A block's occurrences are one interval of the suffix array, and a wavelet tree
over that array tells how many of them fall into the window and which come first.
Occurrences so close together form an arithmetic progression, so the first two and
their number give all candidate periods.  Each candidate is then extended to both sides
by comparing ever shorter blocks, which proves or discards it.

Only words in passages of four that their document repeats can belong to a run; the
suffix array is built over these alone, for many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm._hashing import Words, hash_words, mix, slices, window_hashes

REPEATS = 4  # a run is at least so many periods long ...
SHORTEST = 6  # ... and so many words
WINDOW = 4  # words of the passages that must occur twice


class SuffixArray:
    """Suffixes of a sequence in order, with ``names[k][i]``: where the suffixes that share the 2^k words at i begin in it."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        self.names = [self._name(symbols)]
        while len(np.unique(self.names[-1])) < n:
            width = 1 << (len(self.names) - 1)
            follow = np.zeros(n, np.int64)
            follow[: n - width] = self.names[-1][width:] + 1
            keys = self.names[-1] * np.int64(n + 1) + follow
            self.order = np.argsort(keys, kind="stable")
            self.names.append(self._name(keys))

    def _name(self, keys: np.ndarray) -> np.ndarray:
        ordered = keys[self.order]
        heads = np.append(True, ordered[1:] != ordered[:-1])
        names = np.empty(len(keys), np.int64)
        names[self.order] = np.flatnonzero(heads)[np.cumsum(heads) - 1]
        return names

    def equal_ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from a on equal those from b on (a < b)."""
        length, n = np.zeros(len(a), np.int64), len(self.order)
        for k in range(len(self.names) - 1, -1, -1):
            fits = np.flatnonzero(b + length + (1 << k) <= n)
            same = fits[self.names[k][a[fits] + length[fits]] == self.names[k][b[fits] + length[fits]]]
            length[same] += 1 << k
        return length

    def equal_behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before a equal those just before b (a < b)."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            start = a - length - (1 << k)
            fits = np.flatnonzero(start >= 0)
            same = fits[self.names[k][start[fits]] == self.names[k][start[fits] + b[fits] - a[fits]]]
            length[same] += 1 << k
        return length


class WaveletTree:
    """Numbers below ``len(values)`` in given order; counts and ranks within intervals, for many questions at once."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros = []  # per bit, highest first: how many zeros stand before each place
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit) & 1 == 1
            self.zeros.append(np.concatenate(([0], np.cumsum(~one))))
            values = np.concatenate((values[~one], values[one]))

    def _levels(self) -> Iterator[tuple[int, np.ndarray]]:
        return zip(range(self.bits - 1, -1, -1), self.zeros)

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values at places low to high - 1 are smaller than ``limit``."""
        beyond = limit >= 1 << self.bits
        count = np.where(beyond, high - low, 0)
        for bit, zeros in self._levels():
            zl, zh, one = zeros[low], zeros[high], (limit >> bit) & 1 == 1
            count += np.where(one & ~beyond, zh - zl, 0)
            low, high = np.where(one, zeros[-1] + low - zl, zl), np.where(one, zeros[-1] + high - zh, zh)
        return count

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value at places low to high - 1 that has ``rank`` smaller ones there."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self._levels():
            zl, zh = zeros[low], zeros[high]
            one = rank >= zh - zl
            rank = np.where(one, rank - (zh - zl), rank)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - zl, zl), np.where(one, zeros[-1] + high - zh, zh)
        return value


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """Every run of a sequence: rows (start, length, period), by start and period."""
    found = [np.zeros((0, 3), np.int64)]
    if len(symbols) < SHORTEST:
        return found[0]
    array = SuffixArray(symbols)
    tree, n = WaveletTree(array.order), len(symbols)
    for k, names in enumerate(array.names):
        size = 1 << k
        block = np.arange(0, n - size + 1, size)
        low = names[block]
        high = low + np.bincount(names, minlength=n)[low]
        often = high - low > 1
        block, low, high = block[often], low[often], high[often]
        before = tree.below(low, high, block + size)
        near = tree.below(low, high, block + 2 * size) - before
        here = near > 0
        block, low, high, before, near = block[here], low[here], high[here], before[here], near[here]
        first = tree.ranked(low, high, before)
        step = np.zeros(len(block), np.int64)
        more = near > 1
        step[more] = tree.ranked(low[more], high[more], before[more] + 1) - first[more]
        at = np.repeat(np.arange(len(block)), near)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(near) - near, near)
        start, period = block[at], first[at] + nth * step[at] - block[at]
        back = array.equal_behind(start, start + period)
        length = back + period + array.equal_ahead(start, start + period)
        long = length >= np.maximum(SHORTEST, REPEATS * period)
        found.append(np.unique(np.stack((start - back, length, period), 1)[long], axis=0))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has multiples of its period; the smallest counts.
    fresh = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def document_runs(words: Words) -> np.ndarray:
    """Runs of all documents of a text column: rows (start, length, period), start counted over the words of all documents."""
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    symbols = mix(words.hashes + mix(doc.astype(np.uint64) + np.uint64(1)))  # words of different documents differ
    windows = window_hashes(symbols, WINDOW)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    depth = np.zeros(len(symbols) + 1, np.int64)
    depth[again] += 1
    depth[again + WINDOW] -= 1
    at = np.flatnonzero(np.cumsum(depth[:-1]) > 0)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # Passages are set apart by symbols that occur once.
    part = np.cumsum(np.append(False, np.diff(at) > 1))
    place = np.arange(len(at)) + part
    _, numbers = np.unique(symbols[at], return_inverse=True)
    joined = len(at) + np.arange(place[-1] + 1)
    joined[place] = numbers
    runs = runs_of(joined)
    runs[:, 0] = at[np.searchsorted(place, runs[:, 0])]
    return runs


def _kept_texts(words: Words, dropped: np.ndarray) -> pa.Array:
    """Every document's words that are not dropped, joined by one space."""
    size = np.where(dropped, 0, words.ends - words.starts + 1)  # each word with one byte after it, which becomes the space
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts - (ends - size), size)
    text = np.append(words.data, np.uint8(32))[at]
    text[ends[~dropped] - 1] = 32
    bounds = np.concatenate(([0], ends))[words.first]
    filled = np.diff(bounds) > 0
    text = np.delete(text, bounds[1:][filled] - 1)
    bounds = bounds - np.concatenate(([0], np.cumsum(filled)))
    return pa.Array.from_buffers(pa.large_string(), len(filled), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)]).cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_words, ``runs`` and ``collapsed``.

    ``runs`` lists every run as (start, length, period), by start and period: a stretch of
    words with that smallest period, at least four periods and six words long, that no
    neighbouring word extends.  ``collapsed`` is the text with one period left of every
    run, its words joined by one space.  Null and empty texts have no words and no runs;
    rows that repeat an id keep a row each.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                words = hash_words(batch["text"][start:stop])
                runs = document_runs(words)
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                bounds = np.searchsorted(runs[:, 0], words.first)
                runs[:, 0] -= np.repeat(words.first[:-1], np.diff(bounds))
                fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:stop], pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields), _kept_texts(words, np.cumsum(depth[:-1]) > 0)],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(searched, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often (greatest length / period), ties going to the earliest, then the shortest period; null if none."""
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r.alias("run")))
    return F.array_max(ranked)["run"]
