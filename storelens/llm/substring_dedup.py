"""Substring dedup: remove passages of 13 words or more that an earlier document already has.

A suffix automaton of reference passages tells, for every position of a text that
streams through it, the longest match that ends there, and each of its states knows
the earliest document in which its strings occur.  A word goes when it lies in a
match of at least ``MIN_WORDS`` words whose earliest document has a smaller id.

The reference is the corpus itself, which no broadcast could hold, so it is cut into
shards of bounded size, and only what can match travels to a shard:

1. Every window of 13 words names its anchor, the 5-gram with the smallest hash in it.
   Equal windows have equal anchors, so windows whose anchor occurs in one document
   only are unique and stay at home.
2. The other windows go, as stretches of words, to the shard of their anchor.  Windows
   under an anchor that very many documents share are dealt by their own hash instead,
   so that one common phrase does not fill a shard.
3. Each shard builds the automaton of its stretches, streams them through it, and
   sends back which windows to remove.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm._blocks import MANY, block_keys, count_documents, joined_answers, ordered, text_slices, to_blocks
from storelens.llm._hashing import Words, hash_words, window_hashes
from storelens.llm._ragged import take

MIN_WORDS = 13
ANCHOR = 5
CHOICES = MIN_WORDS - ANCHOR + 1  # anchors to choose from in a window
WORD_BYTES = 6  # of a word's hash, as symbols of the automaton
SHARDS = 8  # automata for each range of anchor keys, so that one takes some tens of megabytes
STRETCHES = "part int, block long, docs binary, rows binary, at binary, windows binary, words binary"


class Windows(NamedTuple):
    """All windows of 13 words: first word, anchor hash, and the word where the anchor stands."""

    words: Words
    start: np.ndarray
    anchor: np.ndarray
    place: np.ndarray


def find_windows(texts: pa.Array) -> Windows:
    words = hash_words(texts)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    grams = window_hashes(words.hashes, ANCHOR)
    n = max(0, len(words.hashes) - MIN_WORDS + 1)
    least, place = grams[:n].copy(), np.zeros(n, np.int64)
    for i in range(1, CHOICES):
        smaller = grams[i : i + n] < least
        least[smaller], place[smaller] = grams[i : i + n][smaller], i
    start = np.flatnonzero(doc[:n] == doc[MIN_WORDS - 1 :][:n])
    return Windows(words, start, least[start], start + place[start])


def _anchors(texts: pa.Array) -> np.ndarray:
    """Each document's distinct anchors."""
    w = find_windows(texts)
    doc = np.searchsorted(w.words.first, w.start, side="right")
    order = np.lexsort((w.anchor, doc))
    anchor, doc = w.anchor[order], doc[order]
    fresh = np.ones(len(anchor), dtype=bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    return anchor[fresh]


class SuffixAutomaton:
    """Suffix automaton of several sequences; every state knows the smallest document id in which its strings occur."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [1 << 63]

    def _state(self, length: int, link: int, follow: dict[int, int], first: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """The state for the string that is one symbol longer than ``state``, split off ``target`` where that holds longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]), self.first[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int], document: int) -> None:
        last = 0
        for symbol in sequence:
            target = self.next[last].get(symbol)
            if target is not None:
                last = self._split(last, symbol, target)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}, document), last
                while state >= 0 and symbol not in self.next[state]:
                    self.next[state][symbol] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, symbol, self.next[state][symbol])
                last = new
            self.first[last] = min(self.first[last], document)

    def finish(self) -> None:
        """Hand every state's document down to its suffixes; call once after the last ``add``."""
        for state in np.argsort(self.length, kind="stable")[:0:-1].tolist():
            link = self.link[state]
            if self.first[state] < self.first[link]:
                self.first[link] = self.first[state]

    def earliest(self, sequence: list[int], least: int) -> list[int]:
        """For each position, the smallest document with the ``least`` symbols that end there; 2**63 where no document has them."""
        out, state, matched = [], 0, 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state, matched = self.next[state][symbol], matched + 1
            while self.length[self.link[state]] >= least if state else False:
                state = self.link[state]
                matched = self.length[state]
            out.append(self.first[state] if matched >= least else 1 << 63)
        return out


def _ids(block: pa.Table) -> np.ndarray:
    """Document ids as integers; a null id counts as larger than all others."""
    return block["doc_id"].cast(pa.int64()).fill_null((1 << 63) - 1).to_numpy()


def _stretches(ranges: int):
    """Stretches of words around shared anchors, one row per shard that this block sends some to."""

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = block_keys(block, _anchors)
        known = joined_answers(answers) if len(answers) else np.zeros(0, np.uint8)
        block = ordered(block)
        ids, found = _ids(block), []
        for offset, texts in text_slices(block):
            w = find_windows(texts)
            count = known[np.searchsorted(keys, w.anchor)]
            shared = count > 1
            start, place, key, hot = w.start[shared], w.place[shared], w.anchor[shared].copy(), count[shared] == MANY
            key[hot] = window_hashes(w.words.hashes, MIN_WORDS)[start[hot]]
            heads = np.ones(len(start), dtype=bool)
            heads[1:] = (start[1:] != start[:-1] + 1) | (place[1:] != place[:-1]) | hot[1:] | hot[:-1]
            heads = np.flatnonzero(heads)
            windows = np.diff(np.append(heads, len(start)))
            row = np.searchsorted(w.words.first, start[heads], side="right") - 1
            length = windows + MIN_WORDS - 1
            first = np.concatenate(([0], np.cumsum(length)))
            at = np.arange(first[-1]) + np.repeat(start[heads] - first[:-1], length)
            found.append((key[heads], row + offset, start[heads] - w.words.first[row], windows, w.words.hashes[at]))
        key, row, at, windows, words = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.uint64)] * 5
        part = (key >> np.uint64(65 - ranges.bit_length())).astype(np.int64) if ranges > 1 else np.zeros(len(key), np.int64)
        first = np.concatenate(([0], np.cumsum(windows + MIN_WORDS - 1))).astype(np.int64) if len(key) else np.zeros(1, np.int64)
        out: dict[str, list] = {name: [] for name in ("part", "block", "docs", "rows", "at", "windows", "words")}
        order = np.argsort(part, kind="stable")
        for chosen in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
            own = take(words, first, chosen)[0]
            values = (int(part[chosen[0]]), block["block"][0].as_py(), ids[row[chosen]].tobytes(), row[chosen].astype(np.int32).tobytes())
            values += (at[chosen].astype(np.int32).tobytes(), windows[chosen].astype(np.uint8).tobytes())
            for name, value in zip(out, (*values, own.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].tobytes())):
                out[name].append(value)
        types = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
        return pa.table({name: pa.array(v, t) for (name, v), t in zip(out.items(), types)})

    return cut


def _match(rows: pa.Table) -> pa.Table:
    """Build one shard's automaton, stream the stretches through it, and tell each block which windows earlier documents have."""
    numbers: dict[bytes, int] = {}
    earliest: list[int] = []
    blocks = []
    for i in range(len(rows)):
        docs = np.frombuffer(rows["docs"][i].as_py(), np.int64)
        windows = np.frombuffer(rows["windows"][i].as_py(), np.uint8)
        words, which, at = rows["words"][i].as_py(), np.empty(len(docs), np.int64), 0
        for k, (doc, n) in enumerate(zip(docs.tolist(), windows.tolist())):
            end = at + (n + MIN_WORDS - 1) * WORD_BYTES
            number = numbers.setdefault(words[at:end], len(numbers))
            if number == len(earliest):
                earliest.append(doc)
            elif doc < earliest[number]:
                earliest[number] = doc
            which[k], at = number, end
        blocks.append((docs, windows, which))
    automaton, sequences = SuffixAutomaton(), []
    for stretch, doc in zip(numbers, earliest):
        wide = np.zeros((len(stretch) // WORD_BYTES, 8), np.uint8)
        wide[:, :WORD_BYTES] = np.frombuffer(stretch, np.uint8).reshape(-1, WORD_BYTES)
        sequences.append(wide.view(np.int64).ravel().tolist())
        automaton.add(sequences[-1], doc)
    automaton.finish()
    owners = np.full((len(sequences), CHOICES), (1 << 63) - 1, np.int64)
    for number, sequence in enumerate(sequences):
        ends = automaton.earliest(sequence, MIN_WORDS)[MIN_WORDS - 1 :]
        owners[number, : len(ends)] = ends
    out: dict[str, list] = {"block": [], "rows": [], "at": [], "remove": []}
    for i, (docs, _, which) in enumerate(blocks):
        masks = ((owners[which] < docs[:, None]) << np.arange(CHOICES)).sum(1).astype(np.uint16)
        hit = masks > 0
        if hit.any():
            out["block"].append(rows["block"][i].as_py())
            out["rows"].append(np.frombuffer(rows["rows"][i].as_py(), np.int32)[hit].tobytes())
            out["at"].append(np.frombuffer(rows["at"][i].as_py(), np.int32)[hit].tobytes())
            out["remove"].append(masks[hit].tobytes())
    return pa.table({name: pa.array(v, pa.int64() if name == "block" else pa.binary()) for name, v in out.items()})


def _remove(block: pa.Table, found: pa.Table) -> pa.Table:
    """The block's documents without the words that the found windows cover."""
    block = ordered(block)
    joined = lambda name, kind: np.frombuffer(b"".join(found[name].to_pylist()), kind)
    rows, at, masks = joined("rows", np.int32), joined("at", np.int32).astype(np.int64), joined("remove", np.uint16)
    texts_out: list[str] = []
    n_words, n_removed = [], []
    for offset, texts in text_slices(block):
        words = hash_words(texts)
        here = np.flatnonzero((rows >= offset) & (rows < offset + len(texts)))
        depth = np.zeros(len(words.starts) + 1, np.int32)
        for bit in range(CHOICES):
            chosen = here[(masks[here] >> bit) & 1 == 1]
            start = words.first[rows[chosen] - offset] + at[chosen] + bit
            np.add.at(depth, start, 1)
            np.add.at(depth, start + MIN_WORDS, -1)
        removed = np.cumsum(depth[:-1]) > 0
        totals = np.concatenate(([0], np.cumsum(removed)))
        data = words.data.tobytes()
        for i, text in enumerate(texts):
            a, b = int(words.first[i]), int(words.first[i + 1])
            gone = int(totals[b] - totals[a])
            n_words.append(b - a)
            n_removed.append(gone)
            if gone:  # what is kept between removed passages stays as it stands
                edges = np.flatnonzero(np.diff(removed[a:b], prepend=True, append=True)) + a
                pieces = [data[words.starts[x] : words.ends[y - 1]] for x, y in zip(edges[::2], edges[1::2])]
                texts_out.append(b" ".join(pieces).decode("utf-8", "replace"))
            else:
                texts_out.append(text.as_py())
    columns = {"text": pa.array(texts_out, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
    return pa.table({"row": block["row"], **columns})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document with ``text`` less its repeated passages: rows (row, text, n_words, n_removed).

    ``row`` holds the document's other columns.  Windows are judged on the input, not on
    what is left.  Null and short texts come back as they are; a document whose words all
    go has an empty text.  Rows that share an id do not remove each other's words.
    """
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row")
    blocks, ranges = to_blocks(docs, others)
    counts = count_documents(blocks, ranges, _anchors)
    stretches = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_stretches(SHARDS * ranges), STRETCHES)
    found = stretches.groupBy("part").applyInArrow(_match, "block long, rows binary, at binary, remove binary")
    kind = blocks.schema["row"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_remove, f"row {kind}, text string, n_words long, n_removed long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed from ``text`` and ``n_chars`` (where present) brought up to date."""
    found = remove_repeats(docs)
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
