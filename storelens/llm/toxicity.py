"""Toxicity scores from a weighted lexicon learned from labelled documents.

Texts are folded first: accents and capitals go, letters of other scripts that look
like Latin ones and digits written for letters become those letters, and everything
else separates words.  The lexicon holds words and word beginnings that labelled toxic
documents have significantly more often than others, weighted by their log-odds, and
exception phrases: two neighbouring words of which one is in the lexicon, but which
others use at least as often.  One Aho-Corasick automaton finds all of them in a
single pass; a lexicon word inside an exception phrase does not count.  The weights found,
set against the text's length, give the score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGINNINGS = range(3, 11)  # lengths of word beginnings that can be in the lexicon
CHANCE = 1.0  # accepted number of entries that are there by chance
LEAST = 4  # documents that must have an entry for it to be judged

# Letters that look like a Latin one, and digits written for letters.
LOOKALIKES = {
    "a": "4αаɑ", "b": "8вьƀ", "c": "сϲ", "d": "ԁđ", "e": "3еєε", "g": "9ɡ", "h": "һн", "i": "1іıι", "j": "јϳ", "k": "кκ", "l": "ӏł", "m": "м",
    "n": "пη", "o": "0оοσø", "p": "рρ", "q": "ԛ", "r": "гг", "s": "5ѕ", "t": "7тτ", "u": "υц", "v": "ѵν", "w": "ԝω", "x": "хχ", "y": "уγ", "z": "2ʐ",
}
_LATIN = {ord(c): latin for latin, others in LOOKALIKES.items() for c in others}


class _Folding(dict):
    """Translation table that works out each character when it first occurs."""

    def __missing__(self, code: int) -> str:
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()[0]
        folded = _LATIN.get(ord(base), base)
        self[code] = folded if folded.isalpha() else " "
        return self[code]


_FOLDING = _Folding({code: "" for code in (*range(0x300, 0x370), 0xAD, *range(0x200B, 0x200E), 0x2060, 0xFEFF)})  # accents on their own and invisible characters


def fold(text: str | None) -> str:
    """The text's folded words, each with a space before it, and one at the end."""
    words = (text or "").translate(_FOLDING).split()
    return f" {' '.join(words)} " if words else " "


class Model(NamedTuple):
    """``lexicon``: weight of every word (space at both ends) or word beginning (space in front); ``exceptions``: phrases; and how a text's total gives its score."""

    lexicon: dict[str, float]
    exceptions: frozenset[str]
    length_power: float
    slope: float
    offset: float


class Matcher:
    """Finds lexicon words outside exception phrases in folded texts."""

    def __init__(self, lexicon: dict[str, float], exceptions: frozenset[str] = frozenset()):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in exceptions:
            self.automaton.add_word(phrase, (len(phrase), None))
        if lexicon:
            self.automaton.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """Where the folded text has a word of the lexicon (its place in the text) and that entry's weight, the heaviest if several match."""
        found, excused = {}, []
        if len(self.automaton):
            for end, (size, weight) in self.automaton.iter(folded):
                start = end + 1 - size
                if weight is None:
                    excused.append((start, end))
                else:
                    found[start] = max(weight, found.get(start, weight))
        for start, end in excused:
            for at in [at for at in (start, folded.find(" ", start + 1, end)) if at >= 0]:
                found.pop(at, None)
        return found


def _marks(folded: str) -> set[str]:
    """Every word of a folded text with its spaces, and its beginnings."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if n <= len(w)}


def _phrases(matcher: Matcher):
    def around(folded: str) -> set[str]:
        """The two-word phrases around every lexicon word, and the word itself."""
        found = set()
        for at in matcher.hits(folded):
            end = folded.index(" ", at + 1)
            before, after = folded.rfind(" ", 0, at), folded.find(" ", end + 1)
            found.add(folded[at : end + 1])
            if before >= 0:
                found.add(folded[before : end + 1])
            if after >= 0:
                found.add(folded[at : after + 1])
        return found

    return around


def _counts(sample: DataFrame, entries_of) -> DataFrame:
    """In how many toxic and other documents of the sample every entry occurs: rows (entry, toxic, other)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = (Counter(), Counter())
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                held[label].update(entries_of(fold(text.as_py())))
            entries = list(held[0] | held[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), pa.array([held[1][e] for e in entries], pa.int64()), pa.array([held[0][e] for e in entries], pa.int64())], ["entry", "toxic", "other"]
            )

    counts = sample.select("label", "text").mapInArrow(counted, "entry string, toxic long, other long")
    return counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _surprise(toxic: int, other: int, rate: float) -> float:
    """Minus the log of a bound on the chance that, at this rate of toxic documents, their share differs as much (Chernoff)."""
    n, share = toxic + other, toxic / (toxic + other)
    return n * sum(a * math.log(a / max(b, 1e-12)) for a, b in ((share, rate), (1 - share, 1 - rate)) if a > 0)


def _lexicon(counts: DataFrame, n_toxic: int, n_other: int) -> dict[str, float]:
    """Entries that toxic documents have more often than chance explains, with their log-odds."""
    rate = n_toxic / (n_toxic + n_other)
    judged = counts.where(F.col("toxic") + F.col("other") >= LEAST)
    tested = judged.count()
    often = judged.where(F.col("toxic") * n_other > 2 * F.col("other") * n_toxic).collect()  # at least twice the odds
    chosen = [r for r in often if _surprise(r["toxic"], r["other"], rate) > math.log(tested / CHANCE)]
    held = {r["entry"]: r["toxic"] for r in chosen}
    weight = {r["entry"]: math.log((r["toxic"] + 0.5) / (n_toxic + 1) / ((r["other"] + 0.5) / (n_other + 1))) for r in chosen}
    # A beginning gives way to a longer entry that covers nearly all of it, or half of it and is much stronger.
    yields = {e[:n] for e in held for n in range(1, len(e)) if held[e] >= 0.9 * held.get(e[:n], math.inf) or held[e] >= 0.5 * held.get(e[:n], math.inf) and weight[e] > weight[e[:n]] + 1}
    lexicon: dict[str, float] = {}
    for entry in sorted(held.keys() - yields, key=lambda e: (len(e), e)):
        # A longer one says nothing new beside a beginning that is as strong.
        if not any(lexicon.get(entry[:n], -1.0) >= weight[entry] - 0.5 for n in range(1, len(entry))):
            lexicon[entry] = weight[entry]
    return lexicon


def _exceptions(counts: dict[str, tuple[int, int]], rate: float) -> frozenset[str]:
    """Phrases no more toxic than any text, though a word in them is, and more often so than chance explains."""
    phrases = {e: c for e, c in counts.items() if e.count(" ") == 3 and sum(c) >= LEAST}
    found = set()
    for phrase, (toxic, other) in phrases.items():
        shares = [t / (t + o) for w in phrase.split() for t, o in [counts.get(f" {w} ", (0, 1))]]
        if toxic <= rate * (toxic + other) and _surprise(toxic, other, max(shares)) > math.log(len(phrases) / CHANCE):
            found.add(phrase)
    return frozenset(found)


def _measures(folded: str, matcher: Matcher) -> tuple[float, int]:
    return sum(matcher.hits(folded).values()), folded.count(" ") - 1


def _relative(total: np.ndarray, n_words: np.ndarray, power: float) -> np.ndarray:
    """A text's total weight set against its length in hundreds of words."""
    return total / (1 + n_words / 100) ** power


def _fit_score(total: np.ndarray, n_words: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """How strongly length counts, and slope and offset of the score, by least log loss."""
    best = (math.inf, 0.0, 0.0, 0.0)
    weight = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
    for power in (0.0, 0.25, 0.5, 0.75, 1.0):
        x = np.stack((_relative(total, n_words, power), np.ones(len(label))), 1)
        w = np.zeros(2)
        for _ in range(50):  # Newton's method; the small penalty keeps separable labels finite
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (weight * (p - label)) + 1e-3 * w * len(label) * np.array([1.0, 0.0])
            w = w - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1e-3 * len(label), 1e-6]), slope)
        p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
        loss = float(-(weight * np.where(label == 1, np.log(p), np.log(1 - p))).sum())
        if loss < best[0] - 1e-6:
            best = (loss, power, float(w[0]), float(w[1]))
    return best[1:]


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000) -> Model | None:
    """Learn from about ``max_labelled`` of the labelled documents, drawn by a hash of their id; None without both labels.

    ``labels`` has doc_id and toxic (1 or 0; other values are ignored).  Rows held out for
    testing must be left out by the caller.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    share = max_labelled / max(1, marked.count())
    drawn = marked.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select("doc_id", "text").join(drawn, "doc_id").select("label", "text").checkpoint()  # read three times below
    sizes = dict(sample.groupBy("label").count().collect())
    if len(sizes) < 2:
        return None
    lexicon = _lexicon(_counts(sample, _marks), sizes[1], sizes[0])
    around = {r["entry"]: (r["toxic"], r["other"]) for r in _counts(sample, _phrases(Matcher(lexicon))).collect()}
    exceptions = _exceptions(around, sizes[1] / (sizes[0] + sizes[1]))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon, exceptions)
        for batch in batches:
            found = [_measures(fold(text.as_py()), matcher) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([t for t, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64())], ["label", "total", "n_words"])

    rows = sample.mapInArrow(measured, "label int, total double, n_words long").toArrow().sort_by([("label", "ascending"), ("total", "ascending"), ("n_words", "ascending")])
    return Model(lexicon, exceptions, *_fit_score(rows["total"].to_numpy(), rows["n_words"].to_numpy(), rows["label"].to_numpy()))


def score_documents(docs: DataFrame, model: Model | None, threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is more toxic), predicted and ``n_hits``, how many words count.

    Null and empty texts score like texts without toxic words.  Without a model every score is 0.5.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.lexicon, model.exceptions) if model else None
        for batch in batches:
            total, n_words, n_hits = np.zeros(len(batch)), np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for i, text in enumerate(batch["text"]) if matcher else ():
                folded = fold(text.as_py())
                hits = matcher.hits(folded)
                total[i], n_words[i], n_hits[i] = sum(hits.values()), folded.count(" ") - 1, len(hits)
            score = 1 / (1 + np.exp(-np.clip(model.slope * _relative(total, n_words, model.length_power) + model.offset, -30, 30))) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array(n_hits)], ["doc_id", "score", "n_hits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double, n_hits long")
    return scores.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "n_hits")
