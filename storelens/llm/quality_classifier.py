"""Quality classifier: attention over a document's passages, learned from document labels alone.

A document is a bag of passages of 64 words.  Every passage is encoded by a small
layer from its words, each hashed to one of 256 learned embeddings, and from
surface features (word lengths, symbols, capitals, digits, repetition); gated
attention weighs the passages, and the weighted sum is scored.  Only documents carry labels: the attention learns which passages
decide them.  Training runs on a bounded sample with NumPy, in small batches of
documents, so its time does not depend on the sample's size; scoring streams
every whole text through Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm._hashing import hash_words, slices
from storelens.llm._ragged import take

PASSAGE = 64
EMBEDDINGS = 256
HIDDEN = 16
_KINDS = np.zeros((256, 5), dtype=np.float32)  # symbols, capitals, digits, other punctuation, non-ASCII
for _i, _members in enumerate((b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b"!?;:\"'()[]{}=/\\_~^@+", bytes(range(128, 256)))):
    _KINDS[list(_members), _i] = 1
FEATURES = _KINDS.shape[1] + 5


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Surface features of every passage, its number of words per embedding, and each document's first passage (one entry more than documents).

    A document without words has one passage of zeros.
    """
    words = hash_words(texts)
    counts = np.diff(words.first)
    per_doc = np.maximum(1, -(-counts // PASSAGE))
    first = np.concatenate(([0], np.cumsum(per_doc)))
    out, used = np.zeros((first[-1], FEATURES), dtype=np.float32), np.zeros((first[-1], EMBEDDINGS), dtype=np.uint8)
    if not len(words.starts):
        return out, used, first
    doc = np.repeat(np.arange(len(counts)), counts)
    passage = first[doc] + (np.arange(len(doc)) - words.first[doc]) // PASSAGE
    heads = np.flatnonzero(np.diff(passage, prepend=-1))
    rows = passage[heads]
    n = np.diff(np.append(heads, len(passage))).astype(np.float32)
    cells, n_cells = np.unique(passage * EMBEDDINGS + (words.hashes % np.uint64(EMBEDDINGS)).astype(np.int64), return_counts=True)
    used.ravel()[cells] = n_cells
    length = (words.ends - words.starts).astype(np.float32)
    chars = np.add.reduceat(length, heads)
    for k in range(_KINDS.shape[1]):
        hits = np.concatenate(([0], np.cumsum(_KINDS[:, k][words.data], dtype=np.float64)))
        out[rows, k] = np.add.reduceat(hits[words.ends] - hits[words.starts], heads) / chars
    at = _KINDS.shape[1]
    out[rows, at] = chars / n / 10
    same = np.zeros(len(passage), dtype=np.float32)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])
    out[rows, at + 1] = np.add.reduceat(same, heads) / n
    # Share of words that occurred before in the same passage, and before in the same document.
    for k, group in ((2, passage), (3, doc)):
        order = np.lexsort((np.arange(len(group)), words.hashes, group))
        again = np.zeros(len(group), dtype=np.float32)
        again[order[1:]] = (words.hashes[order[1:]] == words.hashes[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
        out[rows, at + k] = np.add.reduceat(again, heads) / n
    out[rows, at + 4] = np.log1p(n) / 5
    return out, used, first


def _inputs(surface: np.ndarray, used: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Encoder input of passages: standardised surface features, then word shares whose squares add up to one."""
    shares = np.sqrt(used / np.maximum(1, used.sum(1, keepdims=True, dtype=np.float32)))
    return np.hstack(((surface - mean) / scale, shares))


def _forward(x: np.ndarray, first: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    heads, counts = first[:-1], np.diff(first)
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    e = (t * g) @ w["pick"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, heads), counts))
    a = e / np.repeat(np.add.reduceat(e, heads), counts)
    z = np.add.reduceat(h * a[:, None], heads, axis=0)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score_bias"], -30, 30)))}


def train(surface: np.ndarray, used: np.ndarray, first: np.ndarray, y: np.ndarray, steps: int = 1200, batch: int = 256, rate: float = 0.01, decay: float = 1e-4) -> Model:
    """Fit encoder, gated attention and score together by gradient descent on the documents' log loss.

    Each step takes ``batch`` documents, in an order drawn anew for every pass over them.
    """
    mean, scale = surface.mean(0, dtype=np.float64).astype(np.float32), surface.std(0, dtype=np.float64).astype(np.float32) + np.float32(1e-3)
    all_first, all_y, rng = first, y, np.random.default_rng(7)
    shapes = {"encode": (FEATURES + EMBEDDINGS, HIDDEN), "encode_bias": (HIDDEN,), "attend": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "pick": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
    w = {k: rng.normal(0, 0.3, s) if len(s) > 1 or k in ("pick", "score") else np.zeros(s) for k, s in shapes.items()}
    moment, square = {k: np.zeros(s) for k, s in shapes.items()}, {k: np.zeros(s) for k, s in shapes.items()}
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6))
    queue = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        if not len(queue):
            queue = rng.permutation(len(all_y))
        rows, queue = queue[:batch], queue[batch:]
        x, first = _inputs(take(surface, all_first, rows)[0], take(used, all_first, rows)[0], mean, scale), take(surface, all_first, rows)[1]
        y, counts, balance = all_y[rows], np.diff(first), weight[rows] / len(rows)
        f = _forward(x, first, w)
        h, t, g, a = f["h"], f["t"], f["g"], f["a"]
        error = (f["p"] - y) * balance
        dz = np.repeat(error[:, None] * w["score"], counts, axis=0)
        da = (dz * h).sum(1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, first[:-1]), counts))
        dt, dg = de[:, None] * w["pick"] * g * (1 - t * t), de[:, None] * w["pick"] * t * g * (1 - g)
        dh = (dz * a[:, None] + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - h * h)
        grads = {"encode": x.T @ dh, "encode_bias": dh.sum(0), "attend": h.T @ dt, "gate": h.T @ dg, "pick": (t * g).T @ de, "score": f["z"].T @ error, "score_bias": error.sum(keepdims=True)}
        for k, grad in grads.items():
            grad = grad + decay * w[k]
            moment[k] = 0.9 * moment[k] + 0.1 * grad
            square[k] = 0.999 * square[k] + 0.001 * grad * grad
            w[k] = w[k] - rate * (1 - step / (steps + 1)) * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, w)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 6_000, max_passages: int = 64) -> Model | None:
    """Fit on about ``max_labelled`` of the labelled documents, drawn by a hash of their id; None without both labels.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows held out for testing must be left out by the caller.
    Of a longer document, ``max_passages`` passages spread evenly over its whole text take part in the fit, so
    that what reaches the driver is bounded.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    share = max_labelled / max(1, marked.count())
    drawn = marked.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                surface, used, first = passages(batch["text"][start:stop])
                spread = [np.linspace(a, b - 1, min(b - a, max_passages)).astype(np.int64) for a, b in zip(first[:-1], first[1:])]
                columns = [pa.array([part[rows].tobytes() for rows in spread], pa.binary()) for part in (surface, used)]
                yield pa.RecordBatch.from_arrays([batch["label"][start:stop], *columns], ["label", "surface", "used"])

    drawn_docs = docs.select("doc_id", "text").join(drawn, "doc_id").select("label", "text")
    rows = drawn_docs.mapInArrow(featured, "label int, surface binary, used binary").toArrow()
    rows = rows.sort_by([(c, "ascending") for c in rows.column_names])  # so that the fit does not depend on the order in which tasks end
    y = rows["label"].to_numpy()
    if not len(y) or y.min() == y.max():
        return None
    surface = np.frombuffer(b"".join(rows["surface"].to_pylist()), np.float32).reshape(-1, FEATURES)
    used = np.frombuffer(b"".join(rows["used"].to_pylist()), np.uint8).reshape(-1, EMBEDDINGS)
    counts = [len(v) // EMBEDDINGS for v in rows["used"].to_pylist()]
    return train(surface, used, np.concatenate(([0], np.cumsum(counts))), y)


def score_documents(docs: DataFrame, model: Model | None, threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is better) and predicted.  Without a model every score is 0.5.

    Null texts score like empty ones; repeated rows each get a row of their own, with equal scores.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                if model is None:
                    p = np.full(stop - start, 0.5)
                else:
                    surface, used, first = passages(batch["text"][start:stop])
                    p = _forward(_inputs(surface, used, model.mean, model.scale), first, model.weights)["p"]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], pa.array(p, pa.float64())], ["doc_id", "score"])

    scores = docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
    return scores.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
