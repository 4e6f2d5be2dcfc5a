"""Exact self-join of documents whose word 5-gram sets have a Jaccard similarity of at least 0.8.

Equal sets are joined once.  The rest goes through three steps:

* Prefixes: a set's shingles are ordered rarest first.  Two similar sets must share
  one of their first few, and shingles that no other document has are dropped, so
  passages that many documents quote lead to no comparisons.
* Blocks of the index: a shingle's list is cut by set size, and only neighbouring
  blocks can hold similar sets.  Sets that share a block form one group.
* Answers from answers: inside a group, a set's overlaps with all others are taken
  over from a very similar set already done, and corrected by the lists of the few
  shingles in which the two differ.

Groups beyond ``TILE`` sets are split into tiles that are compared pair by pair in
separate tasks, so a large family of copies spreads over the cluster.
"""

from __future__ import annotations

import math
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm._blocks import count_documents, joined_answers, text_slices, to_blocks
from storelens.llm._components import components
from storelens.llm._hashing import hash_words, mix, window_hashes
from storelens.llm._text import as_documents
from storelens.session import output_root

SHINGLE = 5
PERCENT = 80
TILE = 2000
SETS = "doc_id long, n_shingles long, set_key binary, prefix array<long>, shingles binary"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every document, A-Z folded: flat values and each document's first.

    A text of one to four words has its whole sequence as one shingle; one without words has none.
    """
    words = hash_words(texts, fold_case=True)
    counts = np.diff(words.first)
    doc = np.repeat(np.arange(len(counts)), counts)
    hashes = window_hashes(words.hashes, SHINGLE)
    inside = np.flatnonzero(doc[: len(hashes)] == doc[SHINGLE - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    values, owner = [hashes[inside]], [doc[inside]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        if len(short):
            values.append(mix(window_hashes(words.hashes, n)[words.first[short]] + np.uint64(n)))
            owner.append(short)
    values, owner = np.concatenate(values), np.concatenate(owner)
    order = np.argsort(values)
    # Sixteen bits sort in linear time; a run of texts seldom holds more documents.
    order = order[np.argsort(owner[order].astype(np.uint16 if len(counts) < 1 << 16 else np.int64), kind="stable")]
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1))


def _sets_with_prefixes(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Every document's set size and key, and for those that share a prefix shingle, that prefix and the whole set."""
    known = joined_answers(answers) if len(answers) else np.zeros(0, np.uint8)
    found = [shingle_sets(texts) for _, texts in text_slices(block)]
    which = np.unique(np.concatenate([np.zeros(0, np.uint64), *[values for values, _ in found]]), return_inverse=True)[1]  # places among the block's keys
    rows: dict[str, list] = {name: [] for name in ("n_shingles", "set_key", "prefix", "shingles")}
    at = 0
    for values, first in found:
        held, at = known[which[at : at + len(values)]], at + len(values)
        total = lambda x: (lambda sums: sums[first[1:]] - sums[first[:-1]])(np.append(np.uint64(0), np.cumsum(x)))
        counts = np.diff(first)
        set_keys = np.stack((counts.astype(np.uint64), total(values), total(mix(values))), 1).astype(">u8").tobytes()
        rows["n_shingles"] += counts.tolist()
        for i, (a, b, n) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), counts.tolist())):
            own = values[a:b]
            rows["set_key"].append(set_keys[24 * i : 24 * i + 24] if n else None)
            length = n - -(-PERCENT * n // 100) + 1 if n else 0
            order = np.argsort(held[a:b], kind="stable")[:length]  # rarest first, ties by hash
            shared = own[order[held[a:b][order] > 1]]
            rows["prefix"].append(shared.view(np.int64) if len(shared) else None)
            rows["shingles"].append(own.tobytes() if len(shared) else None)
    types = {"n_shingles": pa.int64(), "set_key": pa.binary(), "prefix": pa.list_(pa.int64()), "shingles": pa.binary()}
    return pa.table({"doc_id": block["doc_id"].cast(pa.int64()), **{k: pa.array(v, types[k]) for k, v in rows.items()}})


def linked(sets: list[np.ndarray], across: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs that join all sets linked directly or through others (a spanning forest, not every pair).

    ``sets`` hold sorted distinct values.  With ``across`` (a side per set), only pairs of
    different sides are compared.
    """
    n = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    tokens, code = np.unique(flat, return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), n)
    order = np.argsort(code, kind="stable")
    lists, starts = owner[order], np.concatenate(([0], np.cumsum(np.bincount(code, minlength=len(tokens)))))
    own = np.split(code, np.cumsum(n)[:-1])

    def overlap(of: np.ndarray) -> np.ndarray:
        """How many of the given tokens each set has."""
        sizes = starts[of + 1] - starts[of]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[of] - (ends - sizes), sizes)
        return np.bincount(lists[at], minlength=len(sets))

    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links, left, last, shared = [], np.ones(len(sets), dtype=bool), -1, None
    for _ in range(len(sets)):
        waiting = np.flatnonzero(left)
        if last >= 0:  # the set nearest to the one just done
            near = n[last] + n[waiting] - 2 * shared[waiting]
            now = int(waiting[np.argmin(near)])
            changed = int(near.min())
        else:
            now, changed = int(waiting[0]), 1 << 62
        if changed < n[now]:
            gone, new = np.setdiff1d(own[last], own[now], assume_unique=True), np.setdiff1d(own[now], own[last], assume_unique=True)
            shared = shared - overlap(gone) + overlap(new)
        else:
            shared = overlap(own[now])
        left[now], last = False, now
        close = left & (100 * shared >= PERCENT * (n + n[now] - shared))
        if across is not None:
            close &= across != across[now]
        for other in np.flatnonzero(close):
            a, b = root(now), root(int(other))
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((now, int(other)))
    return links


def _tile_links(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("doc_id")
    sides = rows["side"].to_numpy()
    across = sides if len(np.unique(sides)) > 1 else None
    ids = rows["doc_id"].to_numpy()
    found = linked([np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]], across) if len(rows) > 1 else []
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def join_similar(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id reachable by links (its own if none).

    Two documents link when their sets' Jaccard similarity is at least 0.8.  Documents
    without words link with nothing.  Rows that repeat an id keep a row each.
    """
    blocks, ranges = to_blocks(docs)
    answers = count_documents(blocks, ranges, lambda texts: shingle_sets(texts)[0])
    path = f"{output_root(docs.sparkSession, 'jaccard_join')}/run-{uuid4().hex}"
    blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_sets_with_prefixes, SETS).write.parquet(path)
    sets = docs.sparkSession.read.schema(SETS).parquet(path)

    first = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    originals = sets.where("prefix is not null").drop("shingles").join(first.select(F.col("first").alias("doc_id"), "set_key"), ["doc_id", "set_key"]).dropDuplicates(["doc_id", "set_key"])
    # Sets of similar size lie in the same or the next size class; each list block covers two classes.
    size_class = F.floor(F.log("n_shingles") / math.log(100 / PERCENT) + 1e-9)
    listed = originals.select("doc_id", size_class.alias("size"), F.explode("prefix").alias("shingle"))
    listed = listed.select("doc_id", "shingle", F.explode(F.array(F.col("size"), F.col("size") + 1)).alias("size"))
    heads = listed.groupBy("shingle", "size").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last").drop("last")
    grouped = components(listed.join(heads, ["shingle", "size"]).select(F.col("doc_id").alias("a"), F.col("head").alias("b")))

    tiles = grouped.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = originals.select("doc_id", "set_key").join(grouped.withColumnRenamed("node", "doc_id"), "doc_id").join(tiles, "component")
    side = F.pmod(F.xxhash64("doc_id", F.lit("tile")), F.col("tiles")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    dealt = members.select("component", "doc_id", "set_key", side.alias("side"), met).join(sets.select("doc_id", "set_key", "shingles"), ["doc_id", "set_key"])
    pairs = (
        dealt.select("component", "side", "other", "doc_id", "shingles")
        .groupBy("component", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
        .applyInArrow(_tile_links, "a long, b long")
    )
    joined = components(pairs).select(F.col("node").alias("first"), "component")
    return (
        sets.select("doc_id", "n_shingles", "set_key")
        .join(first, "set_key", "left")
        .join(joined, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def document_number(docs: DataFrame) -> Column:
    """A number for each document, computed from ``docs``: its id where every id stands for one text, else a hash of id and text.

    Rows with the same id and text have the same number.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text")).groupBy("doc_id").agg((F.min("text") != F.max("text")).alias("differ"))
    unclear = texts.agg(F.max(F.col("differ") | F.col("doc_id").isNull())).first()[0]
    return F.xxhash64("doc_id", "text") if unclear else F.col("doc_id").cast("long")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns: the one with the smallest id.

    Rows without an id take part and stay where no similar document has an id.  Of rows
    with the same id and text one stays; different texts under one id are different documents.
    """
    number = document_number(docs)
    numbered = docs.select(F.struct("*").alias("row"), number.alias("number"))
    ids = docs.select(number.alias("doc_id"), F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id")).alias("rank"))
    ids = ids.groupBy("doc_id").agg(F.min("rank").alias("rank"), F.count("*").alias("rows"))
    similar = join_similar(docs.select(number.alias("doc_id"), "text")).dropDuplicates(["doc_id"])
    kept = similar.join(ids, "doc_id").groupBy("component_id").agg(F.min(F.struct("rank", "doc_id", "rows")).alias("least"))
    kept = kept.select(F.col("least.doc_id").alias("number"), F.col("least.rows").alias("rows")).checkpoint()  # small rows, used twice
    stay = numbered.join(kept.select("number"), "number", "left_semi")
    if not kept.where("rows > 1").isEmpty():
        stay = stay.dropDuplicates(["number"])
    return as_documents(stay, docs.columns)
