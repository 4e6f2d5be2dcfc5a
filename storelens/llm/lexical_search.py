"""Ranked lexical search of all documents for a set of queries, scoring equal bags of words once.

A term is a maximal run of ASCII letters and digits and of all non-ASCII characters, A-Z
in lower case.  Documents are first restricted to the terms that the queries use: what
remains of a document is how often it has each of them, and a norm of its length.  Documents
with equal counts and norm form one class, found by hash and confirmed by comparing the
counts.  A class is scored once for every query, and the best classes are expanded into
their documents, smallest id first.

Queries are taken in blocks of bounded size, so that their terms and weights fit in every
task; each block reads the documents once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm._hashing import hash_words, slices

BLOCK_QUERIES = 400
BLOCK_CHARS = 200_000
CELLS = 4_000_000  # numbers in a work array
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
VECTORS = "doc_id {kind}, n_terms long, counts binary"


def _restricted(terms: np.ndarray):
    """Count the given terms (sorted hashes) in every document: pairs of term number and count, as bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                words = hash_words(batch["text"][start:stop], fold_case=True, breaks=BREAKS)
                total = np.diff(words.first)
                number = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                known = terms[number] == words.hashes
                doc = np.repeat(np.arange(len(total)), total)[known]
                keys, counts = np.unique(doc * np.int64(len(terms)) + number[known], return_counts=True)
                pairs = np.stack((keys % len(terms), counts), 1).astype(np.int32)
                bounds = np.searchsorted(keys, np.arange(len(total) + 1) * np.int64(len(terms))) * 8
                vectors = pa.Array.from_buffers(pa.binary(), len(total), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(pairs)])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], pa.array(total, pa.int64()), vectors], ["doc_id", "n_terms", "counts"])

    return counted


def _unpacked(counts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of every entry of a column of counts."""
    pairs = np.frombuffer(b"".join(counts.to_pylist()), np.int32).reshape(-1, 2)
    sizes = np.array([len(c.as_py()) // 8 for c in counts], np.int64)
    return np.repeat(np.arange(len(sizes)), sizes), pairs[:, 0], pairs[:, 1].astype(np.int64)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, held = np.unique(_unpacked(batch["counts"])[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int32()), pa.array(held, pa.int64())], ["term", "held"])


def _best_classes(weights: np.ndarray, k: int):
    """Score classes (norm, counts, doc_ids) for every query; give each query's k best of every batch.

    Among equal scores the class with the smallest document counts first, so no class
    left out can hold one of the k best documents.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch["first"], null_placement="at_start"))
            rows, terms, counts = _unpacked(batch["counts"])
            worth = (1_000_000_000 * counts) // (1000 * counts + 8 * batch["norm"].to_numpy()[rows])
            found = [np.zeros((0, 3), np.int64)]
            step = max(1, CELLS // max(weights.shape))
            for start in range(0, len(batch), step):
                here = slice(*np.searchsorted(rows, (start, start + step)))
                dense = np.zeros((min(step, len(batch) - start), len(weights)), weights.dtype)
                dense[rows[here] - start, terms[here]] = worth[here]
                scores = dense @ weights
                least = np.partition(scores, -k, axis=0)[-k] if len(scores) > k else 0
                at, query = np.nonzero((scores >= least) & (scores > 0))
                found.append(np.stack((query, at + start, scores[at, query].astype(np.int64)), 1))
            best = np.concatenate(found)
            best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
            place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
            best = best[place < k]
            yield pa.RecordBatch.from_arrays([pa.array(best[:, 0], pa.int32()), pa.array(best[:, 2]), batch["doc_ids"].take(pa.array(best[:, 1]))], ["query", "score", "doc_ids"])

    return scored


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """Search for one block of queries; ``items`` has item_id and text."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    words = hash_words(items["text"].combine_chunks(), fold_case=True, breaks=BREAKS)
    terms, number = np.unique(words.hashes, return_inverse=True)
    if not len(terms):
        terms = np.zeros(1, np.uint64)
    vectors = docs.select("doc_id", "text").mapInArrow(_restricted(terms), VECTORS.format(kind=kind)).checkpoint()  # far smaller than the texts, read three times

    n_docs, n_terms = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(vectors.select("counts").mapInArrow(_document_frequencies, "term int, held long").groupBy("term").agg(F.sum("held")).collect())  # at most the block's terms
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) if t in held else 0 for t in range(len(terms))], np.int64)
    weights = np.zeros((len(terms), len(items)), np.int64)
    np.add.at(weights, (number, np.repeat(np.arange(len(items)), np.diff(words.first))), weight[number])
    if weights.sum(0).max(initial=0) * 1_000_000 < 1 << 53:
        weights = weights.astype(np.float64)  # whole numbers of this size add up exactly, and much faster

    # The k smallest ids of a class are enough; tasks drop the others before the shuffle.
    norm = F.expr(f"25 + (75 * n_terms * {n_docs}L) div {max(n_terms, 1)}L")
    same = ["norm", "hash", "counts"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    copies = vectors.where(F.length("counts") > 0).select("doc_id", norm.alias("norm"), F.xxhash64("counts").alias("hash"), "counts")
    members = copies.withColumn("place", place).where(F.col("place") <= k)
    classes = members.groupBy(*same).agg(F.min(F.when(F.col("place") == 1, F.struct("doc_id"))).alias("least"), F.sort_array(F.collect_list(F.struct("doc_id"))).alias("doc_ids"))
    best = classes.select("norm", "counts", F.col("least.doc_id").alias("first"), "doc_ids").mapInArrow(_best_classes(weights, k), f"query int, score long, doc_ids array<struct<doc_id:{kind}>>")
    hits = best.select("query", "score", F.inline("doc_ids"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    top = hits.withColumn("rank", rank).where(F.col("rank") <= k)
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(items)), pa.int32()), "item_id": items["item_id"]}))
    return top.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for every query (item_id, text): item_id, rank from 1, doc_id and score.

    A document scores, for every term of the query (repeats counted), the term's weight
    times a share that grows with its count in the document and shrinks with the
    document's length; rare terms weigh more.  All figures are whole numbers, so results
    do not depend on the order of additions.  Equal scores go by ascending doc_id (null
    first); documents that score 0 are left out.  Null and empty texts have no terms.
    Equal query rows are searched once; different texts under one item_id are ranked
    each on their own.
    """
    items = items.select("item_id", "text").distinct()
    count, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(count / BLOCK_QUERIES), math.ceil(chars / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(docs, items.where(block == b).orderBy("item_id", "text").toArrow(), k) for b in range(blocks)]
    return reduce(DataFrame.unionAll, found)


# The same ranking in plain SQL (DuckDB dialect) over views documents and benchmark.
LEXICAL_SEARCH_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
norms AS (SELECT doc_id, 100 - 75 + (75 * n * docs) // terms AS m FROM lengths, totals),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE term IN (SELECT term FROM asked) GROUP BY doc_id, term),
weights AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM counts, totals GROUP BY term),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
  FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
  GROUP BY item_id, doc_id
), ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS place, doc_id, score
  FROM scores WHERE score > 0
)
SELECT item_id, CAST(place AS INTEGER) AS rank, doc_id, score FROM ranked WHERE place <= 10
"""
