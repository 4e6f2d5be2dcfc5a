"""Blocks of documents, and questions that blocks ask about keys they share with other blocks.

Documents are dealt by a hash of their id into blocks of a few megabytes, the
unit that one task holds at a time.  To learn how many documents of the whole
corpus have a key, each block sends its distinct keys with its own counts, split
by key range; equal keys of all blocks meet in one range, are added up, and the
sums go back in the order asked.  A key that a third of all documents share
arrives once per block, not once per document.  Of a key only the 32 bits after its
range travel.  The ranges grow in number with the text, so about one key in ten
thousand shares them with another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm._hashing import slices

BLOCK_BYTES = 8 << 20
MANY = 255  # counts are told up to this number


def to_blocks(docs: DataFrame, *carried: Column) -> tuple[DataFrame, int]:
    """Rows (block, doc_id, text, carried...) partitioned by block, and the number of key ranges (a power of two) for this much text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(8, -(-size // BLOCK_BYTES))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(count)).alias("block")
    return docs.select(block, "doc_id", "text", *carried).repartition(parts, "block"), 1 << (count - 1).bit_length()


def ordered(block: pa.Table) -> pa.Table:
    """A block's documents in an order that does not depend on how they arrived."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def text_slices(block: pa.Table) -> Iterator[tuple[int, pa.Array]]:
    """The block's texts in runs small enough for work arrays, each with its first document's number."""
    texts = block["text"].combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    for start, stop in slices(texts):
        yield start, texts[start:stop]


def range_bounds(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of the equal ranges of 64-bit keys begins in sorted ``keys``, and their end."""
    firsts = np.arange(ranges, dtype=np.uint64) << np.uint64(65 - ranges.bit_length())
    return np.append(np.searchsorted(keys, firsts), len(keys))


def block_keys(block: pa.Table, keys_of: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of a block and how many of its documents have each; ``keys_of`` gives each document's key once."""
    found = [keys_of(texts) for _, texts in text_slices(block)]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)


def count_documents(blocks: DataFrame, ranges: int, keys_of: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """For every block, how many documents of the corpus have each of its keys: rows (block, part, answer).

    The answers of a block, joined in order of ``part``, are one byte for each of its
    ``block_keys``; the byte holds counts up to ``MANY``.  A count can be too high, for a
    key that looks like another, but never too low, and is the same for every block.
    """
    range_bits = np.uint64(ranges.bit_length() - 1)

    def asked(block: pa.Table) -> pa.Table:
        keys, counts = block_keys(block, keys_of)
        bounds = range_bounds(keys, ranges)
        parts = [p for p in range(ranges) if bounds[p + 1] > bounds[p]]
        short = ((keys << range_bits) >> np.uint64(32)).astype(np.uint32)
        cut = lambda values: pa.array([values[bounds[p] : bounds[p + 1]].tobytes() for p in parts], pa.binary())
        return pa.table(
            {"part": pa.array(parts, pa.int32()), "block": pa.array([block["block"][0].as_py()] * len(parts), pa.int64()), "keys": cut(short), "counts": cut(np.minimum(counts, MANY).astype(np.uint8))}
        )

    def answered(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32)
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint8)
        _, which = np.unique(keys, return_inverse=True)
        total = np.minimum(np.bincount(which, weights=counts), MANY).astype(np.uint8)[which]
        bounds = np.concatenate(([0], np.cumsum([len(k.as_py()) // 4 for k in rows["keys"]])))
        return pa.table({"block": rows["block"], "part": rows["part"], "answer": pa.array([total[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})

    questions = blocks.groupBy("block").applyInArrow(asked, "part int, block long, keys binary, counts binary")
    return questions.groupBy("part").applyInArrow(answered, "block long, part int, answer binary")


def joined_answers(rows: pa.Table) -> np.ndarray:
    """A block's answers in the order of its keys."""
    return np.frombuffer(b"".join(rows.sort_by("part")["answer"].to_pylist()), np.uint8)
