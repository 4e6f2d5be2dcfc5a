"""Byte-level BPE over whole tables: every distinct word is encoded once, wherever it occurs.

Texts are cut into pre-tokens by the vocabulary's split pattern.  A block of
documents becomes one row: its distinct pre-tokens, and for every position the
number of the pre-token that stands there.  The distinct words of all blocks are
shuffled by hash, so that equal words meet and are encoded once.  Their ids
return to the blocks that asked, where each document is put together again by
position.  What moves is one or two bytes a position (frequent words have small
numbers) and the words themselves, compressed, never a row for each position.

Decoding looks the ids up in the table of token bytes, whose size is that of the
vocabulary, and needs no shuffle.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm._hashing import slices
from storelens.llm._ragged import take

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 4 << 20
GROUP_BYTES = 64 << 20  # of text for each group of distinct words, so that groups grow in number with the corpus, not in size
DECODED_AT_ONCE = 1 << 18  # ids, so that work arrays stay small


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file (base64 token, space, rank on each line), read on the driver; tens of thousands of entries."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _join_words(words: list[bytes]) -> bytes:
    return _squeeze(b"\xff".join(words))  # a byte that UTF-8 never has


def _split_words(data: bytes) -> list[bytes]:
    return joined.split(b"\xff") if (joined := _expand(data)) else []


def _by_bucket(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of words by hash bucket, and where each bucket begins in it."""
    bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int64, len(words))
    return np.argsort(bucket, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of documents: ids, positions per document, distinct words by frequency, and the word at each position."""
    find, task, number = regex.compile(PATTERN).findall, TaskContext.get().partitionId(), 0
    for batch in batches:
        for start, stop in slices(batch["text"], BLOCK_BYTES):
            known: dict[str, int] = {}
            codes, counts = [np.zeros(0, np.uint32)], []
            for text in batch["text"][start:stop]:
                found = find(text.as_py() or "")
                codes.append(np.fromiter((known.setdefault(w, len(known)) for w in found), np.uint32, len(found)))
                counts.append(len(found))
            words, at = list(known), np.concatenate(codes)
            order = np.argsort(-np.bincount(at, minlength=len(words)), kind="stable")
            rank = np.empty(len(words), np.uint32)
            rank[order] = np.arange(len(words), dtype=np.uint32)
            planes = rank[at].view(np.uint8).reshape(-1, 4).T if len(at) else np.zeros((4, 0), np.uint8)
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([(task << 24) + number], pa.int64()),
                    "doc_ids": pa.array([batch["doc_id"][start:stop].to_pylist()], pa.list_(batch.schema.field("doc_id").type)),
                    "counts": pa.array([counts], pa.list_(pa.int32())),
                    "words": pa.array([_join_words([words[i].encode() for i in order])], pa.binary()),
                    "positions": pa.array([_squeeze(planes.tobytes())], pa.binary()),
                }
            )
            number += 1


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: doc_id and ``ids`` (array of int), without special tokens.  Null and empty texts have no ids."""
    id_type = dict(docs.dtypes)["doc_id"]
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // GROUP_BYTES))
    blocks = (
        docs.select("doc_id", "text")
        .mapInArrow(_blocks, f"block long, doc_ids array<{id_type}>, counts array<int>, words binary, positions binary")
        .repartition(buckets, "block")
    )

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words = _split_words(batch["words"][i].as_py())
                order, first = _by_bucket(words, buckets)
                parts = np.flatnonzero(np.diff(first)).tolist()
                lists = [_join_words([words[k] for k in order[first[p] : first[p + 1]]]) for p in parts]
                block = pa.array([batch["block"][i].as_py()] * len(parts), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), block, pa.array(lists, pa.binary())], ["part", "block", "words"])

    def encoded(rows: pa.Table) -> pa.Table:
        """Encode the distinct words of one bucket once and answer every block in its own order."""
        known: dict[bytes, int] = {}
        asked_for = [[known.setdefault(w, len(known)) for w in _split_words(words.as_py())] for words in rows["words"]]
        coder = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        ids = [coder.encode_ordinary(w.decode()) for w in known]
        first = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
        flat = np.fromiter((i for x in ids for i in x), np.int32, first[-1])
        lengths = np.diff(first).astype(np.int32)
        answers = {
            "lengths": [_squeeze(lengths[codes].tobytes()) for codes in asked_for],
            "ids": [_squeeze(take(flat, first, np.array(codes))[0].tobytes()) for codes in asked_for],
        }
        return pa.table({"block": rows["block"], "part": rows["part"], **{k: pa.array(v, pa.binary()) for k, v in answers.items()}})

    questions = blocks.mapInArrow(asked, "part int, block long, words binary")
    answers = questions.groupBy("part").applyInArrow(encoded, "block long, part int, lengths binary, ids binary")

    def assembled(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("part")
        joined = lambda name: np.frombuffer(b"".join(_expand(x.as_py()) for x in found[name]), np.int32)
        order, _ = _by_bucket(_split_words(block["words"][0].as_py()), buckets)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        planes = np.frombuffer(_expand(block["positions"][0].as_py()), np.uint8).reshape(4, -1)
        positions = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
        ids, starts = take(joined("ids"), np.concatenate(([0], np.cumsum(joined("lengths")))), place[positions])
        bounds = np.concatenate(([0], np.cumsum(block["counts"].combine_chunks().flatten().to_numpy())))
        lists = pa.ListArray.from_arrays(pa.array(starts[bounds], pa.int32()), pa.array(ids, pa.int32()))
        return pa.table({"doc_id": block["doc_ids"].combine_chunks().flatten(), "ids": lists})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assembled, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Rows (doc_id, ids) with ``decoded``, the bytes that the ids stand for."""
    tokens = sorted(ranks, key=ranks.get)
    number = np.zeros(max(ranks.values(), default=0) + 2, np.int64)
    number[[ranks[t] + 1 for t in tokens]] = [len(t) for t in tokens]
    first, flat = np.cumsum(number), np.frombuffer(b"".join(tokens), np.uint8)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch["ids"].value_lengths().to_numpy()) // DECODED_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                ids = batch["ids"][a:b]
                data, starts = take(flat, first, ids.flatten().to_numpy())
                bounds = starts[np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy())))]
                texts = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], ids, texts.cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {dict(encoded.dtypes)['doc_id']}, ids array<int>, decoded binary")
