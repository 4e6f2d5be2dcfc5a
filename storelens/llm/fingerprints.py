"""Document fingerprints: 64-bit SimHash, and a search for all fingerprints within a Hamming radius.

Every word with its follower is a term (the last word has none); its weight is
the number of characters of the shorter word, so that short function words
count little.  A term's 64-bit hash votes its weight on each bit, for where the
bit is set and against where it is not, and the majority gives the bit.

Votes are added as longs that each hold two counters, so one aggregate of 32
sums does the counting inside generated code, with one partial row per document
leaving each task.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm._text import text_or_empty, words
from storelens.operators.ranking import distributed_positions

BITS = 64
PAIR = (1 << 32) + 1  # one bit for each of the two counters in a long
MAX_WEIGHT = 8
BLOCKS = (13, 13, 13, 13, 12)
NO_ID = -(1 << 63)  # stands for a null id while documents are joined by it


def fingerprint_texts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys`` of the rows (keys..., text): keys and ``fingerprint`` (bigint).

    Texts without words (null or empty too) have fingerprint 0; rows with equal keys vote together.
    """
    tokens = texts.select(*keys, words(text_or_empty("text")).alias("w"))
    pairs = tokens.select(*keys, F.explode_outer(F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, 2**31 - 1).alias("b"))).alias("t"))
    a, b = F.col("t").getField("a"), F.col("t").getField("b")
    weight = F.coalesce(F.least(F.length(a), F.length(b), F.lit(MAX_WEIGHT)), F.lit(0)).cast("long")
    votes = pairs.select(*keys, F.xxhash64(a, b).alias("h"), weight.alias("weight"))
    sums = [F.sum(F.shiftrightunsigned("h", bit).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"v{bit}") for bit in range(BITS // 2)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)
    bits = []
    for bit in range(BITS // 2):
        low, high = F.col(f"v{bit}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"v{bit}", 32)
        for votes_for, value in ((low, 1 << bit), (high, 1 << (bit + 32) if bit < 31 else -(1 << 63))):
            bits.append(F.when(votes_for * 2 > F.col("total"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def with_edited_text(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with ``edited``: the last quarter replaced by as much of the next document's start.

    The next document is the one with the next larger doc_id, after the last the
    first; ``next_id`` names it.  Each document sends only the few characters its
    predecessor needs.  Rows that share an id have the same next document; where their
    texts differ, the smallest start counts for the document before them.
    """
    body = docs.select("doc_id", text_or_empty("text").alias("text"))
    cut = F.floor(F.length("text") / 4).cast("int")
    placed = distributed_positions(body.groupBy("doc_id").agg(F.max(cut).alias("cut")), ["doc_id"])
    total = placed.count()
    before = placed.select(F.pmod(F.col("position"), F.lit(total)).alias("at"), F.col("doc_id").alias("previous_id"), F.col("cut").alias("wanted"))
    plan = placed.select("doc_id", (F.col("position") - 1).alias("at")).join(before, "at").drop("at")
    sent = body.join(plan, "doc_id")
    heads = sent.select(F.col("previous_id").alias("doc_id"), F.col("doc_id").alias("next_id"), F.left("text", F.col("wanted")).alias("head"))
    heads = heads.groupBy("doc_id", "next_id").agg(F.min("head").alias("head"))
    edited = F.concat(F.left("text", F.length("text") - cut), F.left("head", cut))
    return body.join(heads, "doc_id").select("doc_id", "text", edited.alias("edited"), "next_id")


def block_tables(fingerprints: DataFrame) -> DataFrame:
    """Each fingerprint once per permuted table: rows (key, fingerprint), the key made of two of the five blocks.

    Two fingerprints that differ in at most three bits agree on at least two whole blocks.
    """
    masks, at = [], 0
    for width in BLOCKS:
        masks.append(((1 << width) - 1) << at)
        at += width
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    tables = [F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b))).alias("bits")) for i, (a, b) in enumerate(combinations(masks, 2))]
    return fingerprints.select(F.explode(F.array(*tables)).alias("key"), "fingerprint")


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (fingerprint, near, distance) of distinct query and stored fingerprints within ``radius`` (at most 3) bits.

    Equal fingerprints are searched once however many documents carry them.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the block tables find fingerprints within at most 3 bits")
    stored = block_tables(fingerprints.select("fingerprint").distinct()).withColumnRenamed("fingerprint", "near")
    asked = block_tables(queries.select("fingerprint").distinct())
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    return asked.join(stored, "key").select("fingerprint", "near", distance.alias("distance")).where(F.col("distance") <= radius).distinct()


def fingerprint_documents(docs: DataFrame, every: int = 50) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (16 hex
    digits), near_edited, near_next (share of equal bits), and n_near: for documents
    whose id is divisible by ``every``, how many other documents' fingerprints lie
    within three bits (null elsewhere).  Repeated rows get a row each; texts that share an
    id also share a fingerprint.  A null id counts as one smaller than all others.
    """
    texts = with_edited_text(docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text"))
    variants = F.array(F.struct(F.lit(0).alias("part"), F.col("text").alias("text")), F.struct(F.lit(1).alias("part"), F.col("edited").alias("text")))
    prints = fingerprint_texts(texts.select("doc_id", F.inline(variants)), ["doc_id", "part"])
    info = texts.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    own = prints.groupBy("doc_id").agg(
        F.max(F.when(F.col("part") == 0, F.col("fingerprint"))).alias("fingerprint"), F.max(F.when(F.col("part") == 1, F.col("fingerprint"))).alias("edited")
    )
    table = info.join(own, "doc_id").checkpoint()  # small rows, read three more times below
    held = table.groupBy("fingerprint").agg(F.count("*").alias("held"))
    asked = table.where(F.pmod("doc_id", F.lit(every)) == 0)
    near = (
        near_fingerprints(asked, table)
        .join(held.withColumnRenamed("fingerprint", "near"), "near")
        .groupBy("fingerprint")
        .agg((F.sum("held") - 1).alias("n_near"))
    )
    following = table.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next")).distinct()
    digits = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return (
        table.join(following, "next_id")
        .join(near, "fingerprint", "left")
        .select(
            F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id"),
            "n_chars",
            "edited_sha256",
            digits("fingerprint").alias("fingerprint"),
            digits("edited").alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
            F.when(F.pmod("doc_id", F.lit(every)) == 0, F.col("n_near")).alias("n_near"),
        )
    )
