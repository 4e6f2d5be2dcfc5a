"""Best-fit packing of documents into fixed-size training sequences (bins), with conflicts.

A bin takes at most a few documents of one source and only one of a cluster of
duplicates, so that no sequence is dominated by one site or repeats itself.
Documents are taken longest first.  Open bins are ordered by the room they have
left; each carries a bitmap of sources it may take no more of and a bitmap of the
duplicate clusters it holds.  The search starts at the tightest bin with enough
room and goes on to the next until neither bitmap objects.

Documents are dealt at random into shards of bounded size, each packed by one
task.  That costs a few part-filled bins a shard and makes the work independent
of how sources and duplicates are spread.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm import jaccard_join
from storelens.llm._text import text_or_empty, words

CAPACITY = 4096
SHARD_DOCUMENTS = 10_000
PIECES = "piece int, start int, length int, bin_id long, slot int"
# A word with the white space before it (and, for the last word, after it): joined again, they give the text.
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+$)?"


def fill_bins(items: list[tuple[int, int, int]], capacity: int, max_per_source: int) -> list[tuple[int, int]]:
    """Bin and slot for each item (length, source number, cluster number or -1), lengths within capacity.

    Items must come longest first.  Open bins are kept in lists by free room, and a
    bitmap of the rooms in use finds the next larger one.
    """
    rooms: dict[int, list[int]] = {}
    in_use, full, held, counts, sizes, out = 0, [], [], [], [], []
    for length, source, cluster in items:
        source_bit, cluster_bit = 1 << source, 1 << cluster if cluster >= 0 else 0
        chosen, room, larger = -1, capacity, in_use >> length << length
        while larger and chosen < 0:
            step = larger & -larger
            at = step.bit_length() - 1
            for place, b in enumerate(rooms[at]):
                if not (full[b] & source_bit or held[b] & cluster_bit):
                    chosen, room = b, at
                    del rooms[at][place]
                    if not rooms[at]:
                        in_use ^= step
                    break
            larger ^= step
        if chosen < 0:
            chosen = len(full)
            full.append(0)
            held.append(0)
            counts.append({})
            sizes.append(0)
        counts[chosen][source] = counts[chosen].get(source, 0) + 1
        if counts[chosen][source] >= max_per_source:
            full[chosen] |= source_bit
        held[chosen] |= cluster_bit
        out.append((chosen, sizes[chosen]))
        sizes[chosen] += 1
        left = room - length
        if left > 0:
            rooms.setdefault(left, []).append(chosen)
            in_use |= 1 << left
    return out


def pack(docs: DataFrame, capacity: int = CAPACITY, max_per_source: int = 4, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Assign rows (doc_id, length, source, cluster) to bins: one row per piece with bin_id and slot.

    A document longer than ``capacity`` is cut into pieces: full ones fill a bin each, the
    rest is packed like a document.  Documents of length 0 or null get one row without a
    bin.  A null source counts as a source of its own; a null cluster conflicts with
    nothing.  Repeated rows are packed one by one.  A column ``text_key``, if there is one,
    comes back with the pieces and tells documents without an id, or with the same one, apart.
    """
    shards = max(1, -(-docs.count() // shard_documents))
    names = ["doc_id", *(c for c in docs.columns if c == "text_key")]

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        shard, rows = int(rows["shard"].iloc[0]), rows.sort_values([*names, "length"], kind="stable")
        number = lambda values: pd.factorize(values)[0].tolist()
        # Only clusters with two documents here can conflict; the others need no bit.
        cluster = rows["cluster"].where(rows["cluster"].duplicated(keep=False))
        out, rest = [], []
        bins = 0
        for at, length, source, group in zip(range(len(rows)), rows["length"].fillna(0).astype(int), number(rows["source"].fillna("")), number(cluster)):
            whole, left = divmod(length, capacity)
            for piece in range(whole):
                out.append((at, piece, piece * capacity, capacity, bins, 0))
                bins += 1
            if left:
                rest.append((left, source, group, at, whole))
            elif not whole:
                out.append((at, 0, 0, 0, None, None))
        rest.sort(key=lambda r: -r[0])
        for (left, _, _, at, whole), (b, slot) in zip(rest, fill_bins([r[:3] for r in rest], capacity, max_per_source)):
            out.append((at, whole, whole * capacity, left, bins + b, slot))
        found = pd.DataFrame(out, columns=["at", "piece", "start", "length", "bin_id", "slot"])
        found = pd.concat([rows[names].iloc[found.pop("at")].reset_index(drop=True), found], axis=1)
        return found.astype({"bin_id": "Int64", "slot": "Int32"}).assign(bin_id=lambda f: f["bin_id"] + (shard << 32))

    # Ids travel as text: pandas would round large numbers in a column with nulls.
    pieces = (
        docs.select(F.col("doc_id").cast("string").alias("doc_id"), *names[1:], F.col("length").cast("int").alias("length"), F.col("source").cast("string").alias("source"), F.col("cluster").cast("string").alias("cluster"))
        .withColumn("shard", F.pmod(F.xxhash64(*names, F.lit("shard")), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(packed, ", ".join(["doc_id string", *(f"{c} long" for c in names[1:]), PIECES]))
    )
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def measured(docs: DataFrame) -> DataFrame:
    """Documents as the packer needs them: length in words, and equal texts (case and white space aside) as one cluster."""
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source", words(text_or_empty("text")).alias("w"))
    return found.select("doc_id", "text_key", "source", F.size("w").alias("length"), F.when(F.size("w") > 0, F.xxhash64(F.lower(F.array_join("w", " ")))).alias("cluster"))


def measured_with_near_copies(docs: DataFrame) -> DataFrame:
    """Documents as the packer needs them, with near copies (word 5-gram Jaccard similarity of 0.8 or more, also through others) as one cluster."""
    number = jaccard_join.document_number(docs)
    similar = jaccard_join.join_similar(docs.select(number.alias("doc_id"), "text")).where("n_shingles > 0")
    clusters = similar.select(F.col("doc_id").alias("number"), F.col("component_id").alias("cluster")).dropDuplicates(["number"])
    sized = docs.select("doc_id", "source", F.size(words(text_or_empty("text"))).alias("length"), number.alias("number"))
    return sized.join(clusters, "number", "left").drop("number").checkpoint()  # small rows; the packer counts them first


def _piece_text(text: Column, start: Column, length: Column, whole: Column) -> Column:
    spaced = F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0))
    return F.when(whole, text).otherwise(F.array_join(F.slice(spaced, start + 1, length), ""))


def assemble(docs: DataFrame, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per bin: bin_id, n_words, doc_ids and the texts of its pieces, in slot order.

    ``pieces`` come from ``pack`` over ``measured(docs)``.  Of rows that repeat, each copy
    keeps its place; documents without an id are packed like others.  A bin holds at most ``capacity`` words, so no row grows with the corpus.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), text_or_empty("text").alias("text"))
    joined = texts.join(pieces.where("bin_id is not null"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    whole = (F.col("start") == 0) & (F.col("length") < capacity)
    part = F.struct("slot", "doc_id", "length", _piece_text(F.col("text"), F.col("start"), F.col("length"), whole).alias("text"))
    return (
        joined.select("bin_id", part.alias("part"))
        .groupBy("bin_id")
        .agg(F.sort_array(F.array_distinct(F.collect_list("part"))).alias("parts"))
        .select(
            "bin_id",
            F.aggregate("parts", F.lit(0), lambda a, p: a + p["length"].cast("int")).alias("n_words"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.text").alias("texts"),
        )
    )
