"""Queries of the text-corpus operators: each reads its whole tables under ``tables_dir`` and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import byte_bpe, fingerprints, html_text, jaccard_join, lexical_search, packing, quality_classifier, quality_rules, secret_scan, substring_dedup, toxicity, warc
from storelens.llm._text import text_or_empty, words
from storelens.session import checkpoint_dir, output_root


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)  # operators that cut lineage need the shared folder; fail early when it is unset
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the rules from the labelled documents and judge every document by them."""
    docs = _table(spark, tables_dir, "documents")
    rules = quality_rules.learn_rules(docs, _table(spark, tables_dir, "labels"))
    return quality_rules.judge_documents(docs, rules)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document, by known formats and by randomness."""
    docs = _table(spark, tables_dir, "documents")
    return secret_scan.scan_documents(docs, secret_scan.random_cutoffs(docs))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text, and count near fingerprints."""
    return fingerprints.fingerprint_documents(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    return html_text.extract_pages(pages, html_text.learn_weights(pages))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of the ids, by checksum, is held out of the fit for testing."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = quality_classifier.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return quality_classifier.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary; digests of ids and decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives under the shared folder, read them back and report each capture."""
    path = f"{output_root(spark, 'warc')}/run-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        "record_id",
        F.col("response.refers_to").alias("refers_to_record"),
    ).checkpoint()  # small rows, used twice below; the archives are not parsed again
    originals = captures.where(F.col("record_type") == "response").select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to")).distinct()
    return captures.join(originals, "refers_to_record", "left").drop("refers_to_record", "record_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every document, or its pieces, to a training sequence of 4096 words that holds no two near copies."""
    return packing.pack(packing.measured_with_near_copies(_table(spark, tables_dir, "documents")))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group every document with those similar to it, directly or through others."""
    return jaccard_join.join_similar(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the passages that documents with smaller ids have; digest of the kept words."""
    return substring_dedup.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "n_removed",
        F.sha2(F.array_join(words(text_or_empty("text")), " "), 256).alias("kept_sha256"),
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all documents for every benchmark item, to find what the corpus knows of it."""
    return lexical_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; a third of the ids, by checksum, is held out of the fit for testing."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "n_hits")
