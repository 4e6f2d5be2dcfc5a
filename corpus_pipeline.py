"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on everything that the stage
before it kept.  All but the last return documents with the same columns:

1. quality rules: documents that fail the fixed or the learned rules go;
2. n-gram Jaccard join: one document of each group of near copies stays;
3. substring dedup: passages that an earlier document has are removed;
4. secret scan: secrets are replaced by a placeholder;
5. best-fit packing: documents are packed into sequences of 4096 words.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import jaccard_join, packing, quality_rules, secret_scan, substring_dedup
from storelens.session import output_root


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    rules = quality_rules.learn_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_rules.keep_good_documents(docs, rules)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jaccard_join.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return substring_dedup.without_repeats(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return secret_scan.redact_documents(docs, secret_scan.random_cutoffs(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.assemble(docs, packing.pack(packing.measured(docs)))


STAGES = [
    ("quality_rules", keep_good),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is written under the shared folder and read again."""
    root = f"{output_root(spark, 'corpus_pipeline')}/run-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
