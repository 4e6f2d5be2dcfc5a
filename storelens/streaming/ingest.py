"""Streaming ingest of delivered listing CSV lines and live category totals.

Delivered lines land as files of line records (``LINES_SCHEMA``) in a
landing folder.  The ingest stream parses them, drops any listing row seen
before anywhere in the stream, cleans the rest and appends them to the
listing table.  A second stream keeps per-category totals of that table
current.  Both keep their progress and state in a checkpoint folder, so a
stopped job resumes where it left off: nothing is lost and nothing is
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

import numpy as np
import pyarrow as pa

from storelens.plans import listings as L
from storelens.plans.analysis import summarize_categories
from storelens.plans.jobs import LINES_SCHEMA, parse_listing_lines
from storelens.sources.versions import write_version

ROW_KEY = "_row_key"


def read_line_deliveries(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered line records from ``landing_dir``, files taken in arrival order.

    The file source picks up files oldest first and remembers every file it
    has taken in its checkpoint, so files arriving late are still read, once,
    however old their dates are.
    """
    reader = spark.readStream.schema(LINES_SCHEMA).option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(landing_dir)


def _first_occurrences(key_column: str):
    def keep_first(batches):
        for batch in batches:
            codes = batch.column(batch.schema.get_field_index(key_column)).dictionary_encode(null_encoding="encode").indices
            yield batch.take(pa.array(np.sort(np.unique(codes.to_numpy(), return_index=True)[1])))

    return keep_first


def drop_repeats_within_batches(df: DataFrame, key_column: str) -> DataFrame:
    """Keep the first row of each key within every Arrow batch; no shuffle.

    A map-side pre-dedup for streams: a stateful dedup has no partial
    aggregation, so without this every copy of a row repeated very often
    would travel to the single state task that owns its key.  Afterwards
    each batch (10,000 rows by default) sends at most one copy of a key.
    Runs on whole Arrow columns and keeps nothing between batches.
    """
    return df.mapInArrow(_first_occurrences(key_column), df.schema)


def clean_listing_stream(lines: DataFrame, pre_dedup: bool = True) -> DataFrame:
    """Streaming cleaned listing rows from a stream of delivered CSV lines.

    Equal rows are dropped across the whole stream (no watermark: a repeat
    may arrive at any time, so no key ever expires), then the rows are cleaned
    exactly as in the batch recipe.  With ``pre_dedup`` repeats are first
    dropped inside each batch of rows, so hot rows do not pile up on one state task.
    """
    keyed = parse_listing_lines(lines, keep=()).withColumn(ROW_KEY, L.row_key())
    if pre_dedup:
        keyed = drop_repeats_within_batches(keyed, ROW_KEY)
    deduped = keyed.dropDuplicates([ROW_KEY])
    return L.clean_rows(deduped).drop(ROW_KEY)


def start_listing_ingest(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append cleaned rows from ``lines`` to the Parquet listing table at ``table_dir``.

    The file sink commits each micro-batch in its own log together with the
    source offsets in ``checkpoint_dir``, which makes the table exactly-once
    across stops and restarts.  ``available_now`` drains what has arrived and
    stops; otherwise the query keeps running.
    """
    writer = (
        clean_listing_stream(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_dir)


def start_category_totals(
    spark: SparkSession, table_dir: str, summary_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-category install totals and mean ratings of the listing table current.

    Reads the listing table as a stream (only batches its writer committed),
    keeps running sums and counts per category in the state store and, after
    every micro-batch, publishes the complete current totals (one row per
    category) as a new version of the summary table at ``summary_dir``;
    readers take the latest with ``storelens.sources.versions.read_latest``.
    """
    listings = spark.readStream.schema(L.CLEAN_SCHEMA).parquet(table_dir)
    totals = summarize_categories(listings)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        write_version(batch.repartition(1), summary_dir)  # after the totals, which keep their own tasks

    writer = (
        totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
