"""The current listing of every app, kept while export files arrive.

The stream's state holds one record per app: the newest valid one, by export
file and then line.  An older record never replaces it, so late files, repeated
lines, stops and restarts leave the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.plans import listings as L
from storelens.plans.deliveries import DELIVERED_CTE_SQL, clean_delivered_rows
from storelens.sources.versions import write_version

# What makes a record newer than another: the file name carries the export date.
RECENCY = ("file_name", "line_no", "line_id")

# The current listings in plain SQL (DuckDB dialect) over a view listing_csv_lines.
CURRENT_LISTINGS_SQL = DELIVERED_CTE_SQL + f"""
SELECT {", ".join(L.RAW_COLUMNS)}, file_name FROM exports QUALIFY row_number() OVER (PARTITION BY app ORDER BY file_name DESC) = 1
"""


def current_listings(lines: DataFrame) -> DataFrame:
    """The newest cleaned listing of each app with the file it came from, from a batch or a stream of delivered lines.

    Rows without an app or without valid reviews are left out before, so they displace
    nothing.  Each task first reduces its own lines to one record per app.
    """
    rows = clean_delivered_rows(lines, keep=RECENCY).where("app is not null")
    others = [c for c in L.RAW_COLUMNS if c != "app"]
    newest = rows.groupBy("app").agg(F.max(F.struct(*RECENCY, *others)).alias("newest"))
    return newest.select("app", *[F.col("newest")[c].alias(c) for c in others], F.col("newest.file_name").alias("file_name"))


def start_current_listings(lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``table_dir`` current, one row per app; read it with ``storelens.sources.versions.read_latest``.

    After every micro-batch the whole table is published as a new version, so readers
    never see half an update.  Progress and state lie in ``checkpoint_dir``.
    ``available_now`` takes what has arrived and stops; otherwise the query keeps running.
    """

    def publish(batch: DataFrame, _batch_id: int) -> None:
        write_version(batch, table_dir)

    writer = current_listings(lines).writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
