"""Streaming ingest and category totals survive stops and restarts and end equal to the batch result."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from storelens.plans import jobs
from storelens.plans import listings as L
from storelens.streaming import ingest
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _deliver(spark, tables, landing, parts):
    """Write the lines as ``parts`` landing files in arrival order; return a writer for each part."""
    lines = spark.read.schema(jobs.LINES_SCHEMA).parquet(f"{tables}/listing_csv_lines.parquet")
    ordered = lines.withColumn("part", F.ntile(parts).over(ingest_order()))

    def write(i, name=None):
        target = f"{landing}/{name or f'd{i:03d}'}"
        ordered.filter(F.col("part") == i + 1).drop("part").coalesce(1).write.parquet(target)

    return write


def ingest_order():
    from pyspark.sql import Window

    return Window.orderBy("arrived_at", "line_id")


def _expected(spark, tables):
    parsed = jobs.listing_csv_ingest(spark, tables).drop("file_name", "line_no")
    return L.clean_listings_frame(parsed)


def _run(spark, landing, root, max_files=1):
    lines = ingest.read_line_deliveries(spark, f"{landing}/*", max_files_per_trigger=max_files)
    ingest.start_listing_ingest(lines, f"{root}/table", f"{root}/ck").awaitTermination()


def test_restart_after_new_deliveries(spark, scratch):
    tables = data_dir("sf0.001")
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    write = _deliver(spark, tables, landing, 4)
    write(0)
    write(1)
    _run(spark, landing, root)
    first = spark.read.parquet(f"{root}/table").count()
    write(2)
    write(3)
    _run(spark, landing, root)
    assert_same_rows(spark.read.parquet(f"{root}/table").collect(), _expected(spark, tables).collect())
    assert spark.read.parquet(f"{root}/table").count() > first
    # a repeated delivery of lines already seen adds nothing
    write(1, "d001_again")
    _run(spark, landing, root)
    assert_same_rows(spark.read.parquet(f"{root}/table").collect(), _expected(spark, tables).collect())


def test_stop_mid_stream_then_resume(spark, scratch):
    tables = data_dir("odd")
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    write = _deliver(spark, tables, landing, 5)
    for i in range(5):
        write(i)
    lines = ingest.read_line_deliveries(spark, f"{landing}/*", max_files_per_trigger=1)
    query = ingest.start_listing_ingest(lines, f"{root}/table", f"{root}/ck", available_now=False)
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    _run(spark, landing, root)
    assert_same_rows(spark.read.parquet(f"{root}/table").collect(), _expected(spark, tables).collect())


def test_pre_dedup_keeps_first_of_each_key_per_batch(spark):
    rows = [(i % 3, f"k{i % 3}") for i in range(30)] + [(9, None)] * 4
    df = spark.createDataFrame(rows, "v int, k string").repartition(4)
    out = ingest.drop_repeats_within_batches(df, "k")
    per_partition = out.groupBy(F.spark_partition_id().alias("p"), "k").count()
    assert per_partition.filter("count > 1").count() == 0
    assert {r.k for r in out.collect()} == {"k0", "k1", "k2", None}


def test_hot_row_stream_equals_batch(spark, scratch):
    import datetime as dt

    # Made-up delivery in which one listing line repeats as a third of all lines.
    header = ",".join(L.RAW_COLUMNS)
    hot = 'Hot App,TOOLS,4.5,3M,10,"1,000+",Free,0,Everyone,Tools,"May 1, 2018"'
    body = [hot if i % 3 == 0 else f"App {i},TOOLS,4.{i % 10},{i}k,{i},{i}+,Free,0,Everyone,Tools,x" for i in range(3000)]
    ts = dt.datetime(2020, 1, 1)
    rows = [(i + 1, "f.csv", i + 1, ts, line) for i, line in enumerate([header] + body)]
    spark.createDataFrame(rows, jobs.LINES_SCHEMA).repartition(6).write.parquet(f"{scratch}/landing/d000")
    _run(spark, f"{scratch}/landing", f"{scratch}/out")
    lines = spark.read.parquet(f"{scratch}/landing/d000")
    expected = L.clean_listings_frame(jobs.parse_listing_lines(lines).drop("file_name", "line_no"))
    assert_same_rows(spark.read.parquet(f"{scratch}/out/table").collect(), expected.collect())
