"""Command line: run the listing jobs with spark-submit or plain python.

    python -m storelens.cli report --raw PATH --out DIR        full analysis, one table per report
    python -m storelens.cli clean  --raw PATH --out DIR        profile, dedup, clean, write
    python -m storelens.cli ingest --landing DIR --table DIR --checkpoint DIR [--follow]
    python -m storelens.cli totals --table DIR --summary DIR --checkpoint DIR [--follow]

``--raw`` names a Parquet table of raw listings or, with ``--csv``, a folder
of delivered CSV files.  Outputs are versioned tables under ``--out``; the
commands print the version folders they wrote.  The master and resources
come from spark-submit or the Spark defaults.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from storelens.plans import jobs
from storelens.plans import listings as L
from storelens.plans.report import run_listing_report
from storelens.sources.files import read_table
from storelens.sources.versions import latest_version
from storelens.streaming import ingest

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _raw(spark: SparkSession, args: argparse.Namespace):
    if args.csv:
        return jobs.read_listing_csv(spark, args.raw).select(*L.RAW_COLUMNS)
    return read_table(spark, args.raw, L.RAW_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storelens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("report", "clean"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--csv", action="store_true", help="--raw is a folder of delivered CSV files")
    p = sub.add_parser("ingest")
    p.add_argument("--landing", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--follow", action="store_true", help="keep running instead of draining and stopping")
    p = sub.add_parser("totals")
    p.add_argument("--table", required=True, help="listing table written by the ingest")
    p.add_argument("--summary", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--follow", action="store_true", help="keep running instead of draining and stopping")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"storelens-{args.command}").getOrCreate()
    if args.command == "ingest" and spark.conf.get(STATE_STORE, None) in (None, DEFAULT_STORE):
        spark.conf.set(STATE_STORE, ROCKSDB_STORE)  # dedup state grows with the distinct rows; keep it on disk
    if args.command == "report":
        print(json.dumps(run_listing_report(_raw(spark, args), args.out)))
    elif args.command == "clean":
        jobs.run_listing_clean_job(_raw(spark, args), args.out)
        print(json.dumps({name: latest_version(spark, f"{args.out}/{name}") for name in ("raw_profile", "dedup_audit", "listings")}))
    elif args.command == "totals":
        query = ingest.start_category_totals(spark, args.table, args.summary, args.checkpoint, available_now=not args.follow)
        query.awaitTermination()
        print(json.dumps({"category_totals": latest_version(spark, args.summary)}))
    else:
        lines = ingest.read_line_deliveries(spark, args.landing, args.max_files_per_trigger)
        query = ingest.start_listing_ingest(lines, args.table, args.checkpoint, available_now=not args.follow)
        query.awaitTermination()


if __name__ == "__main__":
    main()
