"""Command-line streaming application over a landing folder of delivered
feed CSV files.

    python -m gridpulse.streaming.app --landing <folder> --tables <folder> \\
        --output <root> --checkpoints <root> [--trigger-seconds 60 | --available-now]

Starts five queries on the same source: bronze, validation (quarantine and
valid rows), current versions, running gold totals per tourist, and hourly
internet per cell with late rows set aside. Outputs go below ``--output``
and progress below ``--checkpoints`` (both on storage shared by the
cluster); restarting with the same folders resumes every query.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from gridpulse.sources.tables import read_table
from gridpulse.streaming import loads, totals, windows
from gridpulse.streaming.sources import feed_csv_stream


def start_all(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    checkpoints: str,
    available_now: bool = False,
    processing_time: str | None = "1 minute",
    state_partitions: int | None = None,
) -> list:
    """Start the five streams: either once over what has landed
    (``available_now``) or continuously, one micro-batch per
    ``processing_time``."""
    out, ck = output.rstrip("/"), checkpoints.rstrip("/")
    t = {"available_now": available_now, "processing_time": processing_time}

    def feed():
        return feed_csv_stream(spark, landing, files_per_trigger=100)

    names, codes = read_table(spark, tables, "name_pool"), read_table(spark, tables, "calling_codes")
    queries = [
        loads.start_bronze_stream(feed(), f"{out}/bronze", f"{ck}/bronze", **t),
        loads.start_quarantine_stream(feed(), f"{out}/quarantine", f"{out}/valid", f"{ck}/quarantine", **t),
        loads.start_latest_stream(feed(), f"{out}/latest", f"{ck}/latest", **t),
        totals.start_tourist_totals_stream(
            feed(), names, codes, f"{out}/tourist_totals", f"{ck}/totals", state_partitions=state_partitions, **t
        ),
        windows.start_hourly_cell_internet(feed(), f"{out}/hourly", f"{out}/late", f"{ck}/hourly", **t),
    ]
    return queries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Stream delivered feed files into bronze, gold and windows.")
    parser.add_argument("--landing", required=True, help="folder where feed CSV files land")
    parser.add_argument("--tables", required=True, help="folder with name_pool and calling_codes as Parquet")
    parser.add_argument("--output", required=True, help="output root")
    parser.add_argument("--checkpoints", required=True, help="checkpoint root")
    parser.add_argument("--trigger-seconds", type=int, default=60, help="micro-batch interval")
    parser.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    parser.add_argument(
        "--state-partitions", type=int, required=True,
        help="partitions of the running totals' state, fixed at first start; about the cores of the full cluster",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or SparkSession.builder.appName("gridpulse-streams").getOrCreate()
    queries = start_all(
        spark, args.landing, args.tables, args.output, args.checkpoints,
        available_now=args.available_now, processing_time=f"{args.trigger_seconds} seconds",
        state_partitions=args.state_partitions,
    )
    if args.available_now:
        for q in queries:
            q.awaitTermination()
            if q.exception():
                raise RuntimeError(str(q.exception()))
    else:
        spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
