"""Command-line entry point of the daily refresh.

    python -m gridpulse.plans.cli --input <tables folder> --output <output root>

``--input`` holds ``activity``, ``name_pool``, ``calling_codes`` and
``documents`` as Parquet. With ``--feed`` the activity is read from delivered
CSV files instead. Submit it with ``spark-submit`` on a cluster; the
session takes its master and settings from there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from gridpulse.plans.export import BRONZE_FILES, EXPORTED, LAYER_TABLES, export_tables
from gridpulse.plans.refresh import build_clean_layers, build_detail_layers, layer_path, refresh
from gridpulse.schemas import ACTIVITY_SCHEMA
from gridpulse.sources.csv_files import read_feed_csv
from gridpulse.sources.tables import read_table

# Defaults for full-size runs, applied only where spark-submit or the cluster
# configuration does not set a value.
CLUSTER_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones, and switch joins to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Enough initial shuffle partitions for a large feed; AQE merges them.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Rebuild every bronze, silver and gold table.")
    parser.add_argument("--input", required=True, help="folder with the input Parquet tables")
    parser.add_argument("--output", required=True, help="output root; earlier output is replaced")
    parser.add_argument("--with-detail", action="store_true", help="also write the per-interval detail tables")
    parser.add_argument("--with-clean", action="store_true", help="also write the quarantine and clean bronze tables")
    parser.add_argument("--feed", help="folder with delivered feed CSV files, read instead of the activity table")
    parser.add_argument("--arrivals", help="Parquet table of file_name and received_at for --feed")
    parser.add_argument("--per-record", action="store_true", help="tourist tables with one row per bronze row")
    parser.add_argument("--export-csv", action="store_true", help="also export the gold tables as headered CSV")
    parser.add_argument("--export-layers", action="store_true", help="export the bronze and silver tables as CSV too")
    parser.add_argument("--bronze-files", type=int, default=BRONZE_FILES, help="CSV files of the bronze table")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession()
    if spark is None:
        submitted = SparkConf()
        builder = SparkSession.builder.appName("gridpulse-daily-refresh")
        for key, value in CLUSTER_SETTINGS.items():
            if not submitted.contains(key):
                builder = builder.config(key, value)
        spark = builder.getOrCreate()
    if args.feed:
        activity = read_feed_csv(spark, args.feed, spark.read.parquet(args.arrivals) if args.arrivals else None)
    else:
        activity = read_table(spark, args.input, "activity")
    names, codes = read_table(spark, args.input, "name_pool"), read_table(spark, args.input, "calling_codes")
    documents = read_table(spark, args.input, "documents")
    counts = refresh(spark, activity, names, codes, documents, args.output, distinct_tourists=not args.per_record)
    for row in counts.collect():
        print(f"{row['table_name']}: {row['row_count']} rows")
    if args.with_detail:
        bronze = spark.read.schema(ACTIVITY_SCHEMA).parquet(layer_path(args.output, "bronze_activity"))
        for name, path in build_detail_layers(spark, bronze, names, codes, args.output).items():
            print(f"{name}: written to {path}")
    if args.with_clean:
        for name, path in build_clean_layers(spark, activity, args.output).items():
            print(f"{name}: written to {path}")
    exported = LAYER_TABLES * args.export_layers + EXPORTED * args.export_csv
    if exported:
        tables = {name: spark.read.parquet(layer_path(args.output, name)) for name in exported}
        files = {"bronze_activity": args.bronze_files}
        for row in export_tables(spark, tables, f"{args.output.rstrip('/')}/csv", files).collect():
            print(f"{row['table_name']}: {row['row_count']} rows exported")
    return 0


if __name__ == "__main__":
    sys.exit(main())
