"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA, FEED_SCHEMA
from gridpulse.sources.csv_files import checked_header, feed_columns


def activity_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw activity files (Parquet, activity schema) as a stream.

    Files are picked up oldest first; ``files_per_trigger`` bounds the size
    of each micro-batch.
    """
    reader = spark.readStream.schema(ACTIVITY_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def feed_csv_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered feed CSV files (headered, the eight feed columns) as a stream
    in the activity shape: ``file_name`` is the path below ``landing_dir`` and
    ``received_at`` the time the file landed (its modification time).

    The declared schema is enforced against each file's header, so a file
    with a missing, extra or reordered column fails the batch instead of
    loading shifted values.
    """
    reader = checked_header(spark.readStream).schema(FEED_SCHEMA).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return feed_columns(reader.csv(landing_dir), landing_dir).select(*ACTIVITY_COLUMNS)
