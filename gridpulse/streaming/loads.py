"""Streaming loads of the raw feed: bronze, validation and current versions."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridpulse.operators.bronze import build_bronze
from gridpulse.operators.quality import with_reason
from gridpulse.plans.versions import merge_latest
from gridpulse.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA
from gridpulse.streaming.sinks import read_batches, with_trigger, write_batch

QUARANTINE_SCHEMA = T.StructType(ACTIVITY_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def start_bronze_stream(
    stream: DataFrame,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every streamed row, transformed as bronze, to ``bronze_path``.

    Spark's file sink records each batch's files in its metadata log, and the
    source offsets in ``checkpoint``; together they give exactly-once output
    across restarts. Read the table back with ``spark.read.parquet``.
    """
    writer = (
        build_bronze(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, processing_time).start()


def start_quarantine_stream(
    stream: DataFrame,
    quarantine_path: str,
    valid_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Validate streamed rows: bad rows with their reason to
    ``quarantine_path``, good rows unchanged to ``valid_path``.

    Each micro-batch is classified once (cached) and both outputs are written
    to folders keyed by the batch id, so a replayed batch overwrites itself.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        checked = with_reason(df).persist()
        try:
            write_batch(checked.where(F.col("reason").isNotNull()), quarantine_path, batch_id)
            write_batch(checked.where(F.col("reason").isNull()).select(*ACTIVITY_COLUMNS), valid_path, batch_id)
        finally:
            checked.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, processing_time).start()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_batches(spark, quarantine_path, QUARANTINE_SCHEMA)


def read_valid(spark: SparkSession, valid_path: str) -> DataFrame:
    return read_batches(spark, valid_path, ACTIVITY_SCHEMA)


def start_latest_stream(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert streamed rows into the current-version table after each batch.

    The checkpoint's own id and the batch id name the delta: a replayed batch
    changes nothing, and a stream with a new checkpoint adds to what is there.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        merge_latest(spark, df, table_path, name=f"{query}-{batch_id}")

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, processing_time).start()
