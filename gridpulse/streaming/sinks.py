"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch again after a failure, with the same batch
id. Writing each batch to a folder named by its id, in overwrite mode, makes
that replay harmless; a folder counts once its write job committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.plans.storage import committed_versions


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    return committed_versions(spark, root, prefix="batch_id=")


def read_batches(spark: SparkSession, root: str, schema, with_batch_id: bool = False, after: int = -1) -> DataFrame:
    """Every committed batch folder below ``root``, or those after one, as one scan
    (the folders are partitions, so ``batch_id`` comes from partition discovery)."""
    ids = [i for i in committed_batches(spark, root) if i > after]
    if not ids:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch_id", F.lit(None).cast("long")) if with_batch_id else empty
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    rows = (
        spark.read.option("basePath", root.rstrip("/"))
        .schema(full)
        .parquet(*[batch_path(root, i) for i in ids])
    )
    return rows if with_batch_id else rows.drop("batch_id")


def read_latest_batch(spark: SparkSession, root: str, schema) -> DataFrame:
    """The folder of the newest committed batch (for snapshot sinks)."""
    ids = committed_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, ids[-1]))


def to_batch_folders(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch (optionally transformed)
    to its own folder."""

    def run(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, root, batch_id)

    return run


def with_trigger(writer, available_now: bool = True, processing_time: str | None = None):
    """Set the trigger of a stream writer: process what is available and
    stop, or run a micro-batch every ``processing_time`` (e.g. '1 minute')."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_stateful(writer, spark, state_partitions: int | None = None):
    """Start a stateful stream, optionally with ``state_partitions`` state
    store partitions. A stateful query keeps the partition count it first
    started with (it is stored in the checkpoint); every micro-batch runs
    one task per partition, so it should follow the cluster size rather
    than a generic default. The setting is applied while the query clones
    its session at start and then restored."""
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
