"""Streaming gold tables: running totals per tourist key.

One streaming aggregation keeps, in Spark's checkpointed state store, the
row count and the five sums of every key seen so far. Each micro-batch hands
the keys that it changed to ``foreachBatch``, which attaches names and countries
from the broadcast lookups and writes them to a folder of their own. Readers
take the newest totals of every key; folding them now and then keeps reads fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridpulse.functions.keys import composite_key
from gridpulse.operators import gold
from gridpulse.operators.bronze import build_bronze
from gridpulse.operators.tourists import with_country, with_names
from gridpulse.schemas import KEY
from gridpulse.streaming.sinks import (
    committed_batches, read_batches, read_latest_batch, start_stateful, with_trigger, write_batch,
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in gold.MOBILE_TOTALS + ("total_internet_usage", "total_internet_transfer")]
)


def running_key_totals(stream: DataFrame) -> DataFrame:
    """Streaming per-key row counts and sums of the bronze measures."""
    return (
        build_bronze(stream)
        .where(F.col("GridID").isNotNull() & F.col("countrycode").isNotNull())
        .groupBy("GridID", "countrycode")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("smsin").alias("total_sms_in"),
            F.sum("smsout").alias("total_sms_out"),
            F.sum("callin").alias("total_call_in"),
            F.sum("callout").alias("total_call_out"),
            F.sum("internet").alias("total_internet_usage"),
            F.sum(F.col("internet") * F.lit(5)).alias("total_internet_transfer"),
        )
    )


def _paths(out_path: str) -> tuple[str, str]:
    """Folders of the changed keys of each micro-batch, and of those folded together."""
    return f"{out_path.rstrip('/')}/tourists", f"{out_path.rstrip('/')}/tourists_folded"


def start_tourist_totals_stream(
    stream: DataFrame,
    name_pool: DataFrame,
    calling_codes: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain the per-key gold table below ``out_path``; the country counts and
    adoption shares are views of it.

    Each micro-batch writes the new totals of the keys that it changed, and reads
    nothing of earlier ones. ``state_partitions`` sets the per-key state's partition
    count on first start."""
    changes, _ = _paths(out_path)

    def run(df: DataFrame, batch_id: int) -> None:
        keyed = df.withColumn(KEY, composite_key("GridID", "countrycode"))
        wide = with_country(with_names(keyed, name_pool), calling_codes)
        write_batch(wide.select(*[f.name for f in TOTALS_SCHEMA.fields]), changes, batch_id)

    writer = (
        running_key_totals(stream)
        .writeStream.outputMode("update")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
    )
    return start_stateful(with_trigger(writer, available_now, processing_time), stream.sparkSession, state_partitions)


def read_tourist_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest committed totals of every key."""
    changes, folds = _paths(out_path)
    folded = committed_batches(spark, folds)
    last = folded[-1] if folded else -1
    rows = read_batches(spark, changes, TOTALS_SCHEMA, with_batch_id=True, after=last)
    if folded:
        rows = rows.unionByName(read_latest_batch(spark, folds, TOTALS_SCHEMA).withColumn("batch_id", F.lit(last)))
    others = [name for name in TOTALS_SCHEMA.fieldNames() if name != KEY]
    newest = rows.groupBy(KEY).agg(F.max_by(F.struct(*others), "batch_id").alias("newest"))
    return newest.select(KEY, "newest.*").select(*TOTALS_SCHEMA.fieldNames())


def fold_tourist_totals(spark: SparkSession, out_path: str) -> None:
    """Write the newest totals of every key to one folder, so that readers skip the batches before."""
    changes, folds = _paths(out_path)
    ids = committed_batches(spark, changes)
    if ids and ids[-1] not in committed_batches(spark, folds):
        # A batch that commits meanwhile stays outside: its totals are newer and are read again.
        write_batch(read_tourist_totals(spark, out_path), folds, ids[-1])


def internet_per_tourist_view(spark: SparkSession, out_path: str) -> DataFrame:
    return gold.internet_per_tourist(read_tourist_totals(spark, out_path))


def mobile_per_tourist_view(spark: SparkSession, out_path: str) -> DataFrame:
    return gold.mobile_per_tourist(read_tourist_totals(spark, out_path))


def country_count_view(spark: SparkSession, out_path: str) -> DataFrame:
    """Tourist keys per country."""
    return gold.country_count(read_tourist_totals(spark, out_path))


def usage_percent_view(spark: SparkSession, out_path: str) -> DataFrame:
    """Shares of keys active in SMS or calls and on the internet."""
    return gold.usage_percent_from_usage(read_tourist_totals(spark, out_path))
