"""Hourly internet per cell by event time, with late rows set aside.

Event time is the interval instant; windows are whole UTC hours. A window is
open until ``lateness`` hours after it ended, measured by arrival: it closes
once a committed batch holds a later ``received_at``. Rows received after that
deadline, or that come in after their window closed, go to the late output;
all others count, so every row is in exactly one of the two.

Each micro-batch is summed per cell and hour with built-in aggregates and
written under its batch id, and readers add the batches up. There is no state
to keep: a busy cell's rows collapse before the shuffle, a replayed batch
overwrites itself, and rows that arrive at the same moment may be split over
batches in any way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridpulse.functions.times import HOUR_MS, epoch_ms, interval_timestamp
from gridpulse.operators.bronze import build_bronze
from gridpulse.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA
from gridpulse.streaming.sinks import batch_path, committed_batches, read_batches, with_trigger, write_batch

LATENESS_HOURS = 48

WINDOW_SUMS = T.StructType(
    [
        T.StructField("GridID", T.IntegerType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("_deadline_ms", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("internet", T.DoubleType()),
    ]
)
ARRIVAL = T.StructType([T.StructField("latest_ms", T.LongType())])


def with_deadline(rows: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Add the window start and the deadline (epoch ms) of each row."""
    t = F.col("TimeInterval")
    start = t - F.pmod(t, F.lit(HOUR_MS))
    return rows.withColumns(
        {
            "window_start_ms": start,
            "_deadline_ms": start + F.lit(HOUR_MS + lateness_hours * HOUR_MS),
        }
    )


def _latest_arrival(spark: SparkSession, windows_path: str, before: int | None = None) -> int:
    """Greatest ``received_at`` (epoch ms) up to the newest committed batch, or the newest before one.

    Every batch stores the greatest so far, so only one small folder is read.
    """
    root = f"{windows_path}/arrivals"
    ids = [i for i in committed_batches(spark, root) if before is None or i < before]
    return (spark.read.schema(ARRIVAL).parquet(batch_path(root, ids[-1])).first()[0] or 0) if ids else 0


def count_batch(df: DataFrame, batch_id: int, windows_path: str, late_path: str, lateness_hours: int) -> None:
    """Add one micro-batch to the windows and the late rows."""
    closed_until = _latest_arrival(df.sparkSession, windows_path, before=batch_id)
    rows = with_deadline(build_bronze(df), lateness_hours).persist()
    try:
        arrived = F.greatest(epoch_ms("received_at"), F.lit(closed_until))
        late = arrived > F.col("_deadline_ms")
        sums = rows.where(~late).groupBy("GridID", "window_start_ms", "_deadline_ms").agg(
            F.count(F.lit(1)).alias("records"), F.sum("internet").alias("internet")
        )
        write_batch(sums, f"{windows_path}/sums", batch_id)
        write_batch(rows.where(late).select(*ACTIVITY_COLUMNS), late_path, batch_id)
        latest = F.greatest(F.max(epoch_ms("received_at")), F.lit(closed_until)).alias("latest_ms")
        write_batch(rows.agg(latest), f"{windows_path}/arrivals", batch_id)
    finally:
        rows.unpersist()


def start_hourly_cell_internet(
    stream: DataFrame,
    windows_path: str,
    late_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    lateness_hours: int = LATENESS_HOURS,
) -> StreamingQuery:
    """Start counting streamed rows into windows and late rows."""

    def run(df: DataFrame, batch_id: int) -> None:
        count_batch(df, batch_id, windows_path, late_path, lateness_hours)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, processing_time).start()


def read_hourly_windows(spark: SparkSession, windows_path: str, closed_only: bool = False) -> DataFrame:
    """Every (cell, hour) window: final totals of closed windows, running ones of open windows."""
    closed = F.col("_deadline_ms") < F.lit(_latest_arrival(spark, windows_path))
    sums = read_batches(spark, f"{windows_path}/sums", WINDOW_SUMS).groupBy("GridID", "window_start_ms", "_deadline_ms")
    out = sums.agg(F.sum("records").alias("records"), F.sum("internet").alias("internet")).select(
        "GridID",
        interval_timestamp("window_start_ms").alias("window_start"),
        interval_timestamp(F.col("window_start_ms") + F.lit(HOUR_MS)).alias("window_end"),
        "records",
        "internet",
        closed.alias("closed"),
    )
    return out.where("closed") if closed_only else out


def read_late_rows(spark: SparkSession, late_path: str) -> DataFrame:
    return read_batches(spark, late_path, ACTIVITY_SCHEMA)
