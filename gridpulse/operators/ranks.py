"""Where each row stands among all rows, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.schemas import KEY
from gridpulse.sources.tables import stored


def ranked(rows: DataFrame, value: str) -> DataFrame:
    """Add ``rank`` (1 for the greatest value) and ``share_below`` (share of the other rows with a smaller value).

    Equal values share their rank; a missing value counts as the smallest, NaN as the
    greatest. Equal values are counted together first, so a value that many rows have,
    such as zero, is one row when values are cut into ranges. Each range is summed up in
    a task of its own, from the number of rows in the ranges before it. ``rows`` is read
    twice and must give the same values both times.
    """
    counts = rows.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_same"))
    cut = stored(counts.repartitionByRange("_value").withColumn("_range", F.spark_partition_id()))
    sizes = cut.groupBy("_range").agg(F.sum("_same").alias("_size"))  # one row a range
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy()).alias("_all"),
    )
    within = Window.partitionBy("_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_before") + F.coalesce(F.sum("_same").over(within), F.lit(0))
    places = cut.join(F.broadcast(starts), "_range").select(
        "_value", (F.col("_all") - below - F.col("_same") + 1).alias("rank"),
        (below / F.greatest(F.col("_all") - 1, F.lit(1))).alias("share_below"),
    )
    return rows.join(places, F.col(value).eqNullSafe(F.col("_value"))).select(*rows.columns, "rank", "share_below")


def tourist_percentile(totals: DataFrame) -> DataFrame:
    """Rank of each tourist key's internet total among all keys. Takes one row for each key."""
    return ranked(stored(totals.select(KEY, "total_internet_usage")), "total_internet_usage")
