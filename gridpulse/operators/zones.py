"""Areas of neighbouring cells that are busy at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.times import HOUR_MS, epoch_ms
from gridpulse.sources.tables import stored

#: The city is a square of so many cells a side, numbered row by row from 1.
SIDE = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it reaches: ``node``, ``component``.

    links has the columns ``a`` and ``b``; repeats, self-links and either direction
    are fine. Each pass points every node to its smallest neighbour and contracts the
    links to those, which at least halves the nodes that are left; the pointers are
    then followed back. A node with many links meets only in sums and in joins that
    Spark can split, and no table of nodes passes through the driver.
    """

    def ordered(table: DataFrame) -> DataFrame:
        return table.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    links = stored(ordered(links))
    passes: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to")))
        passes.append(to)
        links = links.join(to.toDF("a", "to_a"), "a").join(to.toDF("b", "to_b"), "b")
        links = stored(ordered(links.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))))
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = passes.pop().toDF("node", "component")
    while passes:
        found = (
            passes.pop().join(found.withColumnRenamed("node", "to"), "to", "left")
            .select("node", F.coalesce("component", "to").alias("component"))
        )
    return found


def hot_zones(unusual: DataFrame) -> DataFrame:
    """Join unusual cell hours into zones of touching cells and successive hours.

    Takes GridID, hour_start, load and usual_load. Two rows are linked if their cells
    are the same or touch at a side or corner and their hours are at most one apart.
    A row looks for its neighbours by their exact cell and hour.
    """
    cell, hour = F.col("GridID").cast("bigint") - 1, F.floor(epoch_ms("hour_start") / HOUR_MS)
    rows = stored(unusual.withColumns({"x": cell % SIDE, "y": F.floor(cell / SIDE), "hour": hour}))

    def node(x, y, h):
        return (h * SIDE + y) * SIDE + x

    rows = rows.withColumn("node", node(F.col("x"), F.col("y"), F.col("hour")))
    steps = [(x, y, h) for x in (-1, 0, 1) for y in (-1, 0, 1) for h in (-1, 0, 1) if (h, y, x) > (0, 0, 0)]
    step = F.explode(F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip("xyh", s, strict=True))) for s in steps)))
    near = rows.select("node", "x", "y", "hour", step.alias("s")).select(
        F.col("node").alias("a"), (F.col("x") + F.col("s.x")).alias("x"), (F.col("y") + F.col("s.y")).alias("y"),
        (F.col("hour") + F.col("s.h")).alias("h"),
    )
    near = near.where(F.col("x").between(0, SIDE - 1) & F.col("y").between(0, SIDE - 1))
    near = near.select("a", node(F.col("x"), F.col("y"), F.col("h")).alias("b"))
    links = near.join(rows.select(F.col("node").alias("b")), "b", "left_semi")
    zone = F.coalesce("component", "node").alias("zone")
    rows = rows.join(connected_components(links), "node", "left").select(zone, "GridID", "hour_start", "load", "usual_load")
    cells = rows.groupBy("zone", "GridID").agg(
        F.min("hour_start").alias("first"), F.max("hour_start").alias("last"), F.count(F.lit(1)).alias("hours"),
        F.sum("load").alias("load"), F.sum("usual_load").alias("usual_load"),
    )
    zones = cells.groupBy("zone").agg(
        F.min(F.struct("first", "GridID")).alias("lead"), F.max("last").alias("last_hour"), F.count(F.lit(1)).alias("cells"),
        F.sum("hours").alias("cell_hours"), F.sum("load").alias("load"), F.sum("usual_load").alias("usual_load"),
    )
    return zones.select(
        F.col("lead.first").alias("first_hour"), F.col("lead.GridID").alias("lead_cell"),
        "last_hour", "cells", "cell_hours", "load", "usual_load",
    )
