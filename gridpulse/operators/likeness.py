"""What belongs together: cells with the same kind of week, and countries whose visitors share places and days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.times import local_date, local_hour, local_wall_clock
from gridpulse.operators.analytics import top_per_group
from gridpulse.operators.cells import WEEK_HOURS, hourly_load
from gridpulse.operators.tourists import with_country
from gridpulse.sources.tables import stored

#: Cells are dealt into so many blocks; a task compares one block with another.
BLOCKS = 8


def typical_weeks(clean: DataFrame) -> DataFrame:
    """GridID, and the median load of each local hour of the week as ``hours`` (0 is Monday midnight) and ``loads``.

    Only hours with a median above 0 are listed, so one event or outlier leaves no trace.
    """
    slot = F.weekday(local_wall_clock("hour")) * 24 + local_hour("hour")
    usual = hourly_load(clean).groupBy("GridID", slot.alias("slot")).agg(F.median("load").alias("load")).where("load > 0")
    week = F.sort_array(F.collect_list(F.struct("slot", "load")))
    return usual.groupBy("GridID").agg(week.alias("week")).select(
        "GridID", F.col("week.slot").alias("hours"), F.col("week.load").alias("loads")
    )


def unit_vectors(weeks: pd.DataFrame) -> np.ndarray:
    """One row of length 1 for each cell, so that only the shape of its week counts."""
    out = np.zeros((len(weeks), WEEK_HOURS))
    for row, hours, loads in zip(out, weeks["hours"], weeks["loads"], strict=True):
        row[hours] = loads
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def similar_cells(clean: DataFrame, k: int = 10) -> DataFrame:
    """For each cell the ``k`` others whose typical week has the most similar shape.

    Similarity is the cosine of the two weeks, rounded to nine places; equal ones are
    ranked by cell. Every cell is compared with every other, block by block, and each
    block hands on only its best. Cells without load, and pairs that are never active
    in the same hour, are left out.
    """
    weeks = stored(typical_weeks(clean))
    own, every = F.pmod(F.hash("GridID"), F.lit(BLOCKS)), F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    asking = weeks.withColumn("block", own).withColumn("other", every)
    asked = weeks.withColumn("other", own).withColumn("block", every)

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("GridID", ignore_index=True)
        cells, others = left["GridID"].to_numpy(), right["GridID"].to_numpy()
        alike = np.zeros((len(cells), len(others)))
        if alike.size:
            alike = np.round(unit_vectors(left) @ unit_vectors(right).T, 9)
        alike[cells[:, None] == others] = 0
        first = np.argsort(-alike, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({
            "GridID": np.repeat(cells, first.shape[1]), "similar_cell": others[first.ravel()],
            "similarity": np.take_along_axis(alike, first, axis=1).ravel(),
        })
        return found[found["similarity"] > 0]

    pairs = asking.groupBy("block", "other").cogroup(asked.groupBy("block", "other"))
    found = pairs.applyInPandas(best, "GridID int, similar_cell int, similarity double")
    ranked = top_per_group(found, "GridID", [F.desc("similarity"), F.asc("similar_cell")], k)
    return ranked.select("GridID", "rank", "similar_cell", "similarity")


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the sets of a batch each two members meet; a member with itself counts its sets.

    A row without members counts all sets. The counts are the product of the table of
    sets and members with itself, so no pair of a single set is ever written.
    """
    for batch in batches:
        sets = batch.column(0)
        names, member = np.unique(sets.flatten().to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        holds = np.zeros((len(sets), len(names)), np.float32)  # exact for whole numbers up to 2**24
        holds[np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy()), member] = 1
        both = np.triu(holds.T @ holds)
        a, b = np.nonzero(both)
        yield pa.record_batch(
            [
                pa.array([None, *names[a].tolist()], pa.string()), pa.array([None, *names[b].tolist()], pa.string()),
                pa.array([len(sets), *both[a, b].astype(int).tolist()], pa.int64()),
            ],
            ["a", "b", "n"],
        )


def countries_together(clean: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """How often visitors of two countries are in the same cell on the same local day.

    ``lift`` compares that with chance: above 1, the two share more cells and days than
    if each country chose its own at random. Pairs that never meet are left out.
    """
    codes = clean.select("GridID", local_date("TimeInterval").alias("day"), "countrycode").distinct()
    visits = with_country(codes, calling_codes).where("country is not null")
    sets = visits.groupBy("GridID", "day").agg(F.collect_set("country").alias("countries")).select("countries")
    counts = stored(sets.mapInArrow(count_pairs, "a string, b string, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n")))
    days = counts.where("a = b")
    return (
        counts.where("a < b")
        .join(days.select("a", F.col("n").alias("cell_days")), "a")
        .join(days.select("b", F.col("n").alias("other_cell_days")), "b")
        .join(F.broadcast(counts.where("a is null").select(F.col("n").alias("all"))))  # a single row
        .select(
            F.col("a").alias("country"), F.col("b").alias("other_country"), F.col("n").alias("together"),
            "cell_days", "other_cell_days",
            (F.col("n") * F.col("all") / (F.col("cell_days") * F.col("other_cell_days"))).alias("lift"),
        )
    )
