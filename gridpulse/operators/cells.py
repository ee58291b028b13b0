"""Load of single cells for network planning: peaks, unusual hours, daily
rhythms and forecasts, and a check for implausible measures.

A cell's load in a whole clock hour is the internet activity of its clean
records in that hour. All reports but the outliers start from this table,
which Spark sums per task before it shuffles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.times import HOUR_MS, interval_timestamp, local_date, local_hour, local_wall_clock
from gridpulse.schemas import MEASURES
from gridpulse.session import work_dir

WEEK_HOURS = 168
#: Days that a load level lasts at least.
LEVEL_DAYS = 7
#: Earlier weeks that a forecast looks at.
FORECAST_WEEKS = 8


def hourly_load(clean: DataFrame) -> DataFrame:
    """GridID, hour (epoch ms of its start) and load, for hours with records."""
    at = F.col("TimeInterval")
    hour = (at - F.pmod(at, F.lit(HOUR_MS))).alias("hour")
    return clean.groupBy("GridID", hour).agg(F.sum("internet").alias("load"))


def cell_busy_hour(clean: DataFrame) -> DataFrame:
    """Per cell the average and the highest of its daily peak loads, and when the highest was."""
    best = F.max(F.struct("load", (-F.col("hour")).alias("before")))  # of equal loads the earliest hour
    daily = hourly_load(clean).groupBy("GridID", local_date("hour").alias("day")).agg(best.alias("peak"))
    cells = daily.groupBy("GridID").agg(
        F.count(F.lit(1)).alias("days"), F.avg("peak.load").alias("mean_daily_peak"), F.max("peak").alias("top")
    )
    return cells.select(
        "GridID", "days", "mean_daily_peak", F.col("top.load").alias("highest_peak"),
        interval_timestamp(-F.col("top.before")).alias("highest_peak_start"),
    )


def unusual_cell_hours(clean: DataFrame, times: float = 5.0) -> DataFrame:
    """Hours whose load is over ``times`` the median of the same cell, local weekday and hour of day."""
    slot = ("GridID", "weekday", "hour_of_day")
    hours = hourly_load(clean).withColumns(
        {"weekday": F.dayofweek(local_wall_clock("hour")), "hour_of_day": local_hour("hour")}
    )
    usual = hours.groupBy(*slot).agg(F.median("load").alias("usual_load"))
    return (
        hours.join(usual, list(slot)).where(F.col("load") > times * F.col("usual_load"))
        .select("GridID", interval_timestamp("hour").alias("hour_start"), "load", "usual_load")
    )


def measure_outliers(raw: DataFrame, times: float = 100.0) -> DataFrame:
    """Values over ``times`` the median of their cell, code and measure; one row for each value.

    Medians are over values above 0, so cells that are mostly silent keep a
    meaningful one.
    """

    def some(measure: str):
        return F.when((F.col(measure) > 0) & ~F.isnan(measure), F.col(measure))

    usual = raw.groupBy("GridID", "countrycode").agg(*(F.median(some(m)).alias(m) for m in MEASURES))
    usual = usual.select(F.col("GridID").alias("_cell"), F.col("countrycode").alias("_code"), F.struct(*MEASURES).alias("u"))
    values = F.explode(
        F.array(*(F.struct(F.lit(m).alias("measure"), some(m).alias("value"), F.col(f"u.{m}").alias("usual_value")) for m in MEASURES))
    )
    joined = raw.join(usual, (F.col("GridID") == F.col("_cell")) & F.col("countrycode").eqNullSafe(F.col("_code")))
    return (
        joined.select("GridID", "TimeInterval", "countrycode", "file_name", "received_at", values.alias("v"))
        .select("GridID", "TimeInterval", "countrycode", "file_name", "received_at", "v.*")
        .where(F.col("value") > times * F.col("usual_value"))
    )


def cell_rhythm_groups(clean: DataFrame, groups: int = 5, attempts: int = 20) -> DataFrame:
    """Group cells by how their internet activity spreads over the local hours of the day.

    K-means over the 24 hourly shares of each cell, run until no centre moves. A
    start that leaves a group empty is repeated with other centres; with no more
    profiles than groups, each profile is its own.
    """
    hour = local_hour("hour")
    by_hour = [F.sum(F.when(hour == h, F.col("load")).otherwise(0.0)) for h in range(24)]
    cells = hourly_load(clean).groupBy("GridID").agg(F.sum("load").alias("total"), F.array(*by_hour).alias("loads"))
    shares = F.transform("loads", lambda x: F.round(x / F.col("total"), 9))
    stored = work_dir(clean.sparkSession, "cell_profiles")  # K-means reads the profiles many times
    cells.where("total > 0").select("GridID", shares.alias("profile")).write.parquet(stored)
    cells = clean.sparkSession.read.parquet(stored)
    few = [row.profile for row in cells.select("profile").distinct().orderBy("profile").limit(groups + 1).collect()]
    if len(few) <= groups:
        known = F.array(*(F.array(*map(F.lit, profile)) for profile in few)) if few else F.array()
        cluster = F.array_position(known, F.col("profile")) - 1 if few else F.lit(0)
        return cells.select("GridID", cluster.cast("int").alias("cluster"))
    points = cells.withColumn("features", array_to_vector("profile"))
    for seed in range(attempts):
        model = KMeans(k=groups, seed=seed, maxIter=500, tol=0.0).fit(points)
        if len(model.summary.clusterSizes) == groups and min(model.summary.clusterSizes) > 0:
            return model.transform(points).select("GridID", F.col("prediction").alias("cluster"))
    raise RuntimeError(f"no start of {attempts} filled all {groups} groups")


def cell_internet_forecast(clean: DataFrame, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Forecast the last week of loads from the weeks before it, beside what was delivered.

    The forecast is the typical load of the same cell and hour of the week: the
    average on a logarithmic scale, silent hours counted as 0, so that a single
    event or outlier hardly moves it. Weeks in which the cell reported for less than a
    quarter of its best week's hours, such as one with a stray old row, are left out.
    """
    loads = hourly_load(clean)
    end = loads.agg(F.max("hour").alias("last"))  # a single row
    week = WEEK_HOURS * HOUR_MS
    loads = loads.join(F.broadcast(end)).withColumn("begin", F.col("last") + HOUR_MS - week)
    past = loads.where("hour < begin").withColumns({
        "back": F.ceil((F.col("begin") - F.col("hour")) / week), "slot": F.pmod(F.col("hour") - F.col("begin"), F.lit(week)),
    })
    cells = past.groupBy("GridID").agg(F.first("begin").alias("begin"))
    held = past.where(F.col("back") <= weeks).groupBy("GridID", "back").agg(F.count(F.lit(1)).alias("hours"))
    cell = Window.partitionBy("GridID")
    held = held.withColumn("most", F.max("hours").over(cell)).where("4 * hours >= most")
    held = held.select("GridID", "back", F.count(F.lit(1)).over(cell).alias("known"))
    typical = past.join(held, ["GridID", "back"]).groupBy("GridID", "slot").agg(
        F.expm1(F.sum(F.log1p("load")) / F.first("known")).alias("forecast")
    )
    slots = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(week - HOUR_MS).cast("bigint"), F.lit(HOUR_MS).cast("bigint")))
    rows = cells.select("GridID", "begin", slots.alias("slot")).withColumn("hour", F.col("begin") + F.col("slot"))
    actual = loads.where("hour >= begin").select("GridID", "hour", "load")
    return (
        rows.join(typical, ["GridID", "slot"], "left").join(actual, ["GridID", "hour"], "left")
        .select(
            "GridID", interval_timestamp("hour").alias("hour_start"), F.coalesce("load", F.lit(0.0)).alias("actual"),
            F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        )
    )


def level_runs(levels: np.ndarray, least: int = LEVEL_DAYS, weight: float = 3.0) -> list[int]:
    """First days of the runs of like levels that the days split into at the lowest cost.

    A run costs its squared differences from its mean and a fixed price: ``weight``
    times the noise between successive days times the logarithm of the number of days.
    Of equally cheap splits the one with the fewest runs counts, then the earliest
    shifts. The best split of the last days is known before days are put in front.
    """
    n = len(levels)
    if n < 2 * least:
        return [0]
    price = weight * np.mean(np.diff(levels) ** 2) / 2 * np.log(n)
    x = levels - levels.mean()
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    cost, runs, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for i in range(n - least, -1, -1):
        to = np.append(np.arange(i + least, n - least + 1), n)
        spread = squares[to] - squares[i] - (sums[to] - sums[i]) ** 2 / (to - i)
        total = np.maximum(spread, 0) + price + cost[to]
        equal = to[total <= total.min() + 1e-10]
        end[i] = equal[np.argmin(runs[equal])]
        cost[i], runs[i] = total.min(), runs[end[i]] + 1
    found, at = [], 0
    while at < n:
        found.append(at)
        at = end[at]
    return found


def cell_level_shifts(clean: DataFrame) -> DataFrame:
    """Days on which a cell's daily load moved to a new level that lasted a week or more.

    Loads are summed by cell and local day first; one cell's days, a few hundred a
    year, are then split by :func:`level_runs` on a logarithmic scale.
    """
    daily = clean.groupBy("GridID", local_date("TimeInterval").alias("day")).agg(F.sum("internet").alias("load"))

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        first = level_runs(np.log1p(days["load"].to_numpy()))
        mean = [days["load"].iloc[a:b].mean() for a, b in zip(first, [*first[1:], len(days)], strict=True)]
        return pd.DataFrame({
            "GridID": days["GridID"].iloc[0], "shift_day": days["day"].iloc[first[1:]],
            "load_before": mean[:-1], "load_after": mean[1:],
        })

    return daily.groupBy("GridID").applyInPandas(shifts, "GridID int, shift_day date, load_before double, load_after double")
