"""When cells report and visitors come back: silent stretches, returning keys, and totals for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.times import HOUR_MS, INTERVAL_MS, interval_timestamp, local_date, local_hour, local_wall_clock
from gridpulse.operators.quality import valid_activity
from gridpulse.operators.tourists import with_country

DAY_MS = 24 * HOUR_MS
#: The 144 intervals of a UTC day fit in three whole numbers of 48 bits.
BITS = 48
WORDS = DAY_MS // INTERVAL_MS // BITS


def reported_intervals(raw: DataFrame) -> DataFrame:
    """Per cell and UTC day, one bit for each ten-minute interval with a valid row.

    Bits of a day are merged before rows leave their task, so what is shuffled grows
    with cells and days and not with the feed.
    """
    at = F.col("TimeInterval")
    slot = F.floor(F.pmod(at, F.lit(DAY_MS)) / INTERVAL_MS).cast("int")
    rows = valid_activity(raw).select("GridID", F.floor(at / DAY_MS).alias("day"), slot.alias("slot"))
    bit = F.expr(f"shiftleft(1L, slot % {BITS})")
    words = [F.bit_or(F.when(F.floor(F.col("slot") / BITS) == i, bit).otherwise(F.lit(0).cast("bigint"))) for i in range(WORDS)]
    return rows.groupBy("GridID", "day").agg(F.array(*words).alias("bits"))


def feed_gaps(raw: DataFrame) -> DataFrame:
    """Longest runs of intervals for which a cell delivered nothing.

    A cell's intervals count from its first one to the latest of any cell; a gap that
    reaches that end is ``ongoing``.
    """
    days = reported_intervals(raw)
    slots = F.filter(
        F.sequence(F.lit(0), F.lit(WORDS * BITS - 1)),
        lambda i: F.getbit(F.get("bits", F.floor(i / BITS).cast("int")), i % BITS) == 1,
    )
    # A day's intervals in order; cells are brought together while their days are still bits.
    times = F.transform(slots, lambda i: F.col("day") * DAY_MS + i * F.lit(INTERVAL_MS).cast("bigint"))
    end = days.select(F.array_max(times).alias("last")).agg((F.max("last") + INTERVAL_MS).alias("end"))  # a single row
    cells = days.repartition("GridID").select("GridID", "day", times.alias("times"))
    # The first interval of the next day with any, or the end, closes the last run of a day.
    following = F.expr("lead(times[0]) OVER (PARTITION BY GridID ORDER BY day)")
    cells = cells.withColumn("_next", following).join(F.broadcast(end))
    after = F.concat(F.slice("times", 2, WORDS * BITS), F.array(F.coalesce("_next", "end")))
    steps = F.explode(F.arrays_zip(F.col("times").alias("at"), after.alias("next"))).alias("step")
    steps = cells.select("GridID", "end", F.col("_next").isNull().alias("_last"), steps)
    begin, stop = F.col("step.at") + INTERVAL_MS, F.col("step.next")
    return steps.where(stop > begin).select(
        "GridID", interval_timestamp(begin).alias("gap_start"), interval_timestamp(stop).alias("gap_end"),
        ((stop - begin) / INTERVAL_MS).cast("bigint").alias("intervals"),
        (F.col("_last") & (stop == F.col("end"))).alias("ongoing"),
    )


def returning_visitors(clean: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """For every two weeks, how many of a country's tourist keys of the first are present in the second.

    Keys with the same country and the same weeks are counted together before
    their weeks are paired, so the pairs grow with such patterns and not with keys.
    """
    week = F.to_date(F.date_trunc("week", local_date("TimeInterval")))
    keys = clean.groupBy("GridID", "countrycode").agg(F.sort_array(F.collect_set(week)).alias("weeks"))
    patterns = keys.groupBy("countrycode", "weeks").agg(F.count(F.lit(1)).alias("keys"))
    patterns = with_country(patterns, calling_codes).groupBy("country", "weeks").agg(F.sum("keys").alias("keys"))
    first = patterns.select("country", "weeks", "keys", F.explode("weeks").alias("week"))
    both = first.select("country", "week", "keys", F.explode("weeks").alias("later_week")).where("later_week >= week")
    counts = both.groupBy("country", "week", "later_week").agg(F.sum("keys").alias("n"))
    known = counts.groupBy("country", "week").agg(
        F.map_from_entries(F.collect_list(F.struct("later_week", "n"))).alias("present")
    )
    weeks = patterns.select(F.explode("weeks").alias("w")).agg(F.sort_array(F.collect_set("w")).alias("all"))  # a single row
    rows = known.join(F.broadcast(weeks)).select("country", "week", "present", F.explode("all").alias("later_week"))
    visitors, returned = F.col("present")[F.col("week")], F.coalesce(F.try_element_at("present", "later_week"), F.lit(0))
    return rows.where("later_week > week").select(
        "country", "week", "later_week", visitors.alias("visitors"), returned.cast("bigint").alias("returned"),
        (returned / visitors).alias("returned_share"),
    )


def usage_cube(clean: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Totals by every subset of country, local weekday and local hour of day.

    Weekdays and hours are summed up for each tourist key first, so that a key is one
    row in each grouping and the distinct keys can simply be counted.
    """
    sums = ("records", "internet", "sms_call")
    at = local_wall_clock("TimeInterval")
    fine = clean.groupBy(
        "GridID", "countrycode", (F.weekday(at) + 1).alias("weekday"), local_hour("TimeInterval").alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("records"), F.sum("internet").alias("internet"),
        F.sum(F.col("smsin") + F.col("smsout") + F.col("callin") + F.col("callout")).alias("sms_call"),
    )
    key, slots = ("GridID", "countrycode"), ("weekday", "hour_of_day")
    sets = [[*key, *slots], [*key, slots[0]], [*key, slots[1]], [*key]]
    keys = fine.groupingSets(sets, *key, *slots).agg(
        *(F.sum(name).alias(name) for name in sums),
        (F.grouping("weekday") == 0).alias("by_weekday"), (F.grouping("hour_of_day") == 0).alias("by_hour"),
    )
    by_code = ("countrycode", "by_weekday", "by_hour", *slots)
    codes = keys.groupBy(*by_code).agg(F.count(F.lit(1)).alias("tourists"), *(F.sum(name).alias(name) for name in sums))
    rest = [*by_code[1:]]
    return (
        with_country(codes, calling_codes).groupingSets([["country", *rest], rest], "country", *rest)
        .agg(
            (F.grouping("country") == 0).alias("by_country"), F.sum("tourists").alias("tourists"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .select("by_country", "by_weekday", "by_hour", "country", *slots, "tourists", *sums)
    )
