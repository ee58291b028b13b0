"""Analytical reports over bronze and gold: distributions, per-country and
per-cell totals, time profiles, presence, top-k and approximate counts.

Patterns used throughout, for scale:

* aggregate bronze to the (key, time bucket) or (code, bucket) level first,
  partially per map task, and attach countries to that reduced table with
  the broadcast code lookup;
* replace ``COUNT(DISTINCT ...)`` next to other aggregates by a two-level
  aggregation (the inner level deduplicates), avoiding Spark's row-expanding
  rewrite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.keys import composite_key
from gridpulse.functions.times import interval_timestamp, local_date, local_day_intervals, local_hour
from gridpulse.operators.gold import internet_active, mobile_active
from gridpulse.operators.quality import valid_activity
from gridpulse.operators.tourists import with_country
from gridpulse.schemas import KEY, MEASURES

HOME_CODE = 39
QUARTILES = (0.25, 0.5, 0.75)

SUM_NAMES = ("sms_in", "sms_out", "call_in", "call_out", "internet")


def _keyed(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("GridID").isNotNull() & F.col("countrycode").isNotNull())


def _measure_sums(prefix: str = "") -> list[Column]:
    return [F.sum(m).alias(prefix + n) for m, n in zip(MEASURES, SUM_NAMES)]


def _resum(prefix: str = "") -> list[Column]:
    return [F.sum(prefix + n).alias(n) for n in SUM_NAMES]


# ------------------------------------------------------------ distributions


def distribution_by_country(gold: DataFrame, value: Column, approx_accuracy: int | None = None) -> DataFrame:
    """Box-plot numbers of ``value`` per country (NULL is one group): count,
    mean, min, quartiles, max.

    Exact quartiles use linear interpolation between order statistics. The
    input is a per-key gold table, bounded by cells times calling codes, so
    each country's values fit one aggregation buffer; with
    ``approx_accuracy`` the quartiles come from a mergeable quantile sketch
    (rank error about 1/accuracy) whose size does not grow with the data.
    """
    v = value.cast("double")
    if approx_accuracy is None:
        q = F.percentile(v, list(QUARTILES))
    else:
        q = F.percentile_approx(v, list(QUARTILES), approx_accuracy)
    return (
        gold.withColumn("_v", v)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("tourists"),
            F.avg("_v").alias("mean"),
            F.min("_v").alias("min"),
            q.alias("_q"),
            F.max("_v").alias("max"),
        )
        .select(
            "country",
            "tourists",
            "mean",
            "min",
            F.col("_q")[0].cast("double").alias("q1"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"),
            "max",
        )
    )


def mobile_value() -> Column:
    """SMS and call activity of a gold row: the sum of its four totals."""
    return F.col("total_sms_in") + F.col("total_sms_out") + F.col("total_call_in") + F.col("total_call_out")


# ------------------------------------------------------------ per country / per cell


def country_usage_totals(summary: DataFrame) -> DataFrame:
    """Tourist keys and the five activity totals per country."""
    return summary.groupBy("country").agg(
        F.count(F.lit(1)).alias("tourists"),
        F.sum("total_sms_in").alias("sms_in"),
        F.sum("total_sms_out").alias("sms_out"),
        F.sum("total_call_in").alias("call_in"),
        F.sum("total_call_out").alias("call_out"),
        F.sum("total_internet_usage").alias("internet"),
    )


def country_service_adoption(summary: DataFrame) -> DataFrame:
    """Per country: keys, keys active per service and the two shares."""
    agg = summary.groupBy("country").agg(
        F.count(F.lit(1)).alias("tourists"),
        F.count_if(mobile_active()).alias("mobile_active"),
        F.count_if(internet_active()).alias("internet_active"),
    )
    return agg.select(
        "*",
        (F.lit(100.0) * F.col("mobile_active") / F.col("tourists")).alias("mobile_percent"),
        (F.lit(100.0) * F.col("internet_active") / F.col("tourists")).alias("internet_percent"),
    )


def cell_usage_totals(bronze: DataFrame, home_code: int = HOME_CODE) -> DataFrame:
    """Per grid cell: rows, distinct visitor codes, five totals and the share
    of internet activity from codes other than ``home_code``.

    Aggregated by (cell, code) first, so the distinct count of codes is a
    plain count at the second level.
    """
    code = F.col("countrycode")
    per_code = bronze.groupBy("GridID", "countrycode").agg(
        F.count(F.lit(1)).alias("records"), *_measure_sums()
    )
    foreign = F.when(code.isNotNull() & (code != F.lit(home_code)), F.col("internet")).otherwise(F.lit(0.0))
    out = per_code.groupBy("GridID").agg(
        F.sum("records").alias("records"),
        F.count("countrycode").alias("codes"),
        *[F.sum(n).alias(n) for n in SUM_NAMES],
        F.sum(foreign).alias("_foreign"),
    )
    share = F.when(F.col("internet") != 0, F.col("_foreign") / F.col("internet"))
    return out.withColumn("foreign_internet_share", share).drop("_foreign")


def cell_visitor_mix(bronze: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Per cell and country of origin (NULL is one group): rows and internet
    activity, and their shares of the cell's rows and internet (share of
    internet NULL when the cell has none). Rows with a NULL code count in the
    cell's totals under a NULL country.

    Reduced to (cell, code) before countries are attached; the share window
    per cell then sees one row per country, bounded by the code table.
    """
    per_code = bronze.groupBy("GridID", "countrycode").agg(
        F.count(F.lit(1)).alias("records"), F.sum("internet").alias("internet")
    )
    per_country = (
        with_country(per_code, calling_codes)
        .groupBy("GridID", "country")
        .agg(F.sum("records").alias("records"), F.sum("internet").alias("internet"))
    )
    cell = Window.partitionBy("GridID")
    cell_internet = F.sum("internet").over(cell)
    return per_country.select(
        "GridID",
        "country",
        "records",
        "internet",
        (F.col("records") / F.sum("records").over(cell)).alias("records_share"),
        F.when(cell_internet != 0, F.col("internet") / cell_internet).alias("internet_share"),
    )


# ------------------------------------------------------------ time profiles


def daily_usage_per_tourist(bronze: DataFrame) -> DataFrame:
    """Per key and local calendar day: rows and the five totals."""
    return (
        _keyed(bronze)
        .withColumn("day", local_date("TimeInterval"))
        .groupBy("GridID", "countrycode", "day")
        .agg(F.count(F.lit(1)).alias("records"), *_measure_sums())
        .select(composite_key("GridID", "countrycode").alias(KEY), "day", "records", *SUM_NAMES)
    )


def hourly_activity_by_country(bronze: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Per country and whole UTC hour: keys present, rows and five totals."""
    per_key_hour = (
        _keyed(bronze)
        .withColumn("_hour_ms", F.col("TimeInterval") - F.pmod("TimeInterval", F.lit(3_600_000)))
        .groupBy("GridID", "countrycode", "_hour_ms")
        .agg(F.count(F.lit(1)).alias("records"), *_measure_sums())
    )
    return (
        with_country(per_key_hour, calling_codes)
        .groupBy("country", "_hour_ms")
        .agg(F.count(F.lit(1)).alias("tourists"), F.sum("records").alias("records"), *_resum())
        .select("country", interval_timestamp("_hour_ms").alias("hour_start"), "tourists", "records", *SUM_NAMES)
    )


def hour_of_day_profile(bronze: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Per country and local hour of day: rows, mean internet and mean SMS
    and call activity per row."""
    sms_call = F.col("smsin") + F.col("smsout") + F.col("callin") + F.col("callout")
    per_code_hour = (
        _keyed(bronze)
        .withColumn("hour_of_day", local_hour("TimeInterval"))
        .groupBy("countrycode", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("internet").alias("_i"), F.sum(sms_call).alias("_s"))
    )
    return (
        with_country(per_code_hour, calling_codes)
        .groupBy("country", "hour_of_day")
        .agg(F.sum("records").alias("records"), F.sum("_i").alias("_i"), F.sum("_s").alias("_s"))
        .select(
            "country",
            F.col("hour_of_day").cast("int"),
            "records",
            (F.col("_i") / F.col("records")).alias("mean_internet"),
            (F.col("_s") / F.col("records")).alias("mean_sms_call"),
        )
    )


def cell_hourly_rhythm(bronze: DataFrame) -> DataFrame:
    """Per cell and local hour of day: rows, mean internet and mean SMS and
    call activity per row, over all visitors of the cell (the cell's daily
    rhythm, e.g. business district versus nightlife)."""
    sms_call = F.col("smsin") + F.col("smsout") + F.col("callin") + F.col("callout")
    return (
        bronze.withColumn("hour_of_day", local_hour("TimeInterval").cast("int"))
        .groupBy("GridID", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("internet").alias("mean_internet"),
            F.avg(sms_call).alias("mean_sms_call"),
        )
    )


def tourist_activity_span(bronze: DataFrame) -> DataFrame:
    """Per key: first and last interval, distinct intervals, distinct active
    intervals and distinct local days."""
    active = F.lit(False)
    for m in MEASURES:
        active = active | F.coalesce(F.col(m) > 0, F.lit(False))
    per_interval = (
        _keyed(bronze)
        .groupBy("GridID", "countrycode", "TimeInterval")
        .agg(F.max(active).alias("_active"))
        .withColumn("_day", local_date("TimeInterval"))
    )
    per_day = per_interval.groupBy("GridID", "countrycode", "_day").agg(
        F.min("TimeInterval").alias("_first"),
        F.max("TimeInterval").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_active").alias("_a"),
    )
    return per_day.groupBy("GridID", "countrycode").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_n").alias("intervals"),
        F.sum("_a").alias("active_intervals"),
        F.count(F.lit(1)).alias("days"),
    ).select(
        composite_key("GridID", "countrycode").alias(KEY),
        interval_timestamp("_first").alias("first_seen"),
        interval_timestamp("_last").alias("last_seen"),
        "intervals",
        "active_intervals",
        "days",
    )


def tourist_visits(bronze: DataFrame) -> DataFrame:
    """Separate visits of each key: runs of consecutive local days on which
    the key has at least one row. One row per key and visit (numbered from 1
    in time order) with first and last day, days and rows.

    Rows are first reduced to one per (key, day); the per-key window that
    numbers the runs then sees at most one row per calendar day, so its
    size is bounded by the time span, not by the key's row count.
    """
    days = (
        _keyed(bronze)
        .withColumn("day", local_date("TimeInterval"))
        .groupBy("GridID", "countrycode", "day")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    w = Window.partitionBy("GridID", "countrycode").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(w))
    starts = days.withColumn("_start", F.when(gap.isNull() | (gap > 1), 1).otherwise(0))
    numbered = starts.withColumn(
        "visit", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return numbered.groupBy("GridID", "countrycode", "visit").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.sum("records").alias("records"),
    ).select(composite_key("GridID", "countrycode").alias(KEY), "visit", "first_day", "last_day", "days", "records")


def tourists_present_per_day(bronze: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Per country and local day: keys with a row that day, and rows."""
    per_key_day = (
        _keyed(bronze)
        .withColumn("day", local_date("TimeInterval"))
        .groupBy("GridID", "countrycode", "day")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return (
        with_country(per_key_day, calling_codes)
        .groupBy("country", "day")
        .agg(F.count(F.lit(1)).alias("tourists"), F.sum("records").alias("records"))
    )


def arrivals_per_day(bronze: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Per country and local day: keys first seen that day."""
    first = _keyed(bronze).groupBy("GridID", "countrycode").agg(F.min("TimeInterval").alias("_first"))
    return (
        with_country(first.withColumn("day", local_date("_first")), calling_codes)
        .groupBy("country", "day")
        .agg(F.count(F.lit(1)).alias("new_tourists"))
    )


# ------------------------------------------------------------ top-k


def top_countries_by_tourists(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most keys; ties broken by country name.

    The input has one row per country (bounded by the calling-code table);
    ``orderBy().limit()`` runs as a distributed take-ordered and the final
    numbering sees at most ``k`` rows.
    """
    top = counts.where(F.col("country").isNotNull()).orderBy(F.desc("count"), F.asc("country")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("country"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country", "count")


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """Exact top ``k`` rows per ``group`` by ``order`` with a ``rank`` column.

    Spark cuts every task's rows to ``k`` per group before the shuffle, so a
    group with many rows never meets whole in one task.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def top_tourists_per_country(internet_gold: DataFrame, k: int = 3) -> DataFrame:
    """Per country, the ``k`` keys with most internet activity (ties by key)."""
    ranked = top_per_group(
        internet_gold.where(F.col("country").isNotNull()),
        "country",
        [F.desc("total_internet_usage"), F.asc(KEY)],
        k,
    )
    return ranked.select("country", "rank", KEY, "first_name", "last_name", "total_internet_usage")


# ------------------------------------------------------------ approximate counts


def approx_tourists_per_country(bronze: DataFrame, calling_codes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct keys per country from mergeable HLL sketches.

    Each task folds keys into one fixed-size sketch per calling code; the
    per-code sketches (a few hundred) get their country and are unioned per
    country. No key set is shuffled and countries are attached to sketches,
    not to rows. ``lg_config_k`` 14 gives about 0.8 % relative error.
    """
    per_code = (
        _keyed(bronze)
        .groupBy("countrycode")
        .agg(F.hll_sketch_agg(composite_key("GridID", "countrycode"), lg_config_k).alias("_sketch"))
    )
    return (
        with_country(per_code, calling_codes)
        .groupBy("country")
        .agg(F.hll_union_agg("_sketch").alias("_sketch"))
        .select("country", F.hll_sketch_estimate("_sketch").cast("bigint").alias("tourists_estimate"))
    )


def approx_codes_per_cell(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL calling codes per cell (HyperLogLog++)."""
    return bronze.groupBy("GridID").agg(
        F.approx_count_distinct("countrycode", rsd).cast("bigint").alias("codes_estimate")
    )


# ------------------------------------------------------------ feed completeness


def feed_completeness(raw: DataFrame) -> DataFrame:
    """Per cell and local day: distinct valid intervals received against the
    number of ten-minute intervals the day has, to flag missing deliveries.

    Only rows that pass validation count; repeats, resends and several codes
    of one interval count once. Deduplicated at (cell, interval) first, so
    the per-day count is a plain count.
    """
    intervals = valid_activity(raw).groupBy("GridID", "TimeInterval").agg(F.count(F.lit(1)).alias("_rows"))
    per_day = (
        intervals.withColumn("day", local_date("TimeInterval"))
        .groupBy("GridID", "day")
        .agg(F.count(F.lit(1)).alias("intervals"))
    )
    expected = local_day_intervals("day")
    return per_day.select(
        "GridID",
        "day",
        "intervals",
        expected.alias("expected_intervals"),
        (expected - F.col("intervals")).alias("missing_intervals"),
        (F.col("intervals") / expected).alias("completeness"),
    )
