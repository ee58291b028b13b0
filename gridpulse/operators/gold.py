"""Gold tables: usage per tourist, tourists per country and adoption shares.

The per-tourist totals aggregate bronze by key *before* attaching names and
countries (eager aggregation). Joining a per-record tourist table to
per-record usage and summing would be quadratic in a key's row count; here
the only shuffle is one partial-then-final aggregation by key, and names and
countries are broadcast lookups on the reduced table. The fan-out variants
give the multiplied totals of such a per-record join exactly as
``rows * sum``, still in linear work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.formats import percent_text
from gridpulse.functions.keys import composite_key
from gridpulse.operators.tourists import with_country, with_names
from gridpulse.schemas import KEY

WHO = (KEY, "first_name", "last_name", "country")
MOBILE_TOTALS = ("total_sms_in", "total_sms_out", "total_call_in", "total_call_out")


def key_totals(bronze: DataFrame) -> DataFrame:
    """One row per non-NULL key: bronze row count and the five activity
    totals (plus the internet transfer total)."""
    return (
        bronze.where(F.col("GridID").isNotNull() & F.col("countrycode").isNotNull())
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
        .withColumn(KEY, composite_key("GridID", "countrycode"))
    )


def country_usage(bronze: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """:func:`key_totals` with each key's country, for reports without names."""
    return with_country(key_totals(bronze), calling_codes)


def tourist_usage(bronze: DataFrame, name_pool: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """:func:`key_totals` with each key's names and country."""
    named = with_names(country_usage(bronze, calling_codes), name_pool)
    return named.select(
        *WHO,
        "records",
        *MOBILE_TOTALS,
        "total_internet_usage",
        "total_internet_transfer",
    )


def tourist_usage_summary(usage: DataFrame) -> DataFrame:
    """The summary columns of :func:`tourist_usage`."""
    return usage.select(*WHO, "records", *MOBILE_TOTALS, "total_internet_usage")


def internet_per_tourist(usage: DataFrame) -> DataFrame:
    """Gold internet table: one row per key with its internet total."""
    return usage.select(*WHO, "total_internet_usage")


def mobile_per_tourist(usage: DataFrame) -> DataFrame:
    """Gold SMS and call table: one row per key with its four totals."""
    return usage.select(*WHO, *MOBILE_TOTALS)


def internet_per_tourist_fanout(usage: DataFrame) -> DataFrame:
    """Internet totals as a per-record tourist join yields them: rows * sum."""
    return usage.select(*WHO, (F.col("records") * F.col("total_internet_usage")).alias("total_internet_usage"))


def mobile_per_tourist_fanout(usage: DataFrame) -> DataFrame:
    """SMS and call totals as a per-record tourist join yields them: rows * sum."""
    return usage.select(*WHO, *[(F.col("records") * F.col(c)).alias(c) for c in MOBILE_TOTALS])


def internet_transfer_per_tourist(usage: DataFrame) -> DataFrame:
    """Total five-fold internet transfer figure per key."""
    return usage.select(KEY, "country", "total_internet_transfer")


def join_usage(tourist: DataFrame, usage: DataFrame) -> DataFrame:
    """Inner equi-join of a tourist table and a usage table on the key.

    Repeated tourist rows multiply usage rows and NULL or unmatched keys
    drop out. Kept for per-record analyses; the gold totals above avoid it.
    """
    return tourist.join(usage, KEY, "inner")


def mobile_active(prefix: str = "total_") -> "F.Column":
    """True when any of the four SMS and call totals is above 0."""
    cols = [f"{prefix}sms_in", f"{prefix}sms_out", f"{prefix}call_in", f"{prefix}call_out"]
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) > 0, F.lit(False))
    return cond


def internet_active(col: str = "total_internet_usage") -> "F.Column":
    """True when the internet total is above 0."""
    return F.coalesce(F.col(col) > 0, F.lit(False))


def active_mobile_users(mobile_gold: DataFrame) -> DataFrame:
    """Gold SMS and call rows with any activity."""
    return mobile_gold.where(mobile_active())


def active_internet_users(internet_gold: DataFrame) -> DataFrame:
    """Gold internet rows with activity."""
    return internet_gold.where(internet_active())


def country_count(internet_gold: DataFrame) -> DataFrame:
    """Gold rows (cell and code pairs, not people) per country; NULL is a group."""
    return internet_gold.groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def user_counts(gold: DataFrame, active) -> DataFrame:
    """One row: all rows and active rows of a gold table, in one pass."""
    return gold.agg(F.count(F.lit(1)).alias("total_users"), F.count_if(active).alias("active_users"))


def _percent(active: str = "active_users", total: str = "total_users"):
    return F.when(F.col(total) > 0, F.lit(100.0) * F.col(active) / F.col(total))


def usage_percent(mobile_gold: DataFrame, internet_gold: DataFrame) -> DataFrame:
    """Share of keys active in SMS or calls and on the internet, each over
    its own gold table; percent unrounded, NULL for an empty table."""
    mobile = user_counts(mobile_gold, mobile_active()).select(F.lit("mobile").alias("service"), "*")
    internet = user_counts(internet_gold, internet_active()).select(F.lit("internet").alias("service"), "*")
    return mobile.unionByName(internet).withColumn("percent", _percent())


def usage_percent_from_usage(usage: DataFrame) -> DataFrame:
    """:func:`usage_percent` when both gold tables come from one per-key
    usage table: a single aggregation pass, then one row per service."""
    counts = usage.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(mobile_active()).alias("mobile"),
        F.count_if(internet_active()).alias("internet"),
    )
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("mobile").alias("service"), F.col("n").alias("total_users"), F.col("mobile").alias("active_users")),
                F.struct(F.lit("internet").alias("service"), F.col("n").alias("total_users"), F.col("internet").alias("active_users")),
            )
        ).alias("r")
    ).select("r.*")
    return rows.withColumn("percent", _percent())


def usage_percent_report(percentages: DataFrame) -> DataFrame:
    """Printable lines: each share with two decimals, halves rounded up."""
    return percentages.select("service", percent_text("active_users", "total_users").alias("percent_text"))


def usage_percent_lines(percentages: DataFrame) -> list[str]:
    """The two report lines, for the run log (two rows reach the driver)."""
    labels = {"mobile": "Share of tourists using SMS or calls", "internet": "Share of tourists using the internet"}
    rows = usage_percent_report(percentages).collect()
    return [f"{labels.get(r['service'], r['service'])}: {r['percent_text']}" for r in rows]
