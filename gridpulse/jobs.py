"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables (``activity``, ``calling_codes``, ``name_pool``, ``documents``
as Parquet) and returns the job's result as a lazy DataFrame.

They wire the operators together the way the layered pipeline does:
raw activity -> bronze -> silver (tourists, usage) -> gold -> reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import (
    analytics,
    bronze as bz,
    cells,
    gold,
    likeness,
    presence,
    quality,
    ranks,
    text,
    tourists,
    usage,
    zones,
)
from gridpulse.sources.tables import read_table


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity")


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return bz.build_bronze(_activity(spark, data_dir))


def _lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "name_pool"), read_table(spark, data_dir, "calling_codes")


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    names, codes = _lookups(spark, data_dir)
    return gold.tourist_usage(_bronze(spark, data_dir), names, codes)


def _country_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.country_usage(_bronze(spark, data_dir), read_table(spark, data_dir, "calling_codes"))


# ---------------------------------------------------------------- text


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all document texts.

    Run first by the daily refresh as a health check of the cluster.
    """
    return text.word_count(read_table(spark, data_dir, "documents"))


def word_count_jvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count with trailing empty tokens of each text dropped."""
    return text.word_count_jvm(read_table(spark, data_dir, "documents"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence with its document and position."""
    return text.word_tokens(read_table(spark, data_dir, "documents"))


# ---------------------------------------------------------------- bronze


def bronze_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity with imputed codes and filled measures, every row kept.

    The base of every silver and gold table: unknown codes get a stable
    replacement so visitors of unknown origin still count, and missing
    activity reads as zero.
    """
    return _bronze(spark, data_dir)


def impute_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity with the unknown code 0 replaced, measures untouched."""
    return bz.impute_country_code(_activity(spark, data_dir))


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity with NULL and NaN measures set to 0, codes untouched."""
    return bz.fill_measures(_activity(spark, data_dir))


def imputed_code_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many unknown-code rows went to each replacement code."""
    return bz.imputed_code_shares(_activity(spark, data_dir))


def sample_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of the raw feed."""
    return bz.sample_activity(_activity(spark, data_dir))


# ---------------------------------------------------------------- quality


def activity_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that break a validation rule, with the reason.

    Set aside so later layers can exclude them and the feed supplier can be
    told what was wrong.
    """
    return quality.activity_quarantine(_activity(spark, data_dir))


def activity_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per record of the raw feed.

    Resends and corrections arrive as later files; the newest delivery wins.
    """
    return quality.activity_latest(_activity(spark, data_dir))


def bronze_activity_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, de-duplicated, imputed and filled activity."""
    return quality.clean_bronze(_activity(spark, data_dir))


def duplicate_activity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with copies, versions and files.

    Audits resends and corrections before deciding how to de-duplicate.
    """
    return quality.duplicate_activity_keys(_activity(spark, data_dir))


def late_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows received more than 30 hours after their interval ended.

    Late deliveries change totals already reported; this finds them.
    """
    return quality.late_activity_rows(_activity(spark, data_dir))


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest audit per delivered file."""
    return quality.delivery_file_summary(_activity(spark, data_dir))


# ---------------------------------------------------------------- silver


def tourist_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourist keys of bronze with cell, code and row count."""
    return tourists.tourist_keys(_bronze(spark, data_dir))


def tourist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tourist key with its stable invented names."""
    names, _ = _lookups(spark, data_dir)
    return tourists.tourist_names(_bronze(spark, data_dir), names)


def tourist_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver tourist table: key, names and country."""
    names, codes = _lookups(spark, data_dir)
    return tourists.tourist_country(_bronze(spark, data_dir), names, codes)


def names_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names for every bronze row."""
    names, _ = _lookups(spark, data_dir)
    return tourists.names_per_record(_bronze(spark, data_dir), names)


def tourist_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and country for every bronze row."""
    names, codes = _lookups(spark, data_dir)
    return tourists.tourist_per_record(_bronze(spark, data_dir), names, codes)


def tourist_names_partition_memo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record names remembered per input partition."""
    names, _ = _lookups(spark, data_dir)
    return tourists.names_per_partition(_bronze(spark, data_dir), names)


def calling_code_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze code with its matched calling code and country."""
    _, codes = _lookups(spark, data_dir)
    return tourists.calling_code_country(_bronze(spark, data_dir), codes)


def unknown_calling_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze codes that resolve to no country."""
    _, codes = _lookups(spark, data_dir)
    return tourists.unknown_calling_codes(_bronze(spark, data_dir), codes)


def internet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver internet table."""
    return usage.internet_usage(_bronze(spark, data_dir))


def internet_usage_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver internet table with a timestamp interval."""
    return usage.internet_usage_timed(_bronze(spark, data_dir))


def mobile_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver SMS and call table."""
    return usage.mobile_usage(_bronze(spark, data_dir))


# ---------------------------------------------------------------- gold


def internet_per_tourist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold internet totals per tourist key.

    How much internet each visitor (cell and calling-code pair) used.
    """
    return gold.internet_per_tourist(_usage(spark, data_dir))


def mobile_per_tourist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold SMS and call totals per tourist key."""
    return gold.mobile_per_tourist(_usage(spark, data_dir))


def internet_per_tourist_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold internet totals multiplied by each key's bronze row count."""
    return gold.internet_per_tourist_fanout(_usage(spark, data_dir))


def mobile_per_tourist_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold SMS and call totals multiplied by each key's bronze row count."""
    return gold.mobile_per_tourist_fanout(_usage(spark, data_dir))


def internet_transfer_per_tourist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total five-fold internet transfer figure per key."""
    return gold.internet_transfer_per_tourist(_country_usage(spark, data_dir))


def tourist_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per key: names, country, rows and five totals."""
    return gold.tourist_usage_summary(_usage(spark, data_dir))


def country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourist keys per country.

    How many visitors come from each country (a key is a cell and code pair,
    not a person).
    """
    return gold.country_count(_country_usage(spark, data_dir))


def usage_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of keys active in SMS or calls and on the internet.

    Which services visitors actually use.
    """
    return gold.usage_percent_from_usage(gold.key_totals(_bronze(spark, data_dir)))


def usage_percent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two shares as printable text."""
    return gold.usage_percent_report(gold.usage_percent_from_usage(gold.key_totals(_bronze(spark, data_dir))))


def active_mobile_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold SMS and call rows with activity."""
    return gold.active_mobile_users(gold.mobile_per_tourist(_usage(spark, data_dir)))


def active_internet_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold internet rows with activity."""
    return gold.active_internet_users(gold.internet_per_tourist(_usage(spark, data_dir)))


def internet_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-interval gold internet table."""
    names, codes = _lookups(spark, data_dir)
    return usage.internet_detail(_bronze(spark, data_dir), names, codes)


def mobile_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-interval gold SMS and call table."""
    names, codes = _lookups(spark, data_dir)
    return usage.mobile_detail(_bronze(spark, data_dir), names, codes)


# ---------------------------------------------------------------- reports


def internet_distribution_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of per-key internet totals per country."""
    return analytics.distribution_by_country(_country_usage(spark, data_dir), F.col("total_internet_usage"))


def mobile_distribution_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of per-key SMS and call totals per country."""
    return analytics.distribution_by_country(_country_usage(spark, data_dir), analytics.mobile_value())


def internet_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country internet box-plot numbers with sketched quartiles."""
    return analytics.distribution_by_country(
        _country_usage(spark, data_dir), F.col("total_internet_usage"), approx_accuracy=10_000
    )


def country_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and five activity totals per country."""
    return analytics.country_usage_totals(_country_usage(spark, data_dir))


def country_service_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country service adoption shares."""
    return analytics.country_service_adoption(_country_usage(spark, data_dir))


def cell_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per grid cell."""
    return analytics.cell_usage_totals(_bronze(spark, data_dir))


def daily_usage_per_tourist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and local day: rows and five totals."""
    return analytics.daily_usage_per_tourist(_bronze(spark, data_dir))


def hourly_activity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and UTC hour: keys, rows and five totals."""
    _, codes = _lookups(spark, data_dir)
    return analytics.hourly_activity_by_country(_bronze(spark, data_dir), codes)


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and local hour of day: mean activity per row."""
    _, codes = _lookups(spark, data_dir)
    return analytics.hour_of_day_profile(_bronze(spark, data_dir), codes)


def tourist_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each key was seen."""
    return analytics.tourist_activity_span(_bronze(spark, data_dir))


def tourists_present_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys present per country and local day."""
    _, codes = _lookups(spark, data_dir)
    return analytics.tourists_present_per_day(_bronze(spark, data_dir), codes)


def arrivals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys first seen per country and local day."""
    _, codes = _lookups(spark, data_dir)
    return analytics.arrivals_per_day(_bronze(spark, data_dir), codes)


def top_countries_by_tourists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most tourist keys."""
    return analytics.top_countries_by_tourists(gold.country_count(_country_usage(spark, data_dir)))


def top_tourists_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the three keys with most internet activity."""
    return analytics.top_tourists_per_country(gold.internet_per_tourist(_usage(spark, data_dir)))


def approx_tourists_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tourist keys per country."""
    _, codes = _lookups(spark, data_dir)
    return analytics.approx_tourists_per_country(_bronze(spark, data_dir), codes)


def approx_codes_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct calling codes per cell."""
    return analytics.approx_codes_per_cell(_bronze(spark, data_dir))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and local day: valid intervals received against expected."""
    return analytics.feed_completeness(_activity(spark, data_dir))


def cell_hourly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and local hour of day: rows and mean activity per row."""
    return analytics.cell_hourly_rhythm(_bronze(spark, data_dir))


def tourist_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate visits of each key: runs of consecutive local days present."""
    return analytics.tourist_visits(_bronze(spark, data_dir))


def cell_visitor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and country of origin: rows, internet and their shares of the cell."""
    _, codes = _lookups(spark, data_dir)
    return analytics.cell_visitor_mix(_bronze(spark, data_dir), codes)


# ---------------------------------------------------------------- cells


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_bronze(_activity(spark, data_dir))


def cell_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and highest busiest hour of each cell, to size its capacity."""
    return cells.cell_busy_hour(_clean(spark, data_dir))


def unusual_cell_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with over five times a cell's usual load: events or faults."""
    return cells.unusual_cell_hours(_clean(spark, data_dir))


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw measures over a hundred times their usual value, which would dominate totals."""
    return cells.measure_outliers(_activity(spark, data_dir))


def cell_rhythm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells in five groups of like daily rhythm, such as offices, housing and nightlife."""
    return cells.cell_rhythm_groups(_clean(spark, data_dir))


def cell_internet_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load of each cell in the last week, forecast from the weeks before."""
    return cells.cell_internet_forecast(_clean(spark, data_dir))


def cell_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a cell's daily load moved to a new lasting level."""
    return cells.cell_level_shifts(_clean(spark, data_dir))


def hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of neighbouring cells that were unusually busy together, one row for each event."""
    return zones.hot_zones(unusual_cell_hours(spark, data_dir))


def similar_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cells with the most similar week for each cell, to plan a new site by what is known of others."""
    return likeness.similar_cells(_clean(spark, data_dir))


# ---------------------------------------------------------------- presence and revisions


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each cell delivered nothing: outages and missing deliveries."""
    return presence.feed_gaps(_activity(spark, data_dir))


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourist keys per country and week that are present again in each later week."""
    return presence.returning_visitors(_clean(spark, data_dir), read_table(spark, data_dir, "calling_codes"))


def countries_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries whose visitors share cells and days more often than by chance, for joint offers and guides."""
    return likeness.countries_together(_clean(spark, data_dir), read_table(spark, data_dir, "calling_codes"))


def tourist_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each tourist key's internet use ranks among all keys, to tell heavy users from occasional ones."""
    return ranks.tourist_percentile(gold.key_totals(_bronze(spark, data_dir)))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by every subset of country, weekday and hour of day, for dashboards."""
    return presence.usage_cube(_clean(spark, data_dir), read_table(spark, data_dir, "calling_codes"))


def usage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's reported usage was on every day that rows for it came in."""
    return quality.usage_revisions(_activity(spark, data_dir))
