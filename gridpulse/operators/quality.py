"""Data quality of the raw feed: validation, current versions and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.times import HOUR_MS, INTERVAL_MS, epoch_ms, local_date
from gridpulse.operators.bronze import build_bronze, fill_measures
from gridpulse.schemas import ACTIVITY_COLUMNS, MEASURES

MAX_CELL = 10_000
MIN_INTERVAL_MS = 946_684_800_000  # 2000-01-01 00:00 UTC
RECORD = ("GridID", "TimeInterval", "countrycode")
LATE_AFTER_HOURS = 30.0


def violation() -> Column:
    """The first rule a raw row breaks, or NULL when it breaks none.

    In order: 'bad_cell' (cell outside 1..10000), 'bad_time' (not on the
    ten-minute step, before 2000, or after the file's arrival), 'bad_code'
    (NULL or negative code), 'bad_measure' (a negative or infinite measure).
    NULL or NaN measures and code 0 are not errors.
    """
    cell = F.col("GridID")
    t = F.col("TimeInterval")
    code = F.col("countrycode")
    bad_cell = cell.isNull() | (cell < 1) | (cell > MAX_CELL)
    bad_time = (
        t.isNull()
        | (F.pmod(t, F.lit(INTERVAL_MS)) != 0)
        | (t < F.lit(MIN_INTERVAL_MS))
        | (t > epoch_ms("received_at"))
    )
    bad_code = code.isNull() | (code < 0)
    bad_measure = F.lit(False)
    for m in MEASURES:
        c = F.col(m)
        bad_measure = bad_measure | F.coalesce((c < 0) | (c == F.lit(float("inf"))), F.lit(False))
    return (
        F.when(bad_cell, "bad_cell")
        .when(bad_time, "bad_time")
        .when(bad_code, "bad_code")
        .when(bad_measure, "bad_measure")
    )


def with_reason(raw: DataFrame) -> DataFrame:
    """All raw columns plus ``reason`` (NULL for valid rows)."""
    return raw.select(*ACTIVITY_COLUMNS, violation().alias("reason"))


def activity_quarantine(raw: DataFrame) -> DataFrame:
    """Rows that break a rule, with the first broken rule as ``reason``."""
    return with_reason(raw).where(F.col("reason").isNotNull())


def valid_activity(raw: DataFrame) -> DataFrame:
    """Rows that break no rule, unchanged."""
    return with_reason(raw).where(F.col("reason").isNull()).drop("reason")


def version_order() -> Column:
    """Sort key of the versions of one record; the greatest is current.

    Latest ``received_at``, then greatest ``file_name``, then the measures
    internet, smsin, smsout, callin, callout. Struct comparison puts NULL
    lowest and NaN highest, as the rule requires.
    """
    return F.struct(
        "received_at", "file_name", "internet", "smsin", "smsout", "callin", "callout"
    )


def activity_latest(raw: DataFrame) -> DataFrame:
    """One current version per record (GridID, TimeInterval, countrycode; NULL
    codes grouped together), returned unchanged.

    A ``max`` of a struct is a mergeable aggregate, so duplicates collapse in
    the map-side partial aggregation and a hot record never gathers its rows
    in one task. Re-applying it to its own output, or to any regrouping of
    the input, gives the same table.
    """
    best = raw.groupBy(*RECORD).agg(F.max(version_order()).alias("best"))  # with its record, the whole row
    return best.select(*RECORD, "best.*").select(*ACTIVITY_COLUMNS)


def delivered_versions(raw: DataFrame) -> DataFrame:
    """One row per record and file that delivered it: the version that counts.

    Like :func:`activity_latest` a mergeable maximum: applied again, or to parts
    of the feed first, it gives the same rows.
    """
    measures = F.struct("internet", "smsin", "smsout", "callin", "callout")
    best = raw.groupBy(*RECORD, "received_at", "file_name").agg(F.max(measures).alias("best"))
    return best.select(*RECORD, "received_at", "file_name", "best.*").select(*ACTIVITY_COLUMNS)


def by_record(raw: DataFrame) -> DataFrame:
    """The rows with all versions of a record in one partition.

    Steps that group by record, or by record and more, then move no rows again.
    """
    return raw.repartition(*RECORD)


def version_periods(raw: DataFrame) -> DataFrame:
    """From when to when each version of a record was current.

    The current version at an instant is the one that :func:`activity_latest`
    chooses among the rows received until then. A period ends when other measures
    become current, so a resend without changes starts none. ``valid_to`` is NULL
    in a record's last period.
    """
    versions = Window.partitionBy(*RECORD).orderBy("received_at", "file_name")
    following = F.lead("received_at").over(versions)
    rows = delivered_versions(by_record(raw)).withColumn("_next", following)
    rows = rows.where(F.col("_next").isNull() | (F.col("_next") != F.col("received_at")))
    rows = rows.withColumn("_before", F.lag(F.struct(*MEASURES)).over(versions))
    rows = rows.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*MEASURES)))
    return rows.select(*RECORD, *MEASURES, F.col("received_at").alias("valid_from"), following.alias("valid_to"))


def usage_revisions(raw: DataFrame) -> DataFrame:
    """What reports about each local day showed, on every day that rows for it came in.

    Of each record only the change that a delivery day brought to its figures is
    kept; summed by day, and then over the days before, these give the figures.
    """
    rows = delivered_versions(by_record(valid_activity(raw))).withColumn("known_on", local_date(epoch_ms("received_at")))
    versions = Window.partitionBy(*RECORD).orderBy("received_at", "file_name")
    rows = rows.withColumn("_next", F.lead("known_on").over(versions))
    rows = fill_measures(rows.where(F.col("_next").isNull() | (F.col("_next") != F.col("known_on"))))
    figures = {
        "records": F.lit(1), "internet": F.col("internet"),
        "sms_call": F.col("smsin") + F.col("smsout") + F.col("callin") + F.col("callout"),
    }
    rows = rows.select(*RECORD, "received_at", "file_name", "known_on", *(c.alias(name) for name, c in figures.items()))
    change = [(F.col(name) - F.coalesce(F.lag(name).over(versions), F.lit(0))).alias(name) for name in figures]
    rows = rows.select(local_date("TimeInterval").alias("day"), "known_on", *change)
    daily = rows.groupBy("day", "known_on").agg(*(F.sum(name).alias(name) for name in figures))
    so_far = Window.partitionBy("day").orderBy("known_on")
    return daily.select("day", "known_on", *(F.sum(name).over(so_far).alias(name) for name in figures))


def clean_bronze(raw: DataFrame) -> DataFrame:
    """Valid rows only, one current version per record, then imputation and
    filling as in bronze. An imputed code may then equal a reported one on
    the same cell and interval; both rows stay."""
    return build_bronze(activity_latest(valid_activity(raw)))


def duplicate_activity_keys(raw: DataFrame) -> DataFrame:
    """Records delivered on more than one row: copies, distinct measure
    versions (NULLs equal, NaNs equal) and distinct files.

    A record is delivered a handful of times, so its versions and files are
    gathered as small sets in one pass.
    """
    return (
        raw.groupBy(*RECORD)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set(F.struct(*MEASURES))).cast("bigint").alias("versions"),
            F.size(F.collect_set("file_name")).cast("bigint").alias("files"),
        )
        .where(F.col("copies") > 1)
    )


def late_activity_rows(raw: DataFrame, allowed_lag_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Rows received more than ``allowed_lag_hours`` after their interval ended."""
    lag = (epoch_ms("received_at") - (F.col("TimeInterval") + F.lit(INTERVAL_MS))) / F.lit(float(HOUR_MS))
    return raw.select(*ACTIVITY_COLUMNS, lag.alias("lag_hours")).where(F.col("lag_hours") > allowed_lag_hours)


def delivery_file_summary(raw: DataFrame) -> DataFrame:
    """Ingest audit: one row per delivered file.

    Aggregated by (file, cell) first, so the distinct cell count is a plain
    count at the second level and no row-expanding rewrite is needed.
    """
    code = F.col("countrycode")
    per_cell = raw.groupBy("file_name", "GridID").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.min("TimeInterval").alias("first_interval"),
        F.max("TimeInterval").alias("last_interval"),
        F.count_if(code.isNull()).alias("null_code_rows"),
        F.count_if(code == 0).alias("unknown_code_rows"),
    )
    return per_cell.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.sum("rows").alias("rows"),
        F.min("first_interval").alias("first_interval"),
        F.max("last_interval").alias("last_interval"),
        F.count("GridID").alias("cells"),
        F.sum("null_code_rows").alias("null_code_rows"),
        F.sum("unknown_code_rows").alias("unknown_code_rows"),
    )
