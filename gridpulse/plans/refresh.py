"""The daily full recompute: every bronze, silver and gold table from the raw
feed in one Spark application, replacing the previous run's output.

Bronze is written once and read back, which cuts the lineage and lets every
later table start from stored, already-imputed rows. Bronze is aggregated by
key once; the stored per-key table feeds the names, tourist and gold tables. Every write
overwrites its own folder, so a rerun after a failed or stopped run leaves
the same tables as one clean run.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import bronze as bz
from gridpulse.operators import gold, quality, text, tourists, usage
from gridpulse.schemas import ACTIVITY_SCHEMA, KEY
from gridpulse.session import work_dir
from gridpulse.sources.tables import read_table

# Output tables, in build order, with their layer folder.
LAYERS = (
    ("bronze_activity", "bronze"),
    ("tourist_names", "bronze"),
    ("tourist_country", "silver"),
    ("internet_usage", "silver"),
    ("mobile_usage", "silver"),
    ("internet_per_tourist", "gold"),
    ("mobile_per_tourist", "gold"),
    ("country_count", "gold"),
    ("usage_percent", "gold"),
)


def layer_path(output_root: str, table: str) -> str:
    layer = dict(LAYERS).get(table, "work")
    return f"{output_root.rstrip('/')}/{layer}/{table}"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def build_layers(
    spark: SparkSession,
    raw: DataFrame,
    name_pool: DataFrame,
    calling_codes: DataFrame,
    output_root: str,
    distinct_tourists: bool = True,
) -> dict[str, str]:
    """Write every layer table below ``output_root``; return table -> path.

    With ``distinct_tourists=False`` the names and tourist tables keep one
    row per bronze row, and the gold totals are the fan-out figures such a
    per-record tourist table gives (each key's totals times its row count).
    """
    paths = {t: layer_path(output_root, t) for t, _ in LAYERS}
    _write(bz.build_bronze(raw), paths["bronze_activity"])
    bronze = spark.read.schema(ACTIVITY_SCHEMA).parquet(paths["bronze_activity"])

    _write(usage.internet_usage(bronze), paths["internet_usage"])
    _write(usage.mobile_usage(bronze), paths["mobile_usage"])

    # One aggregation of bronze by key; the tourist and gold tables all
    # derive from this stored per-key table.
    per_key_path = layer_path(output_root, "tourist_usage")
    _write(gold.tourist_usage(bronze, name_pool, calling_codes), per_key_path)
    per_key = spark.read.parquet(per_key_path)
    if distinct_tourists:
        _write(per_key.select(KEY, "first_name", "last_name"), paths["tourist_names"])
        _write(per_key.select(KEY, "first_name", "last_name", "country"), paths["tourist_country"])
    else:
        _write(tourists.names_per_record(bronze, name_pool), paths["tourist_names"])
        _write(tourists.tourist_per_record(bronze, name_pool, calling_codes), paths["tourist_country"])
    if distinct_tourists:
        _write(gold.internet_per_tourist(per_key), paths["internet_per_tourist"])
        _write(gold.mobile_per_tourist(per_key), paths["mobile_per_tourist"])
    else:
        _write(gold.internet_per_tourist_fanout(per_key), paths["internet_per_tourist"])
        _write(gold.mobile_per_tourist_fanout(per_key), paths["mobile_per_tourist"])
    internet_gold = spark.read.parquet(paths["internet_per_tourist"])
    _write(gold.country_count(internet_gold), paths["country_count"])
    _write(gold.usage_percent_from_usage(per_key), paths["usage_percent"])
    return paths


def build_clean_layers(spark: SparkSession, raw: DataFrame, output_root: str) -> dict[str, str]:
    """Write the quarantine table (bad rows with their reason) and the clean
    bronze table (valid rows, one current version per record, imputed and
    filled), each replacing its earlier run; return table -> path. The rules are
    cheap, so the feed is read twice rather than stored once more.
    """
    root = output_root.rstrip("/")
    paths = {
        "activity_quarantine": f"{root}/bronze/activity_quarantine",
        "bronze_activity_clean": f"{root}/bronze/bronze_activity_clean",
    }
    _write(quality.activity_quarantine(raw), paths["activity_quarantine"])
    _write(quality.clean_bronze(raw), paths["bronze_activity_clean"])
    return paths


def build_detail_layers(
    spark: SparkSession, bronze: DataFrame, name_pool: DataFrame, calling_codes: DataFrame, output_root: str
) -> dict[str, str]:
    """Write the per-interval gold detail tables; return table -> path."""
    root = output_root.rstrip("/")
    paths = {"internet_detail": f"{root}/gold/internet_detail", "mobile_detail": f"{root}/gold/mobile_detail"}
    _write(usage.internet_detail(bronze, name_pool, calling_codes), paths["internet_detail"])
    _write(usage.mobile_detail(bronze, name_pool, calling_codes), paths["mobile_detail"])
    return paths


def refresh(
    spark: SparkSession,
    raw: DataFrame,
    name_pool: DataFrame,
    calling_codes: DataFrame,
    documents: DataFrame,
    output_root: str,
    log=print,
    distinct_tourists: bool = True,
) -> DataFrame:
    """Health check, then rebuild all layers; returns (table_name, row_count).

    The word-count health check must complete first; if it fails the run
    stops before writing anything. The two usage percentages go to ``log``.
    """
    tokens = text.health_check(documents)
    log(f"health check passed: {tokens} tokens counted")
    paths = build_layers(spark, raw, name_pool, calling_codes, output_root, distinct_tourists)
    for line in gold.usage_percent_lines(spark.read.parquet(paths["usage_percent"])):
        log(line)
    counts = [(t, spark.read.parquet(paths[t]).count()) for t, _ in LAYERS]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def layer_summary(spark: SparkSession, output_root: str) -> DataFrame:
    """One row per written layer table: its rows and the sums of its internet
    and of its SMS and call columns, NULL where it has none; a quick check that
    every layer carries the same activity."""
    internet = {"internet", "InternetCDR", "total_internet_usage"}
    out = None
    for name, _ in LAYERS:
        table = spark.read.parquet(layer_path(output_root, name))
        sms_call = [c for c in table.columns if re.fullmatch(r"(total_)?(sms|call)_?(in|out)(CDR)?", c, re.I)]

        def total(columns: list[str]) -> Column:
            sums = [F.coalesce(F.sum(c), F.lit(0.0)) for c in columns]
            return sum(sums[1:], sums[0]) if sums else F.lit(None).cast("double")

        row = table.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            total([c for c in table.columns if c in internet]).alias("internet_total"),
            total(sms_call).alias("sms_call_total"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def daily_refresh(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Run :func:`refresh` on the tables of ``data_dir``; outputs go below
    ``output_root`` (by default a new folder below the checkpoint root)."""
    root = output_root or work_dir(spark, "daily_refresh")
    return refresh(
        spark,
        read_table(spark, data_dir, "activity"),
        read_table(spark, data_dir, "name_pool"),
        read_table(spark, data_dir, "calling_codes"),
        read_table(spark, data_dir, "documents"),
        root,
    )
