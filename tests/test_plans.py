"""Multi-step flows: refresh, export, incremental loads and merges."""

from __future__ import annotations

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from gridpulse import jobs
from gridpulse.operators import quality
from gridpulse.operators.bronze import build_bronze
from gridpulse.operators.sql_reference import LAYER_ROW_COUNTS
from gridpulse.plans import cli, versions
from gridpulse.plans.refresh import daily_refresh, layer_path, layer_summary, refresh
from gridpulse.schemas import ACTIVITY_COLUMNS, FEED_SCHEMA
from gridpulse.sources.csv_files import has_line_breaks, read_csv, read_feed_csv, write_csv, write_csv_files
from gridpulse.sources.tables import read_table

from compare import assert_same_rows


def _rows(df):
    def norm(v):
        if v is None:
            return "<null>"
        if isinstance(v, float):
            return "nan" if v != v else round(v, 9)
        return v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_daily_refresh_laws_and_rerun(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "layers")
    first = {r["table_name"]: r["row_count"] for r in daily_refresh(spark, tiny_dir, out).collect()}
    n = read_table(spark, tiny_dir, "activity").count()
    assert first["bronze_activity"] == first["internet_usage"] == first["mobile_usage"] == n
    assert first["tourist_names"] == first["tourist_country"] == first["internet_per_tourist"] == first["mobile_per_tourist"]
    assert first["usage_percent"] == 2
    second = {r["table_name"]: r["row_count"] for r in daily_refresh(spark, tiny_dir, out).collect()}
    assert first == second
    assert_same_rows(daily_refresh(spark, tiny_dir, out), tiny_dir, LAYER_ROW_COUNTS)
    gold_rows = spark.read.parquet(layer_path(out, "internet_per_tourist"))
    assert _rows(gold_rows) == _rows(jobs.internet_per_tourist(spark, tiny_dir).select(*gold_rows.columns))


def test_any_value_survives_csv(spark, scratch):
    texts = [None, "", " x ", 'a"b', '"', '""', "a,b", "line\nbreak", "cr\rx\r\n", "back\\", '\\"', "#x", "NaN", "null", "\t", "é", "'"]
    numbers = [None, float("nan"), float("inf"), -float("inf"), -0.0, 1e-300, 0.1, 123456789.123456789]
    times = [None, datetime.datetime(1999, 12, 31, 23, 59, 59, 999999), datetime.datetime(2025, 10, 26, 2, 30, 0, 1)]
    rows = [(i, t, numbers[i % 8], times[i % 3], u) for i, (t, u) in enumerate(zip(texts, reversed(texts)))]
    table = spark.createDataFrame(rows * 2, "i int, t string, d double, at timestamp, `u v` string")
    write_csv(table, scratch + "/any")
    assert _rows(read_csv(spark, scratch + "/any", table.schema)) == _rows(table)


def test_many_tasks_share_one_large_csv_file(spark, scratch):
    path = scratch + "/one file"
    table = spark.range(0, 60_000, 1, 6).selectExpr("id", "concat('key ', id, '\"') AS `a key`", "nullif(id % 7, 0) / 3 AS part")
    write_csv_files(table.limit(5), path, 4)
    write_csv_files(table, path, 1)
    assert sorted(os.listdir(scratch)) == ["one file"]
    assert len([name for name in os.listdir(path) if name.startswith("part-")]) == 1
    assert not has_line_breaks(table)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        back = read_csv(spark, path, table.schema, line_breaks=False)
        tasks = [r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(tasks) > 4 and max(tasks) < 20_000
    assert _rows(back) == _rows(table)


@pytest.mark.parametrize(("rows", "partitions"), [(0, 3), (3, 2), (12, 4), (1000, 7)])
def test_csv_rows_are_spread_over_all_files(spark, scratch, rows, partitions):
    table = spark.range(0, rows, 1, partitions).selectExpr("id", "concat('two\nlines ', id) AS text")
    write_csv_files(table, scratch + "/even", 10)
    back = read_csv(spark, scratch + "/even", table.schema, has_line_breaks(table))
    assert _rows(back) == _rows(table)
    counts = [r["count"] for r in back.groupBy("_metadata.file_name").count().collect()]
    assert len(counts) == min(rows, 10) and max(counts, default=0) - min(counts, default=0) <= partitions


def _deliver(raw, root):
    """Write rows as delivered CSV files, one per file_name."""
    for name, rows in raw.toPandas().groupby("file_name"):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        rows[FEED_SCHEMA.fieldNames()].astype({"countrycode": "Int64"}).to_csv(path, index=False)


def test_latest_merge_is_idempotent_and_order_free(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "activity")
    files = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    a, b = files[::2], files[1::2]
    p1, p2 = os.path.join(scratch, "l1"), os.path.join(scratch, "l2")
    for group in (a, b, a):
        versions.merge_latest(spark, raw.where(F.col("file_name").isin(group)), p1)
    for group in (b, a):
        versions.merge_latest(spark, raw.where(F.col("file_name").isin(group)), p2)
    expected = _rows(quality.activity_latest(raw))
    assert _rows(versions.read_latest(spark, p1)) == expected
    assert _rows(versions.read_latest(spark, p2)) == expected
    for _ in range(2):
        versions.compact_latest(spark, p1)
        assert _rows(versions.read_latest(spark, p1).select(*ACTIVITY_COLUMNS)) == expected
    assert len([name for name in os.listdir(p1) if name.startswith("base=")]) == 1


def test_merges_after_a_compaction_stay_visible(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "activity")
    path = os.path.join(scratch, "latest")
    parts = [raw.where(F.pmod(F.xxhash64("file_name"), F.lit(3)) == i) for i in range(3)]
    versions.merge_latest(spark, parts[0], path)
    versions.merge_latest(spark, parts[1], path, name="stream-0")
    versions.compact_latest(spark, path)
    versions.merge_latest(spark, parts[2], path, name="other-0")
    assert _rows(versions.read_latest(spark, path)) == _rows(quality.activity_latest(raw))


def test_clean_layers_written(spark, odd_dir, scratch):
    from gridpulse.plans.refresh import build_clean_layers

    raw = read_table(spark, odd_dir, "activity")
    paths = build_clean_layers(spark, raw, os.path.join(scratch, "out"))
    assert _rows(spark.read.parquet(paths["activity_quarantine"])) == _rows(quality.activity_quarantine(raw))
    assert _rows(spark.read.parquet(paths["bronze_activity_clean"])) == _rows(quality.clean_bronze(raw))


def test_cli_runs_refresh_and_detail(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "cli")
    assert cli.main(["--input", tiny_dir, "--output", out, "--with-detail"]) == 0
    detail = spark.read.parquet(os.path.join(out, "gold", "internet_detail"))
    assert detail.count() == jobs.internet_detail(spark, tiny_dir).count()


HEADER = "GridID,TimeInterval,countrycode,smsin,smsout,callin,callout,internet"


@pytest.mark.parametrize(
    "header",
    [f"{HEADER},extra", HEADER.removesuffix(",internet"), HEADER.replace("smsin,smsout", "smsout,smsin")],
    ids=["extra", "missing", "swapped"],
)
def test_feed_csv_header_is_checked(spark, scratch, header):
    folder = os.path.join(scratch, "feed")
    os.makedirs(os.path.join(folder, "cdr"))
    # Made-up delivered files: a good one with an unusual name, then one with a bad header.
    with open(os.path.join(folder, "cdr", "my file+1 50%.csv"), "w") as fh:
        fh.write(f"{HEADER}\n1,1760000400000,39,,NaN,0.5,,2.0\n")
    arrived = datetime.datetime(2025, 10, 9, 12)
    arrivals = spark.createDataFrame([("cdr/my file+1 50%.csv", arrived)], "file_name string, received_at timestamp")
    (row,) = read_feed_csv(spark, folder, arrivals).collect()
    assert (row["file_name"], row["received_at"], row["smsin"]) == ("cdr/my file+1 50%.csv", arrived, None)
    assert math.isnan(row["smsout"]) and row["internet"] == 2.0
    with pytest.raises(Exception, match="no arrival time"):
        read_feed_csv(spark, folder, arrivals.where("false")).count()
    with open(os.path.join(folder, "cdr", "b.csv"), "w") as fh:
        fh.write(f"{header}\n" + ",".join("1" * len(header.split(","))) + "\n")
    rows = read_feed_csv(spark, folder)
    for read in (rows, rows.select("GridID", "internet")):
        with pytest.raises(Exception, match="header"):
            read.count()


def test_refresh_from_csv_to_csv(spark, tiny_dir, scratch):
    raw = read_table(spark, tiny_dir, "activity").na.fill(0.0).where("countrycode is not null")
    _deliver(raw, os.path.join(scratch, "feed"))
    out = os.path.join(scratch, "out")
    args = ["--input", tiny_dir, "--output", out, "--feed", os.path.join(scratch, "feed"), "--per-record", "--export-csv"]
    assert cli.main(args) == 0
    summary = {r.table_name: r for r in layer_summary(spark, out).collect()}
    assert {summary[t].row_count for t in ("bronze_activity", "tourist_names", "tourist_country", "mobile_usage")} == {raw.count()}
    internet = raw.agg(F.sum("internet")).first()[0]
    assert summary["bronze_activity"].internet_total == pytest.approx(internet) == summary["internet_usage"].internet_total
    assert summary["country_count"].internet_total is None and summary["internet_usage"].sms_call_total is None
    for name in ("internet_per_tourist", "country_count"):
        table = spark.read.parquet(layer_path(out, name))
        assert _rows(read_csv(spark, os.path.join(out, "csv", name), table.schema)) == _rows(table)


def test_refresh_stops_when_the_health_check_fails(spark, tiny_dir, scratch):
    tables = [read_table(spark, tiny_dir, name) for name in ("activity", "name_pool", "calling_codes", "documents")]
    broken = tables[3].withColumn("text", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        refresh(spark, *tables[:3], broken, os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_layers_in_per_record_shape(spark, tiny_dir, scratch):
    from gridpulse.plans.refresh import build_layers

    raw = read_table(spark, tiny_dir, "activity")
    names, codes = read_table(spark, tiny_dir, "name_pool"), read_table(spark, tiny_dir, "calling_codes")
    paths = build_layers(spark, raw, names, codes, os.path.join(scratch, "per_record"), distinct_tourists=False)
    assert spark.read.parquet(paths["tourist_names"]).count() == raw.count()
    fan = spark.read.parquet(paths["internet_per_tourist"])
    assert _rows(fan) == _rows(jobs.internet_per_tourist_fanout(spark, tiny_dir).select(*fan.columns))


def test_work_dir_lives_below_the_checkpoint_root(spark):
    from gridpulse.session import checkpoint_root, work_dir

    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
    assert work_dir(spark, "x", fresh=False) == f"{root}/gridpulse/x"
