"""Operators on small hand-built rows, including odd ones."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from gridpulse.operators import bronze as bz
from gridpulse.operators import gold, tourists
from gridpulse.schemas import ACTIVITY_SCHEMA, FEED_SCHEMA, KEY
from gridpulse.sources.csv_files import read_csv, write_csv
from gridpulse.sources.tables import read_table

# Made-up feed rows of two cells: an unknown code, a French and a home SIM, missing measures.
HOUR = 1_760_000_400_000
SAMPLE = [
    (12, HOUR, 39, 2.0, None, 0.5, None, 10.0),
    (12, HOUR + 600_000, 39, 1.5, 4.0, None, None, 2.5),
    (12, HOUR + 600_000, 0, None, None, None, 3.0, None),
    (12, HOUR + 1_200_000, 0, 0.25, None, None, None, None),
    (40, HOUR, 33, None, None, None, None, 7.0),
    (40, HOUR, 39, None, None, None, None, None),
]


def _activity(spark, rows):
    full = [r + ("f.csv", None) for r in rows]
    return spark.createDataFrame(full, ACTIVITY_SCHEMA)


@pytest.fixture(scope="module")
def lookups(spark, tiny_dir):
    return read_table(spark, tiny_dir, "name_pool"), read_table(spark, tiny_dir, "calling_codes")


def test_sample_rows_gold_totals(spark, lookups):
    names, codes = lookups
    raw = _activity(spark, SAMPLE)
    bronze = bz.fill_measures(bz.impute_country_code(raw, codes=(48,), weights_bp=(10000,)))
    usage = {r[KEY]: r for r in gold.tourist_usage(bronze, names, codes).collect()}
    assert set(usage) == {"12_39", "12_48", "40_33", "40_39"}
    assert [usage[k]["country"] for k in ("12_39", "12_48", "40_33")] == ["Italy", "Poland", "France"]
    assert (usage["12_39"]["total_internet_usage"], usage["12_39"]["total_sms_in"]) == (12.5, 3.5)
    assert (usage["12_48"]["total_sms_in"], usage["12_48"]["total_call_out"]) == (0.25, 3.0)
    fan = {r[KEY]: r for r in gold.internet_per_tourist_fanout(gold.tourist_usage(bronze, names, codes)).collect()}
    assert fan["12_39"]["total_internet_usage"] == 25.0
    shares = gold.usage_percent_report(gold.usage_percent_from_usage(gold.key_totals(bronze))).collect()
    assert {r["service"]: r["percent_text"] for r in shares} == {"mobile": "50.00%", "internet": "50.00%"}


def test_join_usage_multiplies_repeated_tourist_rows(spark):
    tourist = spark.createDataFrame([("1_39", "a")] * 3, f"{KEY} string, first_name string")
    use = spark.createDataFrame([("1_39", 1.0), ("1_39", 2.0), ("9_9", 5.0)], f"{KEY} string, InternetCDR double")
    joined = gold.join_usage(tourist, use)
    assert joined.count() == 6
    assert joined.agg(F.sum("InternetCDR")).first()[0] == 9.0


def test_imputation_shares_and_type(spark):
    rows = spark.range(100_000).select(
        F.lit(1).cast("int").alias("GridID"),
        (F.col("id") * 600000).alias("TimeInterval"),
        F.lit(0).cast("int").alias("countrycode"),
    )
    out = bz.impute_country_code(rows)
    assert dict(out.dtypes)["countrycode"] == "int"
    shares = {r[0]: r[1] / 100_000 for r in out.groupBy("countrycode").count().collect()}
    for code, share in zip(bz.IMPUTE_CODES, (0.2, 0.32, 0.288, 0.1536, 0.0384)):
        assert abs(shares[code] - share) < 0.01


def test_null_code_and_cell_have_no_key(spark, lookups):
    names, codes = lookups
    raw = _activity(spark, [(None, 1760000400000, 39, 1.0, 1.0, 1.0, 1.0, 1.0), (1, 1760000400000, None, 1.0, 1.0, 1.0, 1.0, 1.0)])
    bronze = bz.build_bronze(raw)
    per_record = tourists.tourist_per_record(bronze, names, codes).collect()
    assert all(r[KEY] is None and r["country"] is None and r["first_name"] is None for r in per_record)
    assert gold.tourist_usage(bronze, names, codes).count() == 0


@pytest.mark.parametrize(
    "code,country",
    [(1246, "United States"), (7700, "Russia"), (3906, "Italy"), (3, None), (999, None), (882, None), (-5, None)],
)
def test_country_by_prefix(spark, lookups, code, country):
    _, codes = lookups
    df = spark.createDataFrame([(code,)], "countrycode int")
    got = tourists.with_country(df, codes, matched_col="m").first()
    assert got["country"] == country


def test_unknown_code_reasons(spark, lookups):
    _, codes = lookups
    bronze = bz.build_bronze(_activity(spark, [(1, 1760000400000, c, 1.0, 0.0, 0.0, 0.0, 0.0) for c in (3, 882, 999, 39)]))
    reasons = {r["countrycode"]: r["reason"] for r in tourists.unknown_calling_codes(bronze, codes).collect()}
    assert reasons == {3: "unassigned", 882: "non_geographic", 999: "unassigned"}


def test_fill_measures_nan_and_null(spark):
    raw = _activity(spark, [(1, 1760000400000, 39, float("nan"), None, 2.5, float("inf"), -1.0)])
    r = bz.fill_measures(raw).first()
    assert (r["smsin"], r["smsout"], r["callin"], r["internet"]) == (0.0, 0.0, 2.5, -1.0)
    assert math.isinf(r["callout"])


def test_names_depend_only_on_key(spark, lookups):
    names, _ = lookups
    a = spark.createDataFrame([("1_39",), ("2_48",)], f"{KEY} string")
    b = spark.createDataFrame([("1_39",)] + [(f"{i}_1",) for i in range(50)], f"{KEY} string").repartition(7)
    na = {r[KEY]: (r["first_name"], r["last_name"]) for r in tourists.with_names(a, names).collect()}
    nb = {r[KEY]: (r["first_name"], r["last_name"]) for r in tourists.with_names(b, names).collect()}
    assert na["1_39"] == nb["1_39"] and None not in na["1_39"]


def test_names_memo_per_partition(spark, lookups):
    names, _ = lookups
    rows = [(7, HOUR + i * 600_000, 39, 0.0, 0.0, 0.0, 0.0, 1.0) for i in range(40)]
    bronze = bz.build_bronze(_activity(spark, rows)).repartition(8)
    out = tourists.names_per_partition(bronze, names)
    per_part = out.withColumn("p", F.spark_partition_id()).groupBy("p").agg(F.count_distinct("first_name", "last_name").alias("n"))
    assert all(r["n"] == 1 for r in per_part.collect())
    # Each partition names the key on its own, so the eight partitions do not all agree.
    assert out.select("first_name", "last_name").distinct().count() > 1


def test_empty_gold_gives_null_percent(spark, lookups):
    names, codes = lookups
    empty = gold.tourist_usage(bz.build_bronze(_activity(spark, [])), names, codes)
    rows = {r["service"]: r for r in gold.usage_percent_from_usage(empty).collect()}
    assert rows["mobile"]["total_users"] == 0 and rows["mobile"]["percent"] is None
    rep = {r["service"]: r["percent_text"] for r in gold.usage_percent_report(gold.usage_percent_from_usage(empty)).collect()}
    assert rep == {"mobile": None, "internet": None}


def test_csv_overwrite_and_header_check(spark, scratch):
    path = os.path.join(scratch, "t")
    write_csv(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    write_csv(spark.createDataFrame([(2, "b")], "x int, y string"), path)
    back = read_csv(spark, path, T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.StringType())]))
    assert [tuple(r) for r in back.collect()] == [(2, "b")]
    feed = os.path.join(scratch, "feed.csv")
    with open(feed, "w") as fh:
        # A made-up feed file whose header has two columns swapped.
        fh.write("TimeInterval,GridID,countrycode,smsin,smsout,callin,callout,internet\n1760000400000,1,39,,,,,1.0\n")
    with pytest.raises(Exception):
        read_csv(spark, feed, FEED_SCHEMA).collect()


def test_sample_is_partition_independent(spark, tiny_dir):
    raw = read_table(spark, tiny_dir, "activity")
    a = sorted(map(tuple, bz.sample_activity(raw).select("GridID", "TimeInterval", "countrycode").collect()))
    b = sorted(map(tuple, bz.sample_activity(raw.repartition(13)).select("GridID", "TimeInterval", "countrycode").collect()))
    assert a == b and 0 < len(a) < raw.count() * 0.05


def test_local_day_intervals_follow_daylight_saving(spark):
    from gridpulse.functions.times import local_day_intervals

    days = spark.createDataFrame([("2025-03-30",), ("2025-10-01",), ("2025-10-26",)], "d string")
    got = [r[0] for r in days.select(local_day_intervals(F.to_date("d"))).collect()]
    assert got == [138, 144, 150]


def test_flatten_and_rename(spark):
    from gridpulse.operators.columns import flatten_struct, rename_columns

    df = spark.createDataFrame([(1, ("Ann", "Lee"))], "k int, s struct<first_name:string,last_name:string>")
    flat = flatten_struct(df, "s", keep=["k", "first_name"])
    assert flat.columns == ["k", "first_name"] and flat.first()["first_name"] == "Ann"
    renamed = rename_columns(df.groupBy("k").agg(F.count("*")), {"count(1)": "total", "absent": "x"})
    assert renamed.columns == ["k", "total"]


def test_unknown_code_can_fail_the_job(spark, lookups):
    _, codes = lookups
    ok = spark.createDataFrame([(39,), (None,)], "countrycode int")
    assert [r["country"] for r in tourists.with_country(ok, codes, on_unknown="error").collect()] == ["Italy", None]
    bad = spark.createDataFrame([(999,)], "countrycode int")
    with pytest.raises(Exception):
        tourists.with_country(bad, codes, on_unknown="error").collect()


def test_rebalance_keeps_rows(spark, tiny_dir):
    from gridpulse.sources.csv_files import rebalance

    raw = read_table(spark, tiny_dir, "activity")
    spread = rebalance(raw, 10)
    assert spread.rdd.getNumPartitions() == 10 and spread.count() == raw.count()
    assert rebalance(raw, None) is raw


def test_usage_percent_over_two_tables(spark, lookups, tiny_dir):
    names, codes = lookups
    usage = gold.tourist_usage(bz.build_bronze(read_table(spark, tiny_dir, "activity")), names, codes)
    two = {r["service"]: tuple(r) for r in gold.usage_percent(gold.mobile_per_tourist(usage), gold.internet_per_tourist(usage)).collect()}
    one = {r["service"]: tuple(r) for r in gold.usage_percent_from_usage(usage).collect()}
    assert two == one


def test_tourist_visits_split_on_gaps(spark):
    from gridpulse.operators.analytics import tourist_visits

    day_ms = 86_400_000
    start = 1759269600000  # 2025-10-01 00:00 in Europe/Rome
    rows = [(3, start + d * day_ms + 600000 * i, 39, 0.0, 0.0, 0.0, 0.0, 0.0) for d in (0, 1, 3, 3) for i in range(2)]
    got = tourist_visits(bz.build_bronze(_activity(spark, rows))).orderBy("visit").collect()
    assert [(r["visit"], str(r["first_day"]), str(r["last_day"]), r["days"], r["records"]) for r in got] == [
        (1, "2025-10-01", "2025-10-02", 2, 4),
        (2, "2025-10-04", "2025-10-04", 1, 4),
    ]
