"""The version table: periods, past states and withdrawn files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridpulse.operators.quality import activity_latest, usage_revisions, version_periods
from gridpulse.operators.sql_reference import LATEST_WITHOUT_FIXES, RECORD_HISTORY
from gridpulse.plans import versions
from gridpulse.schemas import ACTIVITY_SCHEMA
from gridpulse.sources.tables import read_table

from compare import assert_same_rows

T0 = dt.datetime(2025, 10, 2, 3, tzinfo=dt.timezone.utc)


def rows(spark, *given):
    """Made-up rows of one cell: interval, internet, file, days until the file arrived."""
    full = [(1, at, None, None, None, None, None, value, name, T0 + dt.timedelta(days=day)) for at, value, name, day in given]
    return spark.createDataFrame(full, ACTIVITY_SCHEMA)


def merged(spark, raw, path, order):
    """Merge the files in this order of their hashes, with a compaction in the middle."""
    for i, part in enumerate(order):
        versions.merge_latest(spark, raw.where(F.pmod(F.xxhash64("file_name"), F.lit(3)) == part), path)
        if i == 1:
            versions.compact_latest(spark, path)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 2)])
def test_history_matches_sql_in_any_order(spark, odd_dir, scratch, order):
    path = os.path.join(scratch, "table")
    merged(spark, read_table(spark, odd_dir, "activity"), path, order)
    history = versions.read_history(spark, path)
    assert_same_rows(history, odd_dir, RECORD_HISTORY)
    assert history.where("valid_from >= valid_to").isEmpty()


def test_periods_of_a_record(spark, scratch):
    nan = float("nan")
    raw = rows(
        spark, (0, 1.0, "a", 0), (0, 1.0, "b_resend", 1), (0, 2.0, "c_fix", 2), (0, 3.0, "d_fix", 2), (0, 1.0, "e", 3),
        (1, None, "a", 0), (1, nan, "b", 1), (1, nan, "c", 2),
    )
    versions.merge_latest(spark, raw, scratch + "/t")
    found = versions.read_history(spark, scratch + "/t").orderBy("TimeInterval", "valid_from")
    days = [(r.TimeInterval, repr(r.internet), r.a, r.b) for r in found.select(
        "*", F.date_diff("valid_from", F.lit(T0)).alias("a"), F.date_diff("valid_to", F.lit(T0)).alias("b")).collect()]
    assert days == [(0, "1.0", 0, 2), (0, "3.0", 2, 3), (0, "1.0", 3, None), (1, "None", 0, 1), (1, "nan", 1, None)]
    for day, value in ((0, 1.0), (1, 1.0), (2, 3.0), (5, 1.0)):
        past = versions.read_as_of(spark, scratch + "/t", T0 + dt.timedelta(days=day)).where("TimeInterval = 0")
        assert [r.internet for r in past.collect()] == [value]
    assert versions.read_as_of(spark, scratch + "/t", T0 - dt.timedelta(days=1)).isEmpty()


@pytest.mark.parametrize("together", [True, False])
def test_withdrawn_files_leave_no_trace(spark, odd_dir, scratch, together):
    path = os.path.join(scratch, "table")
    raw = read_table(spark, odd_dir, "activity")
    merged(spark, raw, path, (1, 0, 2))
    fixes = [r.file_name for r in raw.where("file_name like '%\\_fix.csv'").select("file_name").distinct().collect()]
    assert len(fixes) > 1
    for part in [fixes] if together else [fixes[:1], fixes[1:], fixes[:1]]:
        versions.withdraw_files(spark, path, part)
    assert_same_rows(versions.read_latest(spark, path), odd_dir, LATEST_WITHOUT_FIXES)
    versions.compact_latest(spark, path)
    versions.merge_latest(spark, raw, path)  # late repeats of all files, withdrawn ones among them
    assert_same_rows(versions.read_latest(spark, path), odd_dir, LATEST_WITHOUT_FIXES)


def test_later_merges_work_after_a_withdrawal(spark, scratch):
    path = scratch + "/t"
    first, second = rows(spark, (0, 1.0, "a", 0), (0, 9.0, "bad", 1)), rows(spark, (0, 2.0, "c", 2), (1, 5.0, "c", 2))
    versions.merge_latest(spark, first, path)
    versions.compact_latest(spark, path)
    versions.withdraw_files(spark, path, ["bad", "unknown"])
    assert [r.internet for r in versions.read_latest(spark, path).collect()] == [1.0]
    versions.merge_latest(spark, second, path)
    assert sorted(r.internet for r in versions.read_latest(spark, path).collect()) == [2.0, 5.0]
    assert versions.read_latest(spark, path).count() == activity_latest(first.unionByName(second)).count()


@pytest.mark.parametrize("report", [version_periods, usage_revisions])
def test_versions_are_dealt_by_record_once(spark, report):
    plan = report(rows(spark, (0, 1.0, "a", 0), (0, 2.0, "b", 1)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(GridID") == 1
