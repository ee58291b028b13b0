"""Streams over a landing folder filled in two steps with a restart between
them end in exactly the rows of their batch counterparts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridpulse.functions.times import HOUR_MS
from gridpulse.operators import bronze as bz
from gridpulse.operators import gold, quality
from gridpulse.plans.versions import compact_latest, merge_latest, read_latest
from gridpulse.operators.sql_reference import HOURLY_CELL_INTERNET
from gridpulse.schemas import ACTIVITY_SCHEMA
from gridpulse.sources.tables import read_table
from gridpulse.streaming import loads, totals, windows
from gridpulse.streaming.sources import activity_stream

from compare import assert_same_rows


def _rows(df):
    def norm(v):
        if v is None:
            return "<null>"
        if isinstance(v, float):
            return "nan" if v != v else round(v, 9)
        return v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def feed(spark, tiny_dir):
    raw = read_table(spark, tiny_dir, "activity")
    stamps = sorted(r[0] for r in raw.select(F.unix_micros("received_at")).distinct().collect())
    cuts = [stamps[len(stamps) // 3], stamps[2 * len(stamps) // 3]]
    us = F.unix_micros("received_at")
    parts = [raw.where(us < cuts[0]), raw.where((us >= cuts[0]) & (us < cuts[1])), raw.where(us >= cuts[1])]
    return raw, parts


def _run_twice(spark, parts, root, start):
    landing = os.path.join(root, "landing")
    for i, part in enumerate(parts):
        part.repartition(1).write.mode("append").parquet(landing)
        if i in (1, len(parts) - 1):
            for q in start(activity_stream(spark, landing, 1)):
                q.awaitTermination()
                assert q.exception() is None


def test_bronze_stream(spark, feed, scratch):
    raw, parts = feed
    out = os.path.join(scratch, "bronze")
    _run_twice(spark, parts, scratch, lambda s: [loads.start_bronze_stream(s, out, os.path.join(scratch, "ck"))])
    assert _rows(spark.read.parquet(out)) == _rows(bz.build_bronze(raw))


def test_quarantine_stream(spark, feed, scratch):
    raw, parts = feed
    qp, vp = os.path.join(scratch, "q"), os.path.join(scratch, "v")
    _run_twice(spark, parts, scratch, lambda s: [loads.start_quarantine_stream(s, qp, vp, os.path.join(scratch, "ck"))])
    assert _rows(loads.read_quarantine(spark, qp)) == _rows(quality.activity_quarantine(raw))
    assert loads.read_valid(spark, vp).count() + loads.read_quarantine(spark, qp).count() == raw.count()


def test_latest_stream(spark, feed, scratch):
    raw, parts = feed
    path = os.path.join(scratch, "latest")
    _run_twice(spark, parts, scratch, lambda s: [loads.start_latest_stream(s, path, os.path.join(scratch, "ck"))])
    assert _rows(read_latest(spark, path)) == _rows(quality.activity_latest(raw))


def test_totals_stream(spark, feed, scratch, tiny_dir):
    raw, parts = feed
    names, codes = read_table(spark, tiny_dir, "name_pool"), read_table(spark, tiny_dir, "calling_codes")
    out = os.path.join(scratch, "totals")
    _run_twice(
        spark, parts, scratch,
        lambda s: [totals.start_tourist_totals_stream(s, names, codes, out, os.path.join(scratch, "ck"))],
    )
    usage = gold.tourist_usage(bz.build_bronze(raw), names, codes)
    assert _rows(totals.internet_per_tourist_view(spark, out)) == _rows(gold.internet_per_tourist(usage))
    assert _rows(totals.country_count_view(spark, out)) == _rows(gold.country_count(usage))
    assert _rows(totals.usage_percent_view(spark, out)) == _rows(gold.usage_percent_from_usage(usage))
    before = _rows(totals.read_tourist_totals(spark, out))
    totals.fold_tourist_totals(spark, out)
    assert _rows(totals.read_tourist_totals(spark, out)) == before


def test_hourly_windows_stream(spark, feed, scratch, tiny_dir):
    raw, parts = feed
    wp, lp = os.path.join(scratch, "w"), os.path.join(scratch, "late")
    _run_twice(
        spark, parts, scratch,
        lambda s: [windows.start_hourly_cell_internet(s, wp, lp, os.path.join(scratch, "ck"))],
    )
    rows = windows.with_deadline(bz.build_bronze(raw))
    late = F.unix_millis("received_at") > F.col("_deadline_ms")
    expected = (
        rows.where(~late)
        .groupBy("GridID", "window_start_ms")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("internet").alias("internet"))
        .select(
            "GridID",
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis(F.col("window_start_ms") + HOUR_MS).alias("window_end"),
            "records",
            "internet",
        )
    )
    got = windows.read_hourly_windows(spark, wp).drop("closed")
    assert _rows(got) == _rows(expected)
    assert_same_rows(got, tiny_dir, HOURLY_CELL_INTERNET)
    assert windows.read_late_rows(spark, lp).count() == rows.where(late).count()
    assert got.agg(F.sum("records")).first()[0] + windows.read_late_rows(spark, lp).count() == raw.count()
    closed = windows.read_hourly_windows(spark, wp, closed_only=True)
    assert closed.count() > 0


def _arriving(spark, rows):
    """Made-up feed rows (interval in hours, arrival in hours) of one cell."""
    hour = 490_000 * HOUR_MS
    full = [(1, hour + t * HOUR_MS, 39, None, None, None, None, 1.0, "f", hour + at * HOUR_MS) for t, at in rows]
    frame = spark.createDataFrame(full, "a int, b long, c int, d double, e double, f double, g double, h double, i string, j long")
    names = [c for c in ACTIVITY_SCHEMA.fieldNames() if c != "received_at"]
    return frame.toDF(*names, "ms").select(*names, F.timestamp_millis("ms").alias("received_at"))


def test_hourly_windows_count_every_row_once(spark, scratch):
    wp, lp = os.path.join(scratch, "w"), os.path.join(scratch, "late")

    def state():
        found = {r.window_start: (r.records, r.closed) for r in windows.read_hourly_windows(spark, wp).collect()}
        return [found[at] for at in sorted(found)], windows.read_late_rows(spark, lp).count()

    # Three batches whose rows arrived at the same moment, a replay of the last, and a row just in time.
    for batch_id, rows in ((0, [(0, 2)]), (1, [(0, 2)]), (2, [(0, 2)]), (2, [(0, 2)]), (3, [(0, 49)])):
        windows.count_batch(_arriving(spark, rows), batch_id, wp, lp, 48)
    assert state() == ([(4, False)], 0)
    # A later arrival closes the first window; then an older file turns up, with one row for each window.
    windows.count_batch(_arriving(spark, [(3, 50)]), 4, wp, lp, 48)
    windows.count_batch(_arriving(spark, [(0, 3), (3, 4)]), 5, wp, lp, 48)
    assert state() == ([(4, True), (2, False)], 1)


def test_new_checkpoint_keeps_the_current_versions(spark, feed, scratch):
    raw, parts = feed
    path = os.path.join(scratch, "latest")
    merge_latest(spark, parts[0], path)
    compact_latest(spark, path)
    for i, part in enumerate(parts[1:]):
        landing = os.path.join(scratch, f"landing{i}")
        part.write.parquet(landing)
        loads.start_latest_stream(activity_stream(spark, landing), path, os.path.join(scratch, f"ck{i}")).awaitTermination()
    assert _rows(read_latest(spark, path)) == _rows(quality.activity_latest(raw))


def test_csv_feed_stream(spark, scratch):
    from gridpulse.streaming.sources import feed_csv_stream

    landing = os.path.join(scratch, "landing", "cdr")
    os.makedirs(landing)
    header = "GridID,TimeInterval,countrycode,smsin,smsout,callin,callout,internet\n"
    # Made-up delivered files.
    for i, body in enumerate(["1,1760000400000,0,0.5,,,,NaN\n", "2,1760001000000,39,,,1.5,,3.0\n"]):
        with open(os.path.join(landing, f"activity_{i}.csv"), "w") as fh:
            fh.write(header + body)
    out = os.path.join(scratch, "bronze")
    stream = feed_csv_stream(spark, os.path.join(scratch, "landing"), 1)
    q = loads.start_bronze_stream(stream, out, os.path.join(scratch, "ck"))
    q.awaitTermination()
    assert q.exception() is None
    rows = sorted(spark.read.parquet(out).collect(), key=lambda r: r["GridID"])
    assert [r["file_name"] for r in rows] == ["cdr/activity_0.csv", "cdr/activity_1.csv"]
    assert rows[0]["countrycode"] in bz.IMPUTE_CODES and rows[0]["internet"] == 0.0
    assert rows[1]["callin"] == 1.5 and all(r["received_at"] is not None for r in rows)


def _drop_last_commit(checkpoint):
    """Make the last micro-batch look uncommitted, as after a crash between
    the sink's write and the checkpoint commit (files of this test only)."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


@pytest.mark.parametrize("kind", ["bronze", "quarantine", "totals"])
def test_replayed_batch_is_not_counted_twice(spark, feed, scratch, tiny_dir, kind):
    raw, parts = feed
    landing, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    names, codes = read_table(spark, tiny_dir, "name_pool"), read_table(spark, tiny_dir, "calling_codes")
    out = os.path.join(scratch, "out")

    def start():
        stream = activity_stream(spark, landing, 1)
        if kind == "bronze":
            return loads.start_bronze_stream(stream, out, ck)
        if kind == "quarantine":
            return loads.start_quarantine_stream(stream, out, os.path.join(scratch, "valid"), ck)
        return totals.start_tourist_totals_stream(stream, names, codes, out, ck)

    for part in parts:
        part.repartition(1).write.mode("append").parquet(landing)
    q = start()
    q.awaitTermination()
    last = _drop_last_commit(ck)
    q = start()
    q.awaitTermination()
    assert q.exception() is None
    # The batch ran again under the same id and was committed this time.
    assert os.path.exists(os.path.join(ck, "commits", str(last)))
    if kind == "bronze":
        assert _rows(spark.read.parquet(out)) == _rows(bz.build_bronze(raw))
    elif kind == "quarantine":
        assert _rows(loads.read_quarantine(spark, out)) == _rows(quality.activity_quarantine(raw))
    else:
        usage = gold.tourist_usage(bz.build_bronze(raw), names, codes)
        assert _rows(totals.internet_per_tourist_view(spark, out)) == _rows(gold.internet_per_tourist(usage))


def test_streaming_app_processes_landed_csv(spark, tiny_dir, scratch):
    from gridpulse.streaming import app

    landing = os.path.join(scratch, "landing", "cdr")
    os.makedirs(landing)
    # Made-up delivered file: one valid row, one with a negative measure.
    with open(os.path.join(landing, "activity_0.csv"), "w") as fh:
        fh.write("GridID,TimeInterval,countrycode,smsin,smsout,callin,callout,internet\n")
        fh.write("5,1760000400000,39,0.5,,,,2.0\n5,1760000400000,33,-1.0,,,,1.0\n")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    args = ["--landing", os.path.join(scratch, "landing"), "--tables", tiny_dir, "--output", out, "--checkpoints", ck]
    assert app.main([*args, "--available-now", "--state-partitions", "4"]) == 0
    assert spark.read.parquet(os.path.join(out, "bronze")).count() == 2
    assert loads.read_quarantine(spark, os.path.join(out, "quarantine")).first()["reason"] == "bad_measure"
    gold_rows = {r["GridID_countrycode"]: r for r in totals.internet_per_tourist_view(spark, os.path.join(out, "tourist_totals")).collect()}
    assert gold_rows["5_39"]["total_internet_usage"] == 2.0 and gold_rows["5_39"]["country"] == "Italy"
    # The file landed long after its interval, so both rows are late for the hourly windows.
    assert windows.read_hourly_windows(spark, os.path.join(out, "hourly")).count() == 0
    assert windows.read_late_rows(spark, os.path.join(out, "late")).count() == 2
