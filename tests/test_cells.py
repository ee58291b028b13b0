"""Cell reports on small hand-worked feeds; all rows are made up."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.functions.times import HOUR_MS
from gridpulse.operators import analytics, cells, presence, quality, zones
from gridpulse.schemas import ACTIVITY_SCHEMA

DAY = 24 * HOUR_MS
START = 1_759_701_600_000  # Monday 2025-10-06 00:00 in Europe/Rome


def feed(spark, rows, code=39, lag=DAY):
    """Rows of (cell, interval, internet), received ``lag`` after their interval."""
    full = [(cell, at, code, None, None, None, None, value, "f.csv", at + lag) for cell, at, value in rows]
    names = ACTIVITY_SCHEMA.fieldNames()
    frame = spark.createDataFrame(full, "a int, b long, c int, d double, e double, f double, g double, h double, i string, j long")
    return frame.toDF(*names[:-1], "ms").select(*names[:-1], F.timestamp_millis("ms").alias(names[-1]))


def test_rhythm_groups_follow_the_hours_not_the_amount(spark):
    rows = [
        (cell, START + ((cell % 5) * 4 + hour) * HOUR_MS, amount * (1 + hour))
        for cell in range(1, 26) for hour in (0, 1) for amount in (cell * 3.0,)
    ]
    rows += [(99, START, 0.0)]
    found = {r.GridID: r.cluster for r in cells.cell_rhythm_groups(feed(spark, rows)).collect()}
    assert set(found) == set(range(1, 26)) and set(found.values()) == set(range(5))
    assert len({(cell % 5, cluster) for cell, cluster in found.items()}) == 5
    jittered = feed(spark, [(c, t, v + 0.01 * c) for c, t, v in rows[:-1]])  # more profiles than groups
    found = {r.GridID: r.cluster for r in cells.cell_rhythm_groups(jittered).collect()}
    assert len({(cell % 5, cluster) for cell, cluster in found.items()}) == 5 == len(set(found.values()))
    assert cells.cell_rhythm_groups(feed(spark, rows).where("false")).count() == 0


def test_rhythm_groups_lie_nearest_to_their_own_centre(spark):
    draw = np.random.default_rng(3)
    rows = [(cell, START + h * HOUR_MS, float(x)) for cell in range(1, 80) for h, x in enumerate(draw.random(24) ** 4)]
    group = {r.GridID: r.cluster for r in cells.cell_rhythm_groups(feed(spark, rows)).collect()}
    shares = np.array([x for _, _, x in rows]).reshape(-1, 24)
    shares /= shares.sum(axis=1, keepdims=True)
    own = np.array([group[cell] for cell in range(1, 80)])
    centres = np.array([shares[own == k].mean(axis=0) for k in range(5)])
    away = np.sqrt(((shares[:, None] - centres) ** 2).sum(axis=2))
    assert (away[np.arange(79), own] <= 1.01 * away.min(axis=1)).all()


def test_forecast_uses_only_earlier_weeks(spark):
    rows = [(7, START + week * 7 * DAY + hour * HOUR_MS, 3.0 + hour) for week in range(5) for hour in (0, 30)]
    rows += [(7, START + 5 * 7 * DAY - HOUR_MS, 50.0), (8, START + 5 * 7 * DAY - HOUR_MS, 1.0)]
    found = cells.cell_internet_forecast(feed(spark, rows)).collect()
    assert len(found) == 168 and {r.GridID for r in found} == {7}
    busy = {r.actual: r.forecast for r in found if r.actual}
    assert busy == {3.0: pytest.approx(3.0), 33.0: pytest.approx(33.0), 50.0: 0.0}


def test_forecast_beats_the_week_before_and_ignores_a_stray_old_row(spark):
    draw = np.random.default_rng(4)  # made-up loads: a daily rhythm with noise, and now and then an event
    rows = []
    for cell in range(1, 9):
        for hour in range(5 * 168):
            load = cell * (2 + np.sin(hour * np.pi / 12)) * np.exp(draw.normal() * 0.5) * (20 if draw.random() < 0.01 else 1)
            rows.append((cell, START + hour * HOUR_MS, float(load)))
    found = {(r.GridID, r.hour_start): r for r in cells.cell_internet_forecast(feed(spark, rows)).collect()}
    actual = {(c, t): x for c, t, x in rows}
    error = naive = 0.0
    for r in found.values():
        before = actual[r.GridID, int(r.hour_start.timestamp() * 1000) - 7 * DAY]
        error += abs(math.log1p(r.forecast) - math.log1p(r.actual))
        naive += abs(math.log1p(before) - math.log1p(r.actual))
    assert len(found) == 8 * 168 and error < 0.9 * naive
    stray = rows + [(1, START - 900 * DAY, 7.0), (2, START - 20 * DAY, 7.0), (99, START - 900 * DAY, 7.0)]
    again = cells.cell_internet_forecast(feed(spark, stray)).where("GridID <> 99").collect()
    assert len(again) == len(found)
    assert all(r.forecast == pytest.approx(found[r.GridID, r.hour_start].forecast) for r in again)


def test_busy_hour_takes_the_earliest_of_equal_peaks(spark):
    rows = [(1, START, 2.0), (1, START + 600_000, 2.0), (1, START + 5 * HOUR_MS, 4.0), (1, START + DAY, 1.0)]
    (row,) = cells.cell_busy_hour(feed(spark, rows)).withColumn("ms", F.unix_millis("highest_peak_start")).collect()
    assert (row.days, row.mean_daily_peak, row.highest_peak, row.ms) == (2, 2.5, 4.0, START)


def test_outliers_are_reported_for_each_copy(spark):
    rows = [(1, START + i * 600_000, 1.0) for i in range(5)] + [(1, START + DAY, 101.0)] * 2 + [(2, START, 900.0)]
    found = cells.measure_outliers(feed(spark, rows, code=None)).collect()
    assert [(r.GridID, r.measure, r.value, r.usual_value) for r in found] == [(1, "internet", 101.0, 1.0)] * 2


def cheapest_split(levels):
    """All splits into runs of seven days or more, by cost, number of runs and first days."""
    n, noise = len(levels), sum((b - a) ** 2 for a, b in zip(levels, levels[1:])) / (len(levels) - 1) / 2
    found = []
    for count in range(n // 7):
        for cuts in itertools.combinations(range(7, n - 6), count):
            edges = [0, *cuts, n]
            runs = [levels[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, runs)) >= 7:
                cost = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) + 3 * noise * math.log(n) for r in runs)
                found.append((cost, len(runs), list(edges[:-1])))
    least = min(found)[0]
    return min((runs, first) for cost, runs, first in found if cost <= least + 1e-9)[1]


def test_level_runs_match_a_search_of_all_splits():
    draw = random.Random(8)
    for n in (13, 14, 15, 22, 30, 36):
        for _ in range(4):
            shift = [draw.choice((0, 0, 3)) * (i > n * draw.random()) for i in range(n)]
            levels = np.array([s + draw.choice((0.0, 0.5, draw.random())) for s in shift])
            assert cells.level_runs(levels) == (cheapest_split(levels.tolist()) if n >= 14 else [0])
    assert cells.level_runs(np.full(90, 2.5)) == [0]


def test_level_shifts_of_a_cell(spark):
    loads = {1: [2.0 + i % 2 for i in range(20)] + [200.0 + i % 2 for i in range(9)], 2: [5.0] * 40, 3: [1.0, 99.0] * 5}
    rows = [(cell, START + 12 * HOUR_MS + i * DAY, x) for cell, days in loads.items() for i, x in enumerate(days)]
    (row,) = cells.cell_level_shifts(feed(spark, rows)).collect()
    assert (row.GridID, str(row.shift_day), row.load_before) == (1, "2025-10-26", 2.5)
    assert row.load_after == pytest.approx(200 + 4 / 9)


def test_zones_match_a_walk_through_neighbours(spark):
    draw = random.Random(9)
    places = {(draw.randrange(1, 10_001), 0) for _ in range(40)} | {(c, 0) for c in (100, 101, 1, 102, 9999, 10_000)}
    for _ in range(500):  # grow around what is there, so that zones merge over time and space
        cell, hour = draw.choice(sorted(places))
        places.add((min(10_000, max(1, cell + draw.choice((-101, -100, -2, -1, 1, 99, 100, 200)))), hour + draw.choice((-2, -1, 0, 1))))

    def near(a, b):
        (ya, xa), (yb, xb) = divmod(a[0] - 1, 100), divmod(b[0] - 1, 100)
        return max(abs(ya - yb), abs(xa - xb), abs(a[1] - b[1])) <= 1

    left, expected = set(places), []
    while left:
        zone, edge = set(), [left.pop()]
        while edge:
            at = edge.pop()
            zone.add(at)
            new = {p for p in left if near(at, p)}
            left -= new
            edge += new
        first = min(h for _, h in zone)
        expected.append((
            first, min(c for c, h in zone if h == first), max(h for _, h in zone), len({c for c, _ in zone}), len(zone),
            sum(c for c, _ in zone), 2.0 * len(zone),
        ))
    frame = spark.createDataFrame([(c, START + h * HOUR_MS, float(c), 2.0) for c, h in places], "GridID int, ms long, load double, usual_load double")
    found = zones.hot_zones(frame.withColumn("hour_start", F.timestamp_millis("ms"))).withColumns(
        {c: ((F.unix_millis(c) - START) / HOUR_MS).cast("int") for c in ("first_hour", "last_hour")}
    )
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) and len(expected) > 5
    assert zones.hot_zones(frame.withColumn("hour_start", F.timestamp_millis("ms")).where("false")).count() == 0


def test_gaps_of_a_cell(spark):
    step = 600_000
    late = 3 * DAY + 143 * step
    rows = [(1, START, 1.0), (1, START + step, 1.0), (1, START + 3 * step, None), (2, START + late, 0.0), (3, START + late - step, 0.0)]
    found = presence.feed_gaps(feed(spark, rows + rows)).withColumn("ms", F.unix_millis("gap_start") - START)
    assert sorted((r.GridID, r.ms // step, r.intervals, r.ongoing) for r in found.collect()) == [
        (1, 2, 1, False), (1, 4, late // step - 3, True), (3, late // step, 1, True),
    ]


def test_delivery_audits(spark):
    late = feed(spark, [(1, START, 1.0)], lag=30 * HOUR_MS + 600_001).unionByName(feed(spark, [(2, START, 1.0)], code=0))
    assert [r.GridID for r in quality.late_activity_rows(late).collect()] == [1]
    (row,) = quality.delivery_file_summary(late).collect()
    assert (row.rows, row.cells, row.unknown_code_rows, row.null_code_rows) == (2, 2, 1, 0)
    (row,) = analytics.feed_completeness(feed(spark, [(1, START + i * 600_000, 1.0) for i in (0, 0, 5)])).collect()
    assert (row.intervals, row.expected_intervals, row.missing_intervals) == (2, 144, 142)


def test_plans_shuffle_rows_once(spark, tiny_dir):
    from gridpulse import jobs

    for job in (jobs.activity_latest, jobs.duplicate_activity_keys):
        plan = job(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Expand" not in plan and plan.count("Exchange hashpartitioning") == 1
