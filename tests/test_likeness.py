"""Similar cells and countries that meet, against plain comparison of all; all rows are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridpulse.functions.times import HOUR_MS
from gridpulse.operators import likeness

START = 1_759_701_600_000  # Monday 2025-10-06 00:00 in Europe/Rome


def loads(spark, rows):
    return spark.createDataFrame(rows, "GridID int, TimeInterval long, internet double")


def test_similar_cells_match_comparing_all(spark):
    draw = random.Random(5)
    weeks = {cell: {draw.randrange(168): draw.uniform(1, 9) for _ in range(12)} for cell in range(1, 61)}
    weeks[61] = {hour: 7 * load for hour, load in weeks[60].items()}  # the same week, busier
    weeks[62] = dict(weeks[60])
    rows = [(cell, START + (168 * w + h) * HOUR_MS, x) for cell, week in weeks.items() for h, x in week.items() for w in (-1, 0, 1)]
    rows += [(5, START + h * HOUR_MS, 1e6) for h in weeks[5]][:1]  # an outlier in one of three weeks
    rows += [(99, START, 0.0)]  # never any load
    found = defaultdict(list)
    for r in likeness.similar_cells(loads(spark, rows)).orderBy("GridID", "rank").collect():
        found[r.GridID].append((r.rank, r.similar_cell, r.similarity))

    def cosine(a, b):
        dot = sum(x * b.get(h, 0) for h, x in a.items())
        return round(dot / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values())), 9)

    assert set(found) == set(weeks)
    for cell, week in weeks.items():
        alike = sorted((-cosine(week, other), o) for o, other in weeks.items() if o != cell)
        alike = [(o, -s) for s, o in alike if s < 0][:10]
        assert [r[0] for r in found[cell]] == list(range(1, len(alike) + 1))
        assert [r[1] for r in found[cell]] == [o for o, _ in alike]
        assert np.allclose([r[2] for r in found[cell]], [s for _, s in alike], atol=2e-9)


def test_weeks_follow_local_time(spark):
    winter = START + 21 * 24 * HOUR_MS + HOUR_MS  # the first Monday after clocks went back
    rows = loads(spark, [(1, START, 2.0), (1, winter, 4.0)])
    assert [(r.hours, r.loads) for r in likeness.typical_weeks(rows).collect()] == [([0], [3.0])]


def test_no_cells(spark):
    none = loads(spark, [])
    assert likeness.similar_cells(none).collect() == []
    assert likeness.similar_cells(loads(spark, [(4, START, 1.0)])).collect() == []


def test_pairs_of_sets():
    sets = pa.record_batch([pa.array([["x", "y"], ["y"], ["z", "y", "x"]])], ["countries"])
    rows = {(r["a"], r["b"]): r["n"] for batch in likeness.count_pairs(iter([sets])) for r in batch.to_pylist()}
    assert rows == {
        (None, None): 3, ("x", "x"): 2, ("x", "y"): 2, ("x", "z"): 1, ("y", "y"): 3, ("y", "z"): 1, ("z", "z"): 1,
    }


def test_countries_that_meet(spark):
    codes = spark.createDataFrame(
        [(39, "IT", "Italy", True), (33, "FR", "France", True), (49, "DE", "Germany", True), (883, "001", None, True)],
        "calling_code int, region string, country string, main_region boolean",
    )
    visits = [(1, 39), (1, 33), (1, 33), (2, 39), (2, 3906), (3, 49), (3, 883), (4, 33), (4, 39), (5, 883)]
    rows = spark.createDataFrame(visits, "GridID int, countrycode int").withColumn("TimeInterval", F.lit(START))
    found = likeness.countries_together(rows, codes).collect()
    # Italy in three cells, France in two, both in two; of four cells with a known country
    assert [tuple(r) for r in found] == [("France", "Italy", 2, 2, 3, 2 * 4 / 6)]
    assert likeness.countries_together(rows.where("false"), codes).collect() == []
