"""Ranks against counting for every row how many others are smaller; all rows are made up."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from gridpulse import jobs
from gridpulse.operators.ranks import ranked


def test_ranks_match_counting(spark):
    draw = random.Random(3)
    values = [0.0] * 150 + [round(draw.expovariate(0.1), 1) for _ in range(300)] + [None, None, math.nan, -2.5, math.inf]
    rows = spark.createDataFrame(list(enumerate(values)), "rank_of int, v double").repartition(7)

    def order(v):
        return (0, 0.0) if v is None else (2, 0.0) if math.isnan(v) else (1, v)

    found = ranked(rows, "v").collect()
    assert sorted(r.rank_of for r in found) == list(range(len(values)))
    for r in found:
        own = order(values[r.rank_of])
        assert r.rank == 1 + sum(order(v) > own for v in values)
        assert math.isclose(r.share_below, sum(order(v) < own for v in values) / (len(values) - 1))


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(4.0,)], "v double")
    assert [(r.rank, r.share_below) for r in ranked(one, "v").collect()] == [(1, 0.0)]
    assert ranked(one.where("false"), "v").collect() == []


def test_every_tourist_key_has_its_rank(spark, odd_dir):
    found = jobs.tourist_percentile(spark, odd_dir)
    totals = jobs.internet_per_tourist(spark, odd_dir)
    assert found.count() == found.select("GridID_countrycode").distinct().count() == totals.count()
    best = found.where("rank = 1").agg(F.min("total_internet_usage")).first()[0]
    assert math.isclose(best, totals.agg(F.max("total_internet_usage")).first()[0])
