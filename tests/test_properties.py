"""Properties on generated feed rows, checked against plain-Python versions.

The rows are made up for the test: small cells and intervals so keys repeat,
with NULL and NaN measures, code 0, NULL codes and repeated rows.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridpulse.operators import bronze as bz
from gridpulse.operators import gold
from gridpulse.schemas import ACTIVITY_SCHEMA, KEY
from gridpulse.sources.tables import read_table

measure = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=0, max_value=100, allow_nan=False))
feed_row = st.tuples(
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=0, max_value=5).map(lambda i: 1759270200000 + i * 600000),
    st.one_of(st.none(), st.sampled_from([0, 39, 33, 1246, 882, 999])),
    measure, measure, measure, measure, measure,
)
feeds = st.lists(feed_row, min_size=0, max_size=40).map(lambda rows: rows + rows[:3])

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@pytest.fixture(scope="module")
def lookups(spark, tiny_dir):
    return read_table(spark, tiny_dir, "name_pool"), read_table(spark, tiny_dir, "calling_codes")


def _frame(spark, rows, partitions):
    full = [r + ("f.csv", None) for r in rows]
    return spark.createDataFrame(full, ACTIVITY_SCHEMA).repartition(partitions)


def _clean(v):
    return 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else v


@SETTINGS
@given(rows=feeds, partitions=st.integers(min_value=1, max_value=5))
def test_gold_totals_match_python(spark, lookups, rows, partitions):
    names, codes = lookups
    bronze = bz.build_bronze(_frame(spark, rows, partitions))
    assert bronze.count() == len(rows)
    brows = bronze.collect()
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for r in brows:
        assert r["countrycode"] != 0
        if r["GridID"] is not None and r["countrycode"] is not None:
            e = expected[f"{r['GridID']}_{r['countrycode']}"]
            e[0] += 1
            e[1] += r["internet"]
            e[2] += r["smsin"] + r["smsout"] + r["callin"] + r["callout"]
    usage = gold.tourist_usage(bronze, names, codes)
    got = {r[KEY]: r for r in usage.collect()}
    assert set(got) == set(expected)
    for k, (n, internet, mobile) in expected.items():
        g = got[k]
        assert g["records"] == n
        assert g["total_internet_usage"] == pytest.approx(internet, abs=1e-9)
        assert g["total_sms_in"] + g["total_sms_out"] + g["total_call_in"] + g["total_call_out"] == pytest.approx(mobile, abs=1e-9)
    counts = gold.country_count(gold.internet_per_tourist(usage)).collect()
    assert sum(r["count"] for r in counts) == len(expected)
    for r in gold.usage_percent_from_usage(usage).collect():
        assert 0 <= r["active_users"] <= r["total_users"]
        assert r["percent"] is None or 0 <= r["percent"] <= 100


@SETTINGS
@given(rows=feeds)
def test_bronze_does_not_depend_on_partitioning(spark, rows):
    def rows_of(p):
        out = bz.build_bronze(_frame(spark, rows, p)).collect()
        return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r[:8]) for r in out), key=repr)

    assert rows_of(1) == rows_of(4)
    filled = [tuple(_clean(v) for v in r[3:8]) for r in rows]
    assert sorted(filled, key=repr) == sorted((tuple(r[3:8]) for r in bz.build_bronze(_frame(spark, rows, 2)).collect()), key=repr)


version_row = st.tuples(
    st.integers(min_value=1, max_value=2),
    st.sampled_from([1759270200000, 1759270800000]),
    st.one_of(st.none(), st.sampled_from([0, 39])),
    measure, measure, measure, measure, measure,
    st.sampled_from(["a.csv", "b_resend.csv", "c_fix.csv"]),
    st.integers(min_value=0, max_value=3),
)


def _order_key(r):
    # NULL lowest, NaN highest, as the current-version rule orders measures.
    def m(v):
        if v is None:
            return (0, 0.0)
        if isinstance(v, float) and math.isnan(v):
            return (2, 0.0)
        return (1, v)

    return (r[9], r[8], m(r[7]), m(r[3]), m(r[4]), m(r[5]), m(r[6]))


@SETTINGS
@given(rows=st.lists(version_row, min_size=1, max_size=30))
def test_latest_version_matches_python(spark, rows):
    import datetime as dt

    from gridpulse.operators.quality import activity_latest

    base = dt.datetime(2025, 10, 2)
    full = [r[:9] + (base + dt.timedelta(hours=r[9]),) for r in rows]
    df = spark.createDataFrame(full, ACTIVITY_SCHEMA)
    best = {}
    for r in rows:
        k = r[:3]
        if k not in best or _order_key(r) > _order_key(best[k]):
            best[k] = r
    got = {tuple(x[:3]): x for x in activity_latest(df).collect()}
    assert set(got) == set(best)
    for k, r in best.items():
        g = got[k]
        assert (g["file_name"], g["received_at"]) == (r[8], base + dt.timedelta(hours=r[9]))
        for i, c in enumerate(("smsin", "smsout", "callin", "callout", "internet"), start=3):
            assert repr(g[c]) == repr(r[i])
