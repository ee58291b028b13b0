"""Laws of the jobs without an exact SQL statement, plan shapes, and
independence from the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridpulse import jobs


def test_approx_tourists_within_bound(spark, tiny_dir):
    exact = {r["country"]: r["count"] for r in jobs.country_count(spark, tiny_dir).collect()}
    est = {r["country"]: r["tourists_estimate"] for r in jobs.approx_tourists_per_country(spark, tiny_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] + 1 for c in exact)


def test_approx_codes_within_bound(spark, odd_dir):
    exact = {r["GridID"]: r["codes"] for r in jobs.cell_usage_totals(spark, odd_dir).collect()}
    est = {r["GridID"]: r["codes_estimate"] for r in jobs.approx_codes_per_cell(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[g] - exact[g]) <= 0.05 * exact[g] + 1 for g in exact)


def test_approx_quartiles_rank_error(spark, tiny_dir):
    usage = jobs.internet_per_tourist(spark, tiny_dir).collect()
    groups = {}
    for r in usage:
        groups.setdefault(r["country"], []).append(r["total_internet_usage"])
    for row in jobs.internet_distribution_approx(spark, tiny_dir).collect():
        values = sorted(groups[row["country"]])
        n = len(values)
        assert row["tourists"] == n
        for p, q in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            ks = [k for k, v in enumerate(values, start=1) if v == q]
            assert ks and min(abs(k - p * n) for k in ks) <= 0.01 * n + 1
        assert row["min"] <= row["q1"] <= row["median"] <= row["q3"] <= row["max"]


def test_usage_laws(spark, odd_dir):
    pct = {r["service"]: r for r in jobs.usage_percent(spark, odd_dir).collect()}
    adoption = jobs.country_service_adoption(spark, odd_dir).agg(
        F.sum("tourists"), F.sum("mobile_active"), F.sum("internet_active")
    ).first()
    assert adoption[0] == pct["mobile"]["total_users"] == pct["internet"]["total_users"]
    assert adoption[1] == pct["mobile"]["active_users"] and adoption[2] == pct["internet"]["active_users"]
    assert jobs.active_mobile_users(spark, odd_dir).count() == pct["mobile"]["active_users"]


BATCH_JOBS = [
    "bronze_activity", "tourist_country", "internet_per_tourist", "internet_detail", "tourist_per_record",
    "cell_usage_totals", "hourly_activity_by_country", "top_tourists_per_country", "activity_latest",
    "duplicate_activity_keys", "word_count", "approx_tourists_per_country",
    "feed_completeness", "tourist_visits", "cell_visitor_mix", "cell_hourly_rhythm",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_have_no_python_or_cartesian_nodes(spark, tiny_dir, name):
    plan = getattr(jobs, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_detail_rows_are_not_shuffled(spark, tiny_dir):
    df = jobs.internet_detail(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Every exchange feeds a broadcast lookup; the fact rows stay in their scan partitions.
    assert df.rdd.getNumPartitions() == spark.read.parquet(f"{tiny_dir}/activity.parquet").rdd.getNumPartitions()
    assert "BroadcastHashJoin" in plan


def test_projection_and_filter_reach_the_scan(spark, tiny_dir):
    plan = jobs.internet_usage(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<GridID:int,TimeInterval:bigint,countrycode:int,internet:double>" in plan
    plan = jobs.tourist_keys(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(GridID)]" in plan


@pytest.mark.parametrize("name", ["daily_usage_per_tourist", "hour_of_day_profile", "tourist_activity_span", "hourly_activity_by_country"])
def test_session_time_zone_does_not_matter(spark, tiny_dir, name):
    def rows():
        return sorted(map(str, getattr(jobs, name)(spark, tiny_dir).select(
            *[F.col(c).cast("long").alias(c) if t == "timestamp" else F.col(c) for c, t in getattr(jobs, name)(spark, tiny_dir).dtypes]
        ).collect()))

    base = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", ["internet_per_tourist", "tourist_country", "country_count"])
def test_gold_shuffles_facts_once(spark, tiny_dir, name):
    plan = getattr(jobs, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    fact_shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(GridID" in line]
    assert len(fact_shuffles) == 1


@pytest.mark.parametrize("name", ["internet_detail", "names_per_record", "tourist_per_record", "bronze_activity", "word_tokens"])
def test_per_row_tables_have_no_fact_shuffle(spark, tiny_dir, name):
    plan = getattr(jobs, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    # Only the small lookups may be exchanged (if at all); the fact rows are not.
    assert "Exchange hashpartitioning(GridID" not in plan and "RoundRobinPartitioning" not in plan
