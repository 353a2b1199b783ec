"""Plan shape: built-in expressions only, no all-pairs joins, no single-task steps over
table rows, and scans that read only the columns a job uses."""

from __future__ import annotations

import re

import pytest

from marketlens import jobs
from marketlens.operators import marts

PURE_JOBS = [
    "mart_daily_metrics", "daily_metrics_with_searches", "dim_users", "dim_items", "fct_purchases",
    "fct_item_engagement", "mart_cohort_retention", "fct_user_engagement", "fct_conversion_funnel",
    "position_click_through", "notification_engagement", "top_search_queries", "unmatched_item_events",
    "impression_search_link", "dim_dates", "approx_daily_active_users", "approx_item_unique_viewers",
    "members_snapshot_scd2", "check_not_null", "check_unique", "check_accepted_values",
    "check_non_negative", "check_orphan_buyers", "check_purchase_amounts", "row_count_summary",
    "seller_daily_activity", "search_zero_result_rate", "seller_cohort_retention",
    "notification_conversion", "purchase_click_latency",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_has_no_slow_or_single_task_steps(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan, (name, word)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only pre-aggregated rows (one per task) may meet in one place
            assert "HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1], (name, lines[i + 1])


def test_daily_mart_scans_only_needed_columns(spark, sf001):
    plan = _plan(jobs.mart_daily_metrics(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "impressions" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "user_id" in schema and "impression_date" in schema
        assert "item_id" not in schema and "position" not in schema


@pytest.mark.parametrize("build", [
    lambda items, purchases, days: marts.mart_category_performance(items, purchases, days, jobs.RUN_TS),
    lambda items, purchases, days: marts.mart_seller_performance(items, purchases, days, jobs.AS_OF, jobs.RUN_TS),
], ids=["category", "seller"])
def test_marts_sum_item_days_before_they_join_listings(spark, sf001, build):
    days = jobs.fct_item_engagement(spark, sf001).localCheckpoint()
    mart = build(jobs.stg_items(spark, sf001), jobs.stg_purchases(spark, sf001), days)
    plan = mart._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[item_key#\d+\], \[item_key#\d+, sum\(impressions", plan)
