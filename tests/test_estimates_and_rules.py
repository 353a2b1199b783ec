"""Approximate counts within their bounds; the rule report on clean and planted data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens import jobs, rules
from marketlens.operators import analytics, quality


def test_approx_daily_active_users_within_five_percent(spark, odd):
    est = jobs.approx_daily_active_users(spark, odd)
    imp = spark.read.parquet(f"{odd}/impressions.parquet")
    exact = (imp.where("impression_date IS NOT NULL").groupBy(F.col("impression_date").alias("metric_date"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("users")))
    rows = est.join(exact, "metric_date", "full").collect()
    assert rows
    for r in rows:
        assert r["impressions"] == r["n"]
        assert abs(r["approx_active_users"] - r["users"]) <= 0.05 * r["users"]


def test_approx_item_viewers_bounds(spark, odd):
    est = jobs.approx_item_unique_viewers(spark, odd)
    stg = jobs.stg_impressions(spark, odd)
    exact = stg.groupBy("item_key").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u"))
    rows = est.join(exact, "item_key", "full").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r["total_views"] == r["n"]
        err = abs(r["approx_unique_viewers"] - r["u"])
        assert err <= (2 if r["u"] < 40 else 0.05 * r["u"])


def test_viewer_sketches_need_not_fit_in_memory(spark, sf001):
    plan = jobs.approx_item_unique_viewers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan  # falls back to sorting; plain hash aggregates hold full-size sketches


def test_approx_counts_ignore_null_users(spark):
    # made-up rows: one day whose users are all null, one with repeats
    df = spark.createDataFrame(
        [(1, None, dt.date(2025, 1, 1)), (2, None, dt.date(2025, 1, 1)),
         (3, 7, dt.date(2025, 1, 2)), (3, 7, dt.date(2025, 1, 2)), (4, 8, dt.date(2025, 1, 2))],
        "impression_id long, user_id long, impression_date date")
    out = {r["metric_date"]: r for r in analytics.approx_daily_active_users(df).collect()}
    assert out[dt.date(2025, 1, 1)]["approx_active_users"] == 0
    assert out[dt.date(2025, 1, 2)]["approx_active_users"] == 2
    assert out[dt.date(2025, 1, 2)]["impressions"] == 3


def test_rule_table_has_ninety_one_rules():
    kinds = [r.kind for r in rules.RULES]
    assert len(kinds) == 91
    assert kinds.count("not_null") == 57
    assert kinds.count("unique") == 14
    assert kinds.count("accepted_values") == 18
    assert kinds.count("relationships") == 1
    assert kinds.count("non_negative") == 1


def test_quality_report_counts_match_direct_checks(spark, odd):
    report = {(r["table_name"], r["column_name"], r["rule"]): r for r in jobs.quality_report(spark, odd).collect()}
    assert len(report) == 91
    assert all(r["passed"] == (r["failures"] == 0) for r in report.values())
    raw = spark.read.parquet(f"{odd}/listings.parquet")
    assert report[("items", "title", "not_null")]["failures"] == raw.where("title IS NULL").count()
    members = spark.read.parquet(f"{odd}/members.parquet")
    repeated = members.groupBy("user_id").count().where("count > 1").count()
    assert report[("users", "user_id", "unique")]["failures"] == repeated
    neg = jobs.stg_purchases(spark, odd).where("purchase_amount < 0").count()
    assert report[("stg_purchases", "purchase_amount", "non_negative")]["failures"] == neg


def test_checks_find_planted_faults(spark):
    # made-up rows: a null in a required column, a repeated key, an unknown enum value
    df = spark.createDataFrame(
        [(1, "a", "sold"), (1, None, " sold"), (2, "b", "active"), (3, "c", None)],
        "item_id long, title string, status string")
    nn = quality.check_not_null({"listings": df}, [("listings", "title")]).collect()
    assert nn[0]["failures"] == 1 and nn[0]["passed"] is False
    uq = quality.check_unique({"listings": df}, [("listings", "item_id")]).collect()
    assert [(r["value"], r["n_records"]) for r in uq] == [("1", 2)]
    av = quality.check_accepted_values({"listings": df}, [("listings", "status", rules.ITEM_STATUS)]).collect()
    assert [(r["value"], r["n_records"]) for r in av] == [(" sold", 1)]
