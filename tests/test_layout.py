"""How rows travel on their way into stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.keys import packed_key
from marketlens.operators import quality
from marketlens.plans import refresh, storage
from marketlens.rules import Rule
from marketlens.sources.tables import read_feed


def test_staged_tables_are_written_whole_from_raw_rows(spark, sf001, tmp_path):
    clicks = jobs.stg_clicks(spark, sf001)
    refresh.write_staged(read_feed(spark, sf001, "clicks", with_drop_month=False), str(tmp_path), "stg_clicks", jobs.RUN_TS)
    stored = storage.read_stored(spark, str(tmp_path), "stg_clicks").select(*clicks.columns)
    assert stored.count() == clicks.count() and stored.exceptAll(clicks).count() == 0


@pytest.mark.parametrize("name", ["dim_items", "fct_purchases", "fct_item_engagement"])
def test_listings_are_joined_by_the_short_parts_of_their_keys(spark, sf001, name):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("_key#" in line for line in shuffles)


def test_staged_tables_are_stored_without_a_shuffle(spark, sf001, tmp_path):
    source = read_feed(spark, sf001, "clicks", with_drop_month=False)
    spark.sparkContext.setJobGroup("staged write", "")
    try:
        refresh.write_staged(source, str(tmp_path), "stg_clicks", jobs.RUN_TS)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs_run = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("staged write")]
    assert jobs_run and all(len(j.stageIds) == 1 for j in jobs_run)
    month = storage.read_stored(spark, str(tmp_path), "stg_clicks", with_partition=True).where("month = '2025-03-01'")
    rows = [tuple(r) for r in month.select("click_date", "user_id", "item_id").collect()]
    assert rows and rows == sorted(rows)


def test_packed_keys_are_equal_where_their_text_is(spark):
    hexed = "0123456789abcdef" * 2
    texts = ["", "a", "k" * 16, "k" * 32, hexed, hexed.upper(), hexed[:30], bytes.fromhex("41" * 16).decode(), "41" * 16, "\u00e9", None]
    rows = spark.createDataFrame([(t,) for t in texts * 2], "t string")
    packed = rows.select("t", packed_key("t").alias("p")).distinct().collect()
    assert len(packed) == len({r.p for r in packed}) == len(texts)
    assert {r.t: r.p for r in packed}[None] is None
    assert len({r.t: r.p for r in packed}[hexed]) == 16


def test_unique_rules_shuffle_packed_keys(spark):
    key = F.md5(F.col("id").cast("string"))
    rows = spark.range(1000).select(key.alias("k")).union(spark.range(3).select(key)).union(spark.range(2).select(F.lit(None).cast("string")))
    report = quality.quality_report({"t": rows}, [Rule("t", "k", "unique")])
    assert report.first().failures == 3
    plan = report._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("hashpartitioning(k#" in line for line in shuffles)
