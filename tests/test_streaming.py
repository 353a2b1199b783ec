"""Streaming jobs: results equal the batch counts, across several micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.streaming import engagement


def _split_files(spark, root, table, out_dir, parts=3):
    """Write a table as several Parquet files so a stream sees several batches."""
    df = spark.read.parquet(f"{root}/{table}.parquet")
    for i in range(parts):
        (df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1)
           .write.mode("overwrite").parquet(f"{out_dir}/{table}/part{i}"))
    return f"{out_dir}/{table}"


def _stream_dir(spark, path, feed, max_files=1):
    from marketlens.schemas import raw_schema
    return (spark.readStream.schema(raw_schema(feed, with_drop_month=True))
            .option("maxFilesPerTrigger", max_files).parquet(f"{path}/*"))


def test_streaming_daily_kpis_equals_batch_counts(spark, odd):
    got = jobs.streaming_daily_kpis(spark, odd)
    imp = jobs.staged(spark, odd, "stg_impressions")
    clk = jobs.staged(spark, odd, "stg_clicks")
    pur = jobs.staged(spark, odd, "stg_purchases")
    want = {r["d"]: r for r in imp.where("impression_date IS NOT NULL").groupBy(F.col("impression_date").alias("d"))
            .agg(F.count(F.lit(1)).alias("i"), F.countDistinct("user_id").alias("u")).collect()}
    clicks = dict(clk.where("click_date IS NOT NULL").groupBy("click_date").count().collect())
    buys = {r[0]: (r[1], r[2]) for r in pur.where("purchase_date IS NOT NULL").groupBy("purchase_date")
            .agg(F.count(F.lit(1)), F.sum("purchase_amount")).collect()}
    rows = got.collect()
    days = set(want) | set(clicks) | set(buys)
    assert {r["metric_date"] for r in rows} == days
    for r in rows:
        d = r["metric_date"]
        assert r["impressions"] == (want[d]["i"] if d in want else 0)
        assert r["daily_active_users"] == (want[d]["u"] if d in want else 0)
        assert r["clicks"] == clicks.get(d, 0)
        assert r["purchases"] == buys.get(d, (0, 0))[0]
        assert float(r["gross_merchandise_value"]) == float(buys.get(d, (0, 0))[1] or 0)


def test_stream_state_keeps_null_users_once(spark):
    # made-up rows: null users on one day, arriving over two files
    tmp = tempfile.mkdtemp(prefix="stream-null-")
    schema = "impression_id long, search_id long, user_id long, item_id long, position long, " \
             "timestamp timestamp_ntz, impression_date date, drop_month date"
    day = dt.date(2025, 3, 2)
    rows = [(1, 1, None, 5, 1, None, day, day), (2, 1, None, 5, 2, None, day, day), (3, 1, 9, 5, 3, None, day, day)]
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).write.parquet(f"{tmp}/imp/f{i}")
    clk_schema = "click_id long, impression_id long, search_id long, user_id long, item_id long, " \
                 "position long, click_ts timestamp_ntz, click_date date, drop_month date"
    spark.createDataFrame([], clk_schema).write.parquet(f"{tmp}/clk/f0")
    got = engagement.streaming_item_engagement(
        spark, _stream_dir(spark, f"{tmp}/imp", "impressions"), _stream_dir(spark, f"{tmp}/clk", "clicks"),
        f"{tmp}/out").collect()
    assert len(got) == 1
    assert got[0]["impressions"] == 3 and got[0]["unique_viewers"] == 1 and got[0]["clicks"] == 0


def test_event_bus_consumer_matches_direct_streams(spark, odd):
    from marketlens.streaming import events
    work = tempfile.mkdtemp(prefix="bus-")
    got = events.realtime_event_stream(
        spark, engagement.table_stream(spark, odd, "impressions"),
        engagement.table_stream(spark, odd, "clicks"), engagement.table_stream(spark, odd, "purchases"), work)
    direct = jobs.streaming_daily_kpis(spark, odd)
    assert got.exceptAll(direct).count() == 0 and direct.exceptAll(got).count() == 0
    bus = spark.read.parquet(f"{work}/bus")
    n = sum(spark.read.parquet(f"{odd}/{t}.parquet").count() for t in ("impressions", "listing_clicks", "purchases"))
    assert bus.count() == n


def test_older_dated_drop_file_is_ingested(spark):
    import os
    import time

    work = tempfile.mkdtemp(prefix="old-drop-")
    header = "impression_id,search_id,user_id,item_id,position,timestamp,impression_date\n"
    for month, age in (("2025-02", 0), ("2025-01", 60)):  # made-up rows; the second file is dated 60 days before the first
        path = f"{work}/raw/{month}/impressions.csv"
        os.makedirs(os.path.dirname(path))
        with open(path, "w", encoding="utf-8") as out:
            out.write(f"{header}1,1,1,1,1,{month}-02 10:00:00,{month}-02\n")
        os.utime(path, (time.time() - age * 86400,) * 2)
        rows = engagement.ingest_new_drops(spark, work, "impressions", f"{work}/target", f"{work}/checkpoint")
    assert rows.count() == 2


def test_parts_of_a_monthly_file_are_ingested_together(spark):
    import os

    work = tempfile.mkdtemp(prefix="parted-drop-")
    header = "impression_id,search_id,user_id,item_id,position,timestamp,impression_date\n"
    for month in ("2025-01", "2025-02"):  # made-up rows, each month stored in four parts
        os.makedirs(f"{work}/raw/{month}/impressions.csv")
        for part in range(4):
            with open(f"{work}/raw/{month}/impressions.csv/part-{part}.csv", "w", encoding="utf-8") as out:
                out.write(f"{header}{part},1,1,1,1,{month}-02 10:00:00,{month}-02\n")
    rows = engagement.ingest_new_drops(spark, work, "impressions", f"{work}/target", f"{work}/checkpoint", max_files=1)
    assert rows.count() == rows.distinct().count() == 8
    assert len([n for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit()]) == 2
