"""Incremental filters, upserts, schema following and the partitioned layout."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from marketlens.plans import incremental, refresh, storage

D = dt.date


def test_filter_keeps_only_rows_after_the_mark(spark):
    src = spark.createDataFrame([(1, D(2025, 1, 9)), (2, D(2025, 1, 10)), (3, D(2025, 1, 11)), (4, None)],
                                "id long, d date")
    target = spark.createDataFrame([(9, D(2025, 1, 10)), (8, None)], "id long, d date")
    mark = incremental.high_water_mark(target, "d")
    assert [r.id for r in incremental.incremental_filter(src, mark, "d").collect()] == [3]
    assert sorted(r.id for r in incremental.incremental_filter(src, mark, "d", 1).collect()) == [2, 3]
    empty = target.where("false")
    assert incremental.high_water_mark(empty, "d") is None
    assert incremental.incremental_filter(src, None, "d").count() == 4


def test_upsert_replaces_matches_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old2"), (None, "nullkey"), (2, "keep")], "k long, v string")
    batch = spark.createDataFrame([(1, "new"), (1, "new"), (3, "ins")], "k long, v string")
    once = incremental.incremental_upsert(target, batch, ["k"])
    got = sorted((r.k or -1, r.v) for r in once.collect())
    assert got == [(-1, "nullkey"), (1, "new"), (1, "new"), (2, "keep"), (3, "ins")]
    twice = incremental.incremental_upsert(once, batch, ["k"])
    assert sorted((r.k or -1, r.v) for r in twice.collect()) == got
    assert sorted(tuple(r) for r in incremental.incremental_upsert(None, batch, ["k"]).collect()) == \
        sorted(tuple(r) for r in batch.collect())


def test_schema_sync_adds_drops_and_retypes(spark):
    target = spark.createDataFrame([(1, "x", 5)], "a int, legacy string, c int")
    batch = spark.createDataFrame([(2, 7, "s")], "a long, c long, status string")
    out = incremental.schema_sync(target, batch)
    assert out.columns == ["a", "c", "status"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "bigint", "string"]
    assert out.first() == (1, 5, None)


def test_moved_member_leaves_no_row_in_old_month(spark):
    work = tempfile.mkdtemp(prefix="upsert-")
    schema = "user_id long, signup_date date, status string"
    old = spark.createDataFrame([(1, D(2025, 1, 5), "active"), (2, D(2025, 1, 6), "active")], schema)
    storage.write_partitioned(old, work, "stg_users", "signup_date")
    batch = spark.createDataFrame([(1, D(2025, 3, 2), "suspended")], schema)
    refresh.upsert_stored(spark, work, "stg_users", batch, ["user_id"], since=D(2025, 1, 6))
    stored = storage.read_stored(spark, work, "stg_users", with_partition=True)
    rows = sorted((r.user_id, r.signup_date, str(r.month)) for r in stored.collect())
    assert rows == [(1, D(2025, 3, 2), "2025-03-01"), (2, D(2025, 1, 6), "2025-01-01")]


def test_partitioned_write_prunes_and_rewrites_one_month(spark):
    work = tempfile.mkdtemp(prefix="layout-")
    schema = "k long, d date, u long"
    rows = [(i, D(2025, 1 + i % 3, 1 + i % 20), i % 7) for i in range(60)] + [(99, None, 1)]
    df = spark.createDataFrame(rows, schema)
    storage.write_partitioned(df, work, "t", "d", ("u",))
    back = storage.read_stored(spark, work, "t", with_partition=True)
    assert back.drop("month").exceptAll(df).count() == 0 and back.count() == df.count()
    plan = back.where(F.col("month") == F.lit("2025-02-01").cast("date"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2025-02-01" in plan
    feb = spark.createDataFrame([(1000, D(2025, 2, 3), 0)], schema)
    storage.write_partitioned(feb, work, "t", "d", dynamic=True)
    after = storage.read_stored(spark, work, "t", with_partition=True)
    assert after.where("month = DATE'2025-02-01'").count() == 1
    assert after.where("month = DATE'2025-01-01'").count() == back.where("month = DATE'2025-01-01'").count()
    assert after.where("month IS NULL").count() == 1
