"""Refresh laws: month-by-month equals a full rebuild without late rows, reruns change
nothing, and a lookback catches late rows without double counting."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import refresh, storage
from marketlens.schemas import DROP_MONTH, FEEDS
from marketlens.sources.tables import read_feed

MONTHS = [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]


def _feeds(spark, root, on_time_only):
    out = {}
    for name, spec in FEEDS.items():
        df = read_feed(spark, root, name).where(F.col(DROP_MONTH) <= F.lit(MONTHS[-1]))
        if on_time_only:
            df = df.where(F.trunc(spec.date_col, "month") == F.col(DROP_MONTH))
        out[name] = df
    return out


def _upto(feeds, month):
    return {n: df.where(F.col(DROP_MONTH) <= F.lit(month)).drop(DROP_MONTH) for n, df in feeds.items()}


def _replay(spark, feeds, lookback=0):
    work = tempfile.mkdtemp(prefix="replay-")
    tables = None
    for m in MONTHS:
        tables = refresh.refresh_models(spark, _upto(feeds, m), work, jobs.AS_OF, jobs.RUN_TS,
                                        lookback_days=lookback)
    return work, tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def on_time(spark, sf001):
    return _feeds(spark, sf001, on_time_only=True)


def test_month_by_month_equals_full_rebuild_without_late_rows(spark, on_time):
    work, inc = _replay(spark, on_time)
    full_root = tempfile.mkdtemp(prefix="full-")
    full = refresh.refresh_models(spark, _upto(on_time, MONTHS[-1]), full_root, jobs.AS_OF, jobs.RUN_TS,
                                  full_refresh=True)
    for name in refresh.MODEL_ORDER:
        assert _same(inc[name], full[name]), name
    # a further run with no new drop changes no row
    before = {n: storage.read_stored(spark, work, n).collect() for n in refresh.MODEL_ORDER}
    again = refresh.refresh_models(spark, _upto(on_time, MONTHS[-1]), work, jobs.AS_OF, jobs.RUN_TS)
    for name in refresh.MODEL_ORDER:
        assert sorted(map(tuple, again[name].collect()), key=str) == sorted(map(tuple, before[name]), key=str), name


def test_lookback_catches_late_rows(spark, sf001):
    feeds = _feeds(spark, sf001, on_time_only=False)
    _, strict = _replay(spark, feeds, 0)
    _, wide = _replay(spark, feeds, 35)
    full_root = tempfile.mkdtemp(prefix="full-late-")
    full = refresh.refresh_models(spark, _upto(feeds, MONTHS[-1]), full_root, jobs.AS_OF, jobs.RUN_TS,
                                  full_refresh=True)
    cols = ["metric_date", "impressions", "searches", "purchases"]
    strict_m, wide_m, full_m = (t["mart_daily_metrics"].select(*cols) for t in (strict, wide, full))
    # late rows reach the lookback refresh, and every day's counts equal the full build's
    assert _same(wide_m, full_m)
    # rows with a null date pass a mark only on the first build, so compare dated rows
    dated = "impression_date IS NOT NULL"
    assert wide["stg_impressions"].where(dated).count() == full["stg_impressions"].where(dated).count()
    assert strict["stg_impressions"].where(dated).count() <= wide["stg_impressions"].where(dated).count()


def test_stored_item_days_keep_an_item_in_one_file_a_month(spark, sf001):
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in conf}
    work = tempfile.mkdtemp(prefix="item-days-")
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        refresh.write_model(jobs.fct_item_engagement(spark, sf001), work, "fct_item_engagement")
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    stored = storage.read_stored(spark, work, "fct_item_engagement", with_partition=True)
    files = stored.select("item_key", "month", F.input_file_name().alias("file")).distinct()
    assert files.count() == stored.select("item_key", "month").distinct().count()


def test_a_new_month_meets_no_earlier_month_of_the_stored_table(spark):
    work = tempfile.mkdtemp(prefix="months-")
    schema = "purchase_key string, purchase_date date"
    days = [dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 2, 28), None]
    refresh.write_model(spark.createDataFrame([(str(d), d) for d in days], schema), work, "fct_purchases")
    assert refresh.stored_since(spark, work, "fct_purchases", dt.date(2025, 1, 31)).count() == 2
    assert storage.has_months_from(spark, work, "fct_purchases", dt.date(2025, 2, 1))
    assert not storage.has_months_from(spark, work, "fct_purchases", dt.date(2025, 3, 1))
    batch = spark.createDataFrame([("new", dt.date(2025, 3, 1))], schema)
    refresh.upsert_stored(spark, work, "fct_purchases", batch, ["purchase_key"], since=dt.date(2025, 2, 28))
    assert storage.read_stored(spark, work, "fct_purchases").count() == 5
