"""Small hand-built cases for the models' edge rules; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.functions.keys import monthly_key
from marketlens.operators import  marts, staging
from marketlens.schemas import FEEDS

RUN = dt.datetime(2026, 3, 1)
AS_OF = dt.date(2026, 3, 1)
D = dt.date
T = dt.datetime


def raw(spark, feed, rows):
    return spark.createDataFrame(rows, FEEDS[feed].schema)


def test_monthly_key_examples(spark):
    df = spark.createDataFrame([(1, D(2025, 1, 20)), (1, D(2025, 2, 1)), (None, D(2025, 1, 1)), (1, None)],
                               "id long, d date")
    keys = [r[0] for r in df.select(monthly_key("id", "d")).collect()]
    assert keys[:2] == ["2b332e9dc98c85d0536653f510d8505c", "f3261ca96c96f6dd6ed141a019369c6b"]
    assert all(k is not None for k in keys)


def test_payout_weekday_and_query_normalisation(spark):
    p = staging.stg_purchases(raw(spark, "purchases", [
        (1, 1, 1, 2, 19.99, 2.37, "paypal", "USD", T(2025, 1, 5, 10), D(2025, 1, 5))]), RUN).first()
    assert p.seller_payout == Decimal("17.620000000")
    assert p.purchase_day_of_week == 1 and p.purchase_year_month == "2025-01"
    # made-up queries with tabs, doubled spaces and a no-break space
    s = staging.stg_search_events(raw(spark, "search_events", [
        (1, 1, "\tLevi's  Jeans ", T(2025, 1, 1), D(2025, 1, 1)),
        (2, 1, " Café ", T(2025, 1, 1), D(2025, 1, 1)),
        (3, 1, "   ", T(2025, 1, 1), D(2025, 1, 1)), (4, 1, None, T(2025, 1, 1), D(2025, 1, 1))]), RUN)
    got = [r.query_normalized for r in s.orderBy("search_id").collect()]
    assert got == ["levi's  jeans", "café", "", None]


def _items(spark, rows):
    return staging.stg_items(raw(spark, "items", rows), RUN)


def test_day_with_only_a_signup(spark):
    users = staging.stg_users(raw(spark, "users", [
        (1, "a@example.com", D(2025, 1, 4), T(2025, 1, 4), "US", "X", "18-24", 0, "basic", "direct",
         "mobile", 1, 1, "active")]), RUN)
    empty = {f: raw(spark, f, []) for f in ("items", "impressions", "clicks", "purchases")}
    row = marts.mart_daily_metrics(staging.stg_purchases(empty["purchases"], RUN),
                                   staging.stg_items(empty["items"], RUN), users,
                                   staging.stg_impressions(empty["impressions"], RUN),
                                   staging.stg_clicks(empty["clicks"], RUN), RUN).first()
    assert row.new_users == 1 and row.purchases == 0 and row.sell_through_rate is None
    assert row.gross_merchandise_value == Decimal("0E-9")


def test_purchase_click_latency_as_of_rules(spark):
    from marketlens.operators import analytics
    items_clicks = staging.stg_clicks(raw(spark, "clicks", [
        (1, 1, 1, 7, 5, 1, T(2025, 1, 2, 9, 10), D(2025, 1, 2)),
        (2, 1, 1, 7, 5, 1, T(2025, 1, 2, 10, 20), D(2025, 1, 2)),
        (3, 1, 1, 7, 5, 1, T(2025, 1, 2, 10, 20), D(2025, 1, 2)),    # same time as click 2
        (4, 1, 1, 7, 5, 1, T(2025, 1, 2, 10, 45), D(2025, 1, 2)),    # after the first purchase
        (5, 1, 1, 8, 5, 1, T(2025, 1, 2, 10, 0), D(2025, 1, 2))]), RUN)  # another member
    purchases = staging.stg_purchases(raw(spark, "purchases", [
        (1, 5, 7, 10, 5.0, 0.5, "paypal", "USD", T(2025, 1, 2, 10, 30), D(2025, 1, 2)),
        (2, 5, 7, 10, 5.0, 0.5, "paypal", "USD", T(2025, 1, 2, 12, 0), D(2025, 1, 2)),
        (3, 5, 7, 10, 5.0, 0.5, "paypal", "USD", T(2025, 1, 2, 9, 0), D(2025, 1, 2)),
        (4, 5, None, 10, 5.0, 0.5, "paypal", "USD", T(2025, 1, 2, 12, 0), D(2025, 1, 2))]), RUN)
    keys = {r.purchase_id: r.purchase_key for r in purchases.collect()}
    clicks = {r.click_id: r.click_key for r in items_clicks.collect()}
    got = {r.purchase_key: (r.click_key, r.seconds_since_click)
           for r in analytics.purchase_click_latency(purchases, items_clicks).collect()}
    tie = max(clicks[2], clicks[3])
    assert got[keys[1]] == (tie, 600)
    assert got[keys[2]] == (clicks[4], 75 * 60)
    assert got[keys[3]] == (None, None)
    assert got[keys[4]] == (None, None)


def test_notification_conversion_compares_times(spark):
    from marketlens.operators.analytics import notification_conversion

    sent = T(2025, 1, 10, 12)
    bought = {1: T(2025, 1, 10, 6), 2: T(2025, 1, 10, 13), 3: T(2025, 1, 17, 12), 4: T(2025, 1, 17, 12, 0, 1), 5: T(2025, 1, 12)}
    notes = spark.createDataFrame([(k, sent, "promo", f"c{k}", True) for k in range(1, 7)],
                                  "user_id long, sent_at timestamp, notification_type string, channel string, was_opened boolean")
    buys = spark.createDataFrame([(k, t) for k, t in bought.items()], "buyer_id long, purchase_timestamp timestamp")
    found = {r.channel: r.converted for r in notification_conversion(notes, buys).collect()}
    assert found == {"c1": 0, "c2": 1, "c3": 1, "c4": 0, "c5": 1, "c6": 0}


def test_money_means_round_once(spark):
    from marketlens.functions.common import money_avg

    rows = [(1, Decimal("0.01"))] * 9996 + [(1, Decimal("0.00"))] * 5 + [(2, Decimal("-0.01")), (2, Decimal("-0.02")), (2, None), (3, None)]
    means = {r.g: r.m for r in spark.createDataFrame(rows, "g int, x decimal(38,2)").groupBy("g").agg(money_avg("x").alias("m")).collect()}
    assert means == {1: Decimal("0.009995000"), 2: Decimal("-0.015000000"), 3: None}
