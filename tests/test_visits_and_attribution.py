"""Visits, query attribution and member status on small made-up rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from marketlens.operators.alerts import daily_metric_alerts
from marketlens.operators.attribution import search_query_performance
from marketlens.operators.history import purchases_by_member_status
from marketlens.operators.visits import member_visits

START = dt.datetime(2025, 1, 30, 22, 0)
SEARCHES = "search_id long, user_id long, query_normalized string, searched_at timestamp_ntz, search_date date"
IMPRESSIONS = "search_id long, user_id long, impression_timestamp timestamp_ntz, impression_date date"
CLICKS = "click_id long, search_id long, user_id long, item_id long, click_timestamp timestamp_ntz, click_date date"
PURCHASES = "buyer_id long, item_id long, purchase_amount decimal(28,9), purchase_timestamp timestamp_ntz, purchase_date date"


def plain_visits(actions, gap=dt.timedelta(minutes=30)):
    out = []
    for user in {a[0] for a in actions} - {None}:
        last = None
        for _, at, kind, amount in sorted((a for a in actions if a[0] == user and a[1]), key=lambda a: a[1]):
            if last is None or at - last > gap:
                visit = [user, at, at, 0, 0, 0, 0, Decimal(0)]
                out.append(visit)
            visit[2], visit[3 + kind], visit[7] = at, visit[3 + kind] + 1, visit[7] + (amount or 0)
            last = at
    return sorted(map(tuple, out))


def test_visits_equal_one_pass_over_each_member(spark):
    draw, actions = random.Random(8), []
    for user in (1, 2, 3, None):
        at = START
        for _ in range(300 if user == 1 else 60):
            # pauses of exactly half an hour, repeats within a second, and quiet days
            at += dt.timedelta(minutes=draw.choice([0, 0, 5, 29, 30, 30, 30]) if draw.random() < 0.93 else draw.choice([31, 600, 3000]), seconds=draw.choice([0, 0, 1]) * (user == 2))
            actions.append((user, None if draw.random() < 0.03 else at, draw.randrange(4), draw.choice([None, Decimal("2.50"), Decimal("-1")])))
    actions += [(4, dt.datetime(2025, 1, 31, 23, 45), 0, None), (4, dt.datetime(2025, 2, 1, 0, 15), 1, None), (4, dt.datetime(2025, 2, 1, 0, 45, 1), 1, None)]
    actions += [(5, START + dt.timedelta(minutes=30 * k), k % 4, None) for k in range(150)]  # one visit over several days
    actions = [(u, t, k, a if k == 3 else None) for u, t, k, a in actions]
    actions += actions[:20]
    of = lambda kind: [a for a in actions if a[2] == kind]
    got = member_visits(
        spark.createDataFrame([(None, u, "q", t, None) for u, t, _, _ in of(0)], SEARCHES), spark.createDataFrame([(None, u, t, None) for u, t, _, _ in of(1)], IMPRESSIONS),
        spark.createDataFrame([(None, None, u, None, t, None) for u, t, _, _ in of(2)], CLICKS), spark.createDataFrame([(u, None, a, t, None) for u, t, _, a in of(3)], PURCHASES))
    expected = plain_visits(actions)
    assert max(v[2] - v[1] for v in expected) > dt.timedelta(days=2)
    assert sorted(map(tuple, got.collect())) == expected


def test_purchases_follow_the_latest_click(spark):
    day, at = dt.date(2025, 1, 5), lambda minute: dt.datetime(2025, 1, 5, 10, minute)
    searches = [(1, 7, "lamp", at(0), day), (1, 7, "desk", at(0), day), (2, 7, None, at(1), day), (3, 7, "sofa", at(1), day), (1, 7, "late", at(0), dt.date(2025, 2, 1))]
    clicks = [(1, 3, 7, 50, at(10), day), (2, 1, 7, 50, at(20), day), (2, None, 7, 50, at(20), day), (9, 3, 7, 50, at(40), day), (5, 2, 8, 60, at(5), day), (6, 3, 7, 50, at(30), None)]
    purchases = [(7, 50, Decimal(5), at(20), day), (7, 50, None, at(19), day), (7, 50, Decimal(1), at(20), dt.date(2025, 2, 5)), (8, 60, Decimal(2), at(9), day), (8, 60, Decimal(3), at(4), day), (None, 50, Decimal(4), at(50), day)]
    impressions = [(1, 7, at(1), day), (1, 7, at(1), day), (None, 7, at(1), day), (3, 7, at(1), None)]
    got = search_query_performance(spark.createDataFrame(searches, SEARCHES), spark.createDataFrame(impressions, IMPRESSIONS), spark.createDataFrame(clicks, CLICKS), spark.createDataFrame(purchases, PURCHASES))
    rows = {r[0]: tuple(r)[1:] for r in got.collect()}
    assert rows == {"desk": (1, 2, 1, 1, Decimal(5)), "lamp": (1, 0, 0, 0, Decimal(0)), "late": (1, 0, 0, 0, Decimal(0)), "sofa": (1, 0, 2, 1, Decimal(0)), None: (1, 2, 3, 4, Decimal(10))}


def test_member_status_at_the_edges_of_versions(spark):
    day = lambda d: dt.date(2025, d, 1)
    versions = spark.createDataFrame([(1, "active", "free", day(2), day(4)), (1, "suspended", None, day(4), None), (2, "active", "paid", day(3), None)],
                                     "user_id long, status string, account_type string, valid_from date, valid_to date")
    bought = [("before", dt.date(2025, 1, 31), 1, None), ("first", day(2), 1, 2), ("last", dt.date(2025, 3, 31), 1, 2), ("next", day(4), 1, 9), ("undated", None, 1, 2), ("next", day(4), 1, 9)]
    purchases = spark.createDataFrame([(k, d, Decimal(1), b, s) for k, d, b, s in bought], "purchase_key string, purchase_date date, purchase_amount decimal(28,9), buyer_id long, seller_id long")
    got = sorted((r.purchase_key, r.buyer_status, r.buyer_account_type, r.seller_status) for r in purchases_by_member_status(purchases, versions).collect())
    assert got == [("before", None, None, None), ("first", "active", "free", None), ("last", "active", "free", "active"), ("next", "suspended", None, None), ("next", "suspended", None, None), ("undated", None, None, None)]


def test_alerts_find_jumps_and_missing_days(spark):
    first = dt.date(2025, 1, 1)
    days = [(first + dt.timedelta(days=k), 10 + k % 7, Decimal(100)) for k in range(90) if k != 70]
    days[60] = (days[60][0], 50, Decimal(100))
    got = daily_metric_alerts(spark.createDataFrame(days, "metric_date date, purchases long, platform_revenue decimal(38,9)"))
    assert got.count() == 180 and got.where("expected is null").count() == 112
    assert {(r.metric, (r.metric_date - first).days) for r in got.where("is_alert").collect()} == {("purchases", 60), ("purchases", 70), ("platform_revenue", 70)}
    # exactly half and exactly one and a half times the usual value raise nothing
    edge = [(first + dt.timedelta(days=k), {56: 5, 57: 15}.get(k, 10)) for k in range(60)]
    assert daily_metric_alerts(spark.createDataFrame(edge, "metric_date date, purchases long")).where("is_alert").count() == 0
