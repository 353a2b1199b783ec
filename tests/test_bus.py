"""The message bus on made-up messages: odd values, repeated and late delivery, restarts."""

from __future__ import annotations

import datetime as dt
import json
import random

from marketlens.streaming.bus import MESSAGE, bus_events, bus_file_reconciliation, file_events, hourly_kpis, keep_bus_kpis, live_bus_kpis, message_stream

DAY = dt.datetime(2026, 1, 5)


def click(number, at, sent, **more):
    value = {"click_id": number, "user_id": number % 5, "item_id": 3, "click_ts": str(at), "click_date": str(at.date())} | more
    return (0, "clicks", None, json.dumps(value), sent)


def test_odd_values(spark):
    good = click(1, DAY, DAY, app="4.2")
    odd = [None, "", "{}", "[1]", "7", good[3][:-1], good[3][:40], "null", '{"click_id": null}', '{"click_id": 2, "user_id": "x", "click_ts": "soon"}']
    rows = [good, (1, "heartbeat", None, "{}", DAY), (1, None, None, good[3], DAY)] + [(k, "clicks", None, v, DAY) for k, v in enumerate(odd)]
    got = sorted(tuple(r)[1:6] for r in bus_events(spark.createDataFrame(rows, MESSAGE)).collect())
    assert got == [(1, 1, 3, DAY, DAY.date()), (2, None, None, None, None)]


def test_reconciliation_compares_sets_of_versions(spark):
    hour = dt.timedelta(hours=1)
    bus = [click(1, DAY, DAY), click(1, DAY, DAY), click(2, DAY, DAY), click(3, DAY, DAY), click(3, DAY + hour, DAY), click(4, DAY, DAY)]
    held = [(1, DAY, 1), (1, DAY, 1), (3, DAY, 3), (4, DAY, None), (5, DAY, 0), (6, DAY - 200 * hour, 1), (7, None, 2)]
    clicks = spark.createDataFrame([(n, u, 3, t, t and t.date()) for n, t, u in held], "click_id long, user_id long, item_id long, click_ts timestamp_ntz, click_date date")
    none = clicks.selectExpr("click_id impression_id", "user_id", "item_id", "click_ts timestamp", "click_date impression_date").limit(0)
    bought = clicks.selectExpr("click_id purchase_id", "user_id buyer_id", "item_id", "click_ts purchase_timestamp", "click_date purchase_date", "1.5D purchase_amount").limit(0)
    got = bus_file_reconciliation(bus_events(spark.createDataFrame(bus, MESSAGE)), file_events(none, clicks, bought))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(2, "missing_in_files", 1, 0), (3, "different", 2, 1), (4, "different", 1, 1), (5, "missing_on_bus", 0, 1)]
    assert bus_file_reconciliation(bus_events(spark.createDataFrame([], MESSAGE)), file_events(none, clicks, bought)).count() == 0


def test_live_figures_survive_restarts_repeats_and_any_order(spark, tmp_path):
    draw = random.Random(1)
    limit = dt.timedelta(hours=1)
    rows = [click(k, at := DAY + dt.timedelta(minutes=7 * k), at + draw.choice([dt.timedelta(0), limit, limit + dt.timedelta(seconds=1)])) for k in range(1, 300)]
    # an event that is late in one message and in time in another is in time
    rows += [click(500, DAY, DAY + 3 * limit), click(500, DAY, DAY)] + rows[:80]
    draw.shuffle(rows)
    folder, out = str(tmp_path / "bus_messages.parquet"), str(tmp_path / "out")
    for k in range(0, len(rows), 150):
        spark.createDataFrame(rows[k:k + 150], MESSAGE).write.mode("append").parquet(folder)
        keep_bus_kpis(message_stream(spark, folder), out).awaitTermination()
    got = sorted(map(tuple, live_bus_kpis(spark, out).collect()))

    distinct, expected = {}, {}
    for _, _, _, value, sent in rows:
        distinct[value] = min(sent, distinct.get(value, sent))
    for value, sent in distinct.items():
        at = dt.datetime.fromisoformat(json.loads(value)["click_ts"])
        expected.setdefault(at.replace(minute=0), []).append((json.loads(value)["user_id"], sent - at > limit))
    assert [(h, c, u, late) for h, _, c, _, u, _, late in got] == [
        (h, sum(not x for _, x in e), len({u for u, x in e if not x}), sum(x for _, x in e)) for h, e in sorted(expected.items())]


def test_figures_of_no_events(spark):
    assert hourly_kpis(bus_events(spark.createDataFrame([], MESSAGE))).count() == 0
