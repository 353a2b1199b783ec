"""Erasing members, copying some of them, scoring them, and comparing drops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from marketlens.operators.buyers import next_month_buyers
from marketlens.operators.drift import drop_drift_report
from marketlens.plans.environments import copy_environment
from marketlens.plans.refresh import MODEL_ORDER
from marketlens.plans.storage import read_stored
from marketlens.schemas import FEEDS
from marketlens.sources.tables import read_feed

MEMBER_COLUMNS = ["user_id", "buyer_id", "seller_id"]


def member_ids(df):
    return {r[0] for c in MEMBER_COLUMNS if c in df.columns for r in df.select(c).distinct().collect()}


def test_references_hold_in_a_copied_environment(spark, odd, tmp_path):
    target = str(tmp_path)
    copy_environment(spark, odd, target, lambda ids: ids.isin(3, 30, 31)).collect()
    full, kept = ({n: read_feed(spark, root, n).toPandas() for n in FEEDS} for root in (odd, target))
    month = {n: {r: str(d)[:7] for r, d in df[FEEDS[n].date_col].items()} for n, df in kept.items()}
    referred = {"impression_id": "impressions", "search_id": "search_events", "item_id": "items"}

    def numbered(rows, name):
        return {(i, str(d)[:7]) for i, d in zip(rows[name][FEEDS[name].id_col], rows[name][FEEDS[name].date_col])}

    for name, rows in kept.items():
        assert 0 < len(rows) < len(full[name])
        for column in set(MEMBER_COLUMNS) & set(rows.columns):
            used = set(rows[column].dropna())
            assert used & set(full["users"].user_id) <= set(kept["users"].user_id)
        for column, other in referred.items():
            if column in rows.columns and other != name:
                used = {(i, month[name][r]) for r, i in rows[column].dropna().items() if month[name][r][:2] == "20"}
                assert used & numbered(full, other) <= numbered(kept, other)
    same = full["users"][full["users"].user_id.isin(kept["users"].user_id)].email
    assert not set(same.dropna()) & set(kept["users"].email.dropna())
    assert (same.isna().sum(), same.nunique(), len(same)) == (kept["users"].email.isna().sum(), kept["users"].email.nunique(), len(kept["users"]))


def test_buyer_scores_use_nothing_later_and_beat_purchase_counts(spark, sf01):
    feeds = [read_feed(spark, sf01, n) for n in ("users", "search_events", "clicks", "purchases")]
    cutoff = dt.date(2026, 1, 1)
    scored = next_month_buyers(*feeds, cutoff).toPandas().set_index("user_id").sort_index()
    known = next_month_buyers(*[df.where(F.col("drop_month") < F.lit(cutoff)) for df in feeds], cutoff)
    assert (known.toPandas().set_index("user_id").sort_index().score - scored.score).abs().max() < 1e-6
    past = feeds[3].where(F.col("drop_month") < F.lit(cutoff)).toPandas().groupby("buyer_id").size()
    counts = past.reindex(scored.index).fillna(0)

    def ranked_right(values):
        ranks, n = values.rank(), scored.bought.sum()
        return (ranks[scored.bought].sum() - n * (n + 1) / 2) / (n * (len(ranks) - n))

    assert ranked_right(scored.score) > ranked_right(counts) + 0.03
    assert abs(scored.score.mean() - scored.bought.mean()) < 0.1


def test_buyer_scores_without_a_past(spark, sf001):
    feeds = [read_feed(spark, sf001, n) for n in ("users", "search_events", "clicks", "purchases")]
    first = next_month_buyers(*feeds, dt.date(2025, 1, 1))
    assert first.isEmpty()
    none_bought = next_month_buyers(*feeds[:3], feeds[3].where("false"), dt.date(2025, 6, 1)).collect()
    assert none_bought and {(r.score, r.bought) for r in none_bought} == {(0.0, False)}


def test_drift_of_planted_changes(spark):
    months = [dt.date(2025, m, 1) for m in (1, 2, 4, 5)]
    rows = [(months[0], "a", 1.0)] * 3 + [(months[0], None, 2.0)] + [(months[1], "a", 2.0)] * 2 + [(months[1], None, 1.0)] * 2
    rows += [(months[2], "b", 1000.0 + k) for k in range(5)] + [(months[3], "b", None)]
    table = spark.createDataFrame(rows, "drop_month date, kind string, size double")
    got = {(r.column_name, r.drop_month.month): tuple(r)[3:] for r in drop_drift_report({"t": table}, [("t", "kind")], [("t", "size")]).collect()}
    assert got[("kind", 1)] == (4, None, 0.25, None, None)
    assert got[("kind", 2)] == (4, 0.0, 0.5, 0.25, 0.25)
    assert got[("kind", 4)] == (5, 0.25, 0.0, -0.5, 1.0)
    assert got[("kind", 5)] == pytest.approx((1, -0.8, 0.0, 0.0, 0.0))
    assert [got[("size", m)][4] for m in (1, 2, 4, 5)] == [None, 0.25, 1.0, None]
