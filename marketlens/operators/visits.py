"""Visits: a member's actions with no long pause between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import MONEY_TOTAL

KINDS = ("searches", "impressions", "clicks", "purchases")


def _later(at: Column, than: Column, minutes: int) -> Column:
    return at > than + F.expr(f"interval {minutes} minutes")


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str, gap: int) -> DataFrame:
    """Adds ``_visit``, which grows where a row starts more than ``gap`` minutes after the one before it ended."""
    order = Window.partitionBy(*keys).orderBy(start)
    new = F.coalesce(_later(F.col(start), F.lag(end).over(order), gap), F.lit(True))
    return rows.withColumn("_new", new.cast("int")).withColumn("_visit", F.sum("_new").over(order)).drop("_new")


def member_visits(searches: DataFrame, impressions: DataFrame, clicks: DataFrame, purchases: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit with its first and last time, its rows of each kind and the amount bought.

    Takes staged tables. A visit goes on as long as the next action comes at most
    ``gap_minutes`` later, over midnight and month ends too. Rows without a member
    or a time belong to no visit.

    Actions of one second are summed before they are shuffled, and visits are first
    found within days, so a window holds at most a day's seconds whatever a
    member does. Only visits that touch a day's edge can go on in the next day;
    there are at most two of them a day, and they are joined in a second window.
    """
    def actions(rows, kind, user, at, amount=None):
        counts = [F.lit(int(k == kind)).cast("long").alias(k) for k in KINDS]
        bought = F.coalesce(F.col(amount), F.lit(0)) if amount else F.lit(0)
        return rows.select(F.col(user).alias("user_id"), F.col(at).alias("visit_start"), *counts, bought.cast(MONEY_TOTAL).alias("purchase_amount"))

    measures = [F.sum(k).alias(k) for k in KINDS] + [F.sum("purchase_amount").cast(MONEY_TOTAL).alias("purchase_amount")]
    rows = reduce(DataFrame.unionByName, [
        actions(searches, "searches", "user_id", "searched_at"),
        actions(impressions, "impressions", "user_id", "impression_timestamp"),
        actions(clicks, "clicks", "user_id", "click_timestamp"),
        actions(purchases, "purchases", "buyer_id", "purchase_timestamp", "purchase_amount"),
    ]).where("user_id is not null and visit_start is not null")
    moments = rows.groupBy("user_id", "visit_start").agg(*measures).withColumn("visit_end", F.col("visit_start")).withColumn("_day", F.to_date("visit_start"))

    span = [F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), *measures]
    daily = _numbered(moments, ["user_id", "_day"], "visit_start", "visit_end", gap_minutes).groupBy("user_id", "_day", "_visit").agg(*span)
    day = F.col("_day").cast("timestamp_ntz")
    at_edge = ~_later(F.col("visit_start"), day, gap_minutes) | ~_later(day + F.expr("interval 1 day"), F.col("visit_end"), gap_minutes)
    daily = daily.withColumn("_edge", at_edge)
    joined = _numbered(daily.where("_edge"), ["user_id"], "visit_start", "visit_end", gap_minutes).groupBy("user_id", "_visit").agg(*span)
    columns = ["user_id", "visit_start", "visit_end", *KINDS, "purchase_amount"]
    return daily.where("not _edge").select(columns).unionByName(joined.select(columns))
