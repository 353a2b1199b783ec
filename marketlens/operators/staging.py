"""Staging: raw feed rows to typed, renamed, keyed rows.

Each stager is row-preserving (nothing is dropped, cleaned or deduplicated),
casts ids to long, keys month-scoped ids with :func:`monthly_key` and ends
with ``_stg_loaded_at = run_ts``. They are pure projections, so Spark fuses
them into the scan's codegen stage and prunes unused raw columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import day_of_week, flag, money, normalize_query, ts_literal
from ..functions.keys import monthly_key

LOADED_AT = "_stg_loaded_at"


def _loaded(run_ts):
    return ts_literal(run_ts).alias(LOADED_AT)


def stg_users(raw: DataFrame, run_ts, keep: tuple[str, ...] = ()) -> DataFrame:
    """Members with boolean flags; ``signup_ts`` becomes ``signup_at``.

    ``keep`` names raw columns (such as ``drop_month``) carried after the
    staged columns.
    """
    c = F.col
    return raw.select(
        c("user_id").cast("long").alias("user_id"), c("email"), c("signup_date"),
        c("signup_ts").alias("signup_at"), c("country"), c("city"), c("age_group"),
        flag("is_seller").alias("is_seller"), c("account_type"), c("signup_channel"),
        c("device_type"), flag("marketing_opt_in").alias("marketing_opt_in"),
        flag("is_verified").alias("is_verified"), c("status"), _loaded(run_ts), *keep)


def stg_items(raw: DataFrame, run_ts) -> DataFrame:
    """Listings keyed by (item_id, month of listed_date); sold listings get a sold date."""
    c = F.col
    return raw.select(
        monthly_key("item_id", "listed_date").alias("item_key"),
        c("item_id").cast("long").alias("item_id"), c("seller_id").cast("long").alias("seller_id"),
        c("title"), c("category"), money("price").alias("price"), c("currency"), c("condition"),
        c("listed_date"), c("created_ts").alias("listed_timestamp"), c("status"),
        F.when(c("status") == "sold", F.date_add(c("listed_date"), 7)).alias("sold_date"),
        _loaded(run_ts))


def stg_search_events(raw: DataFrame, run_ts) -> DataFrame:
    """Searches with a monthly key and the query normalised for grouping."""
    c = F.col
    return raw.select(
        monthly_key("search_id", "search_date").alias("search_key"),
        c("search_id").cast("long").alias("search_id"), c("user_id").cast("long").alias("user_id"),
        c("query").alias("search_query"), normalize_query("query").alias("query_normalized"),
        c("search_date"), c("timestamp").alias("searched_at"), _loaded(run_ts))


def stg_impressions(raw: DataFrame, run_ts) -> DataFrame:
    """Impressions; the shown listing is keyed in the impression's own month."""
    c = F.col
    return raw.select(
        monthly_key("impression_id", "impression_date").alias("impression_key"),
        monthly_key("item_id", "impression_date").alias("item_key"),
        c("impression_id").cast("long").alias("impression_id"),
        c("search_id").cast("long").alias("search_id"), c("user_id").cast("long").alias("user_id"),
        c("item_id").cast("long").alias("item_id"), c("position").cast("long").alias("position"),
        c("impression_date"), c("timestamp").alias("impression_timestamp"), _loaded(run_ts))


def stg_clicks(raw: DataFrame, run_ts) -> DataFrame:
    """Clicks; the clicked listing is keyed in the click's own month."""
    c = F.col
    return raw.select(
        monthly_key("click_id", "click_date").alias("click_key"),
        monthly_key("item_id", "click_date").alias("item_key"),
        c("click_id").cast("long").alias("click_id"),
        c("impression_id").cast("long").alias("impression_id"),
        c("search_id").cast("long").alias("search_id"), c("user_id").cast("long").alias("user_id"),
        c("item_id").cast("long").alias("item_id"), c("position").cast("long").alias("position"),
        c("click_date"), c("click_ts").alias("click_timestamp"), _loaded(run_ts))


def stg_purchases(raw: DataFrame, run_ts) -> DataFrame:
    """Purchases with decimal money, seller payout and calendar parts.

    The payout is taken in double precision and then rounded half-up to the
    money type, so 19.99 - 2.37 stages as exactly 17.62.
    """
    c = F.col
    d = c("purchase_date")
    return raw.select(
        monthly_key("purchase_id", "purchase_date").alias("purchase_key"),
        monthly_key("item_id", "purchase_date").alias("item_key"),
        c("purchase_id").cast("long").alias("purchase_id"),
        c("buyer_id").cast("long").alias("buyer_id"), c("seller_id").cast("long").alias("seller_id"),
        c("item_id").cast("long").alias("item_id"),
        money("purchase_amount").alias("purchase_amount"), money("platform_fee").alias("platform_fee"),
        money(c("purchase_amount").cast("double") - c("platform_fee").cast("double")).alias("seller_payout"),
        c("payment_method"), c("currency"), d.alias("purchase_date"), c("purchase_timestamp"),
        F.year(d).cast("long").alias("purchase_year"), F.month(d).cast("long").alias("purchase_month"),
        F.quarter(d).cast("long").alias("purchase_quarter"),
        F.date_format(d, "yyyy-MM").alias("purchase_year_month"),
        day_of_week(d).alias("purchase_day_of_week"), _loaded(run_ts))


def stg_notifications(raw: DataFrame, run_ts) -> DataFrame:
    c = F.col
    return raw.select(
        monthly_key("notification_id", "sent_date").alias("notification_key"),
        c("notification_id").cast("long").alias("notification_id"),
        c("user_id").cast("long").alias("user_id"), c("type").alias("notification_type"),
        c("channel"), flag("opened").alias("was_opened"), c("sent_date"),
        c("sent_ts").alias("sent_at"), _loaded(run_ts))


def stg_lifecycle_events(raw: DataFrame, run_ts) -> DataFrame:
    """Lifecycle events; ``properties`` stays raw JSON text."""
    c = F.col
    return raw.select(
        monthly_key("event_id", "event_date").alias("event_key"),
        c("event_id").cast("long").alias("event_id"), c("user_id").cast("long").alias("user_id"),
        c("event_type"), c("properties"), c("event_date"), c("timestamp").alias("event_at"),
        _loaded(run_ts))


@dataclass(frozen=True)
class StagedTable:
    """How a staged table is built, keyed, partitioned and refreshed."""

    name: str
    feed: str
    build: Callable[[DataFrame, object], DataFrame]
    key: tuple[str, ...]
    date_col: str            # partition month and high-water column
    source_date_col: str     # the raw column the mark filters on
    cluster_by: tuple[str, ...] = ()


STAGED: dict[str, StagedTable] = {
    t.name: t
    for t in [
        StagedTable("stg_users", "users", stg_users, ("user_id",), "signup_date", "signup_date"),
        StagedTable("stg_items", "items", stg_items, ("item_key",), "listed_date", "listed_date"),
        StagedTable("stg_search_events", "search_events", stg_search_events, ("search_key",),
                    "search_date", "search_date", ("user_id",)),
        StagedTable("stg_impressions", "impressions", stg_impressions, ("impression_key",),
                    "impression_date", "impression_date", ("user_id", "item_id")),
        StagedTable("stg_clicks", "clicks", stg_clicks, ("click_key",), "click_date", "click_date",
                    ("user_id", "item_id")),
        StagedTable("stg_purchases", "purchases", stg_purchases, ("purchase_key",),
                    "purchase_date", "purchase_date", ("buyer_id", "seller_id")),
        StagedTable("stg_notifications", "notifications", stg_notifications, ("notification_key",),
                    "sent_date", "sent_date"),
        StagedTable("stg_lifecycle_events", "lifecycle_events", stg_lifecycle_events, ("event_key",),
                    "event_date", "event_date"),
    ]
}


def stage_all(raw: dict[str, DataFrame], run_ts, names=None) -> dict[str, DataFrame]:
    """Full builds of the staged tables from raw feeds keyed by feed name."""
    out = {}
    for name in names or STAGED:
        spec = STAGED[name]
        out[name] = spec.build(raw[spec.feed], run_ts)
    return out
