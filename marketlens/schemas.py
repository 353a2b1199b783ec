"""Raw feed schemas, names and date columns.

A feed is one of the eight monthly files. Column order is the file order,
which matters because CSV drops are read by position. Timestamps carry no
zone, so they are ``timestamp_ntz`` throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L, S, D, DBL, TS = T.LongType(), T.StringType(), T.DateType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class Feed:
    """One raw feed: its name in drops, its stored table name, schema and keys."""

    name: str          # file name in a drop: raw/YYYY-MM/<name>.csv
    table: str         # stored table name of the raw feed
    schema: T.StructType
    date_col: str      # the feed's own event date
    id_col: str        # the row id, required on load


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in [
        Feed("users", "members", _struct(
            ("user_id", L), ("email", S), ("signup_date", D), ("signup_ts", TS), ("country", S),
            ("city", S), ("age_group", S), ("is_seller", L), ("account_type", S),
            ("signup_channel", S), ("device_type", S), ("marketing_opt_in", L),
            ("is_verified", L), ("status", S)), "signup_date", "user_id"),
        Feed("items", "listings", _struct(
            ("item_id", L), ("seller_id", L), ("title", S), ("category", S), ("price", DBL),
            ("currency", S), ("condition", S), ("listed_date", D), ("created_ts", TS),
            ("status", S)), "listed_date", "item_id"),
        Feed("search_events", "search_events", _struct(
            ("search_id", L), ("user_id", L), ("query", S), ("timestamp", TS),
            ("search_date", D)), "search_date", "search_id"),
        Feed("impressions", "impressions", _struct(
            ("impression_id", L), ("search_id", L), ("user_id", L), ("item_id", L),
            ("position", L), ("timestamp", TS), ("impression_date", D)),
            "impression_date", "impression_id"),
        Feed("clicks", "listing_clicks", _struct(
            ("click_id", L), ("impression_id", L), ("search_id", L), ("user_id", L),
            ("item_id", L), ("position", L), ("click_ts", TS), ("click_date", D)),
            "click_date", "click_id"),
        Feed("purchases", "purchases", _struct(
            ("purchase_id", L), ("item_id", L), ("buyer_id", L), ("seller_id", L),
            ("purchase_amount", DBL), ("platform_fee", DBL), ("payment_method", S),
            ("currency", S), ("purchase_timestamp", TS), ("purchase_date", D)),
            "purchase_date", "purchase_id"),
        Feed("notifications", "notifications", _struct(
            ("notification_id", L), ("user_id", L), ("type", S), ("sent_ts", TS),
            ("sent_date", D), ("opened", L), ("channel", S)), "sent_date", "notification_id"),
        Feed("lifecycle_events", "lifecycle_events", _struct(
            ("event_id", L), ("user_id", L), ("event_type", S), ("timestamp", TS),
            ("event_date", D), ("properties", S)), "event_date", "event_id"),
    ]
}

# Feed order used by loaders and reports.
FEED_NAMES = list(FEEDS)

# Column carrying the month a row arrived in (the drop folder).
DROP_MONTH = "drop_month"


def feed_by_table(table: str) -> Feed:
    for feed in FEEDS.values():
        if feed.table == table:
            return feed
    raise KeyError(table)


def raw_schema(feed: str, with_drop_month: bool = False) -> T.StructType:
    schema = FEEDS[feed].schema
    if with_drop_month:
        schema = T.StructType(list(schema.fields) + [T.StructField(DROP_MONTH, D, True)])
    return schema
