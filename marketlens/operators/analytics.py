"""Engagement analytics over the staged tables.

Click-through by position, notification open rates, top search queries per
month, events whose listing key finds no listing, impression-to-search
links, a calendar dimension and approximate distinct users.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import day_of_week, money_sum, month_start, ratio, zero, zero_money
from ..functions.keys import monthly_key
from .combine import merge_on_keys


def position_click_through(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, clicks and their ratio at each result position."""
    merged = merge_on_keys([
        impressions.groupBy("position").agg(F.count(F.lit(1)).alias("i_n")),
        clicks.groupBy("position").agg(F.count(F.lit(1)).alias("c_n")),
    ], ["position"])
    return merged.select("position", zero("i_n").alias("impressions"), zero("c_n").alias("clicks"),
                         ratio(zero("c_n"), zero("i_n")).alias("click_through_rate"))


def notification_engagement(notifications: DataFrame) -> DataFrame:
    """Sent and opened notifications per type and channel."""
    out = notifications.groupBy("notification_type", "channel").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(F.coalesce(F.col("was_opened"), F.lit(False))).alias("opened"))
    return out.select("notification_type", "channel", "sent", "opened",
                      ratio("opened", "sent").alias("open_rate"))


def top_search_queries(searches: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent normalised queries per month, ties by query text.

    A row-number filter over a window lets Spark insert a per-task group
    limit before the shuffle, so only k candidates per month and task move.
    """
    c = F.col
    counted = (searches
               .where(c("search_date").isNotNull() & c("query_normalized").isNotNull()
                      & (c("query_normalized") != ""))
               .groupBy(month_start("search_date").alias("search_month"), "query_normalized")
               .agg(F.count(F.lit(1)).alias("searches"), F.countDistinct("user_id").alias("users")))
    order = Window.partitionBy("search_month").orderBy(c("searches").desc(), c("query_normalized").asc())
    ranked = counted.withColumn("rank", F.row_number().over(order).cast("long")).where(c("rank") <= k)
    return ranked.select("search_month", "rank", "query_normalized", "searches", "users")


def unmatched_item_events(impressions: DataFrame, clicks: DataFrame, purchases: DataFrame,
                          items: DataFrame) -> DataFrame:
    """Per event table and month: events, and those whose item key finds no listing.

    The three event tables are unioned first, so one join against the
    distinct listing keys serves all of them.
    """
    c = F.col
    events = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), month_start(date).alias("event_month"), "item_key",
                  "item_id")
        for name, df, date in [("impressions", impressions, "impression_date"),
                               ("clicks", clicks, "click_date"),
                               ("purchases", purchases, "purchase_date")]
    ])
    known = items.select("item_key").distinct().withColumn("matched", F.lit(True))
    # events without an item id share one key per month and match no listing
    # (listings always carry an id), so they skip the join instead of piling up
    keyed = events.where(c("item_id").isNotNull()).join(known, "item_key", "left")
    unkeyed = events.where(c("item_id").isNull()).withColumn("matched", F.lit(None).cast("boolean"))
    joined = keyed.unionByName(unkeyed)
    return joined.groupBy("table_name", "event_month").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(c("matched").isNull()).alias("unmatched"))


def impression_search_link(impressions: DataFrame, searches: DataFrame) -> DataFrame:
    """Each impression with the search it came from, found in the impression's month.

    Impressions without a search id would all share one key per month and
    can match no search (searches always carry an id), so they bypass the
    join instead of piling into one task; every other impression is joined
    on the monthly search key.
    """
    c = F.col
    imp = impressions.select(
        "impression_key", "user_id", "impression_timestamp", "search_id",
        monthly_key("search_id", "impression_date").alias("link_key"))
    srch = searches.where(c("search_id").isNotNull()).select(
        c("search_key").alias("link_key"), "search_key", "query_normalized", "searched_at")
    joined = imp.where(c("search_id").isNotNull()).join(srch, "link_key", "left")
    delay = F.timestamp_diff("SECOND", c("searched_at"), c("impression_timestamp"))
    linked = joined.select("impression_key", "user_id", "search_key", "query_normalized",
                           F.when(c("search_key").isNotNull(), delay).cast("long")
                           .alias("seconds_after_search"))
    unlinked = imp.where(c("search_id").isNull()).select(
        "impression_key", "user_id", F.lit(None).cast("string").alias("search_key"),
        F.lit(None).cast("string").alias("query_normalized"),
        F.lit(None).cast("long").alias("seconds_after_search"))
    return linked.unionByName(unlinked)


def dim_dates(date_columns: list[DataFrame]) -> DataFrame:
    """Every calendar day between the earliest and latest date of the inputs.

    Each input is a one-column DataFrame of dates; only their min and max
    are aggregated (partially, per task), and the day range is generated
    from those two values.
    """
    bounds = reduce(DataFrame.unionByName, [
        df.select(F.col(df.columns[0]).alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        for df in date_columns
    ]).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_day"))
    d = F.col("date_day")
    dow = day_of_week(d)
    return days.select(
        "date_day", F.year(d).cast("long").alias("year"), F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"), F.dayofmonth(d).cast("long").alias("day_of_month"),
        dow.alias("day_of_week"), dow.isin(1, 7).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"), month_start(d).alias("month_start"))


# Relative standard deviation of the distinct-count sketch; at 1% the
# 5% error bound is five standard deviations away.
APPROX_RSD = 0.01


def approx_daily_active_users(impressions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Impressions and an HyperLogLog++ estimate of distinct users per day."""
    c = F.col
    return (impressions.where(c("impression_date").isNotNull())
            .groupBy(c("impression_date").alias("metric_date"))
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_active_users")))


def approx_item_unique_viewers(impressions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact views and estimated distinct viewers per listing key.

    Sketches merge map-side, so a hot listing or a hot viewer costs one
    sketch per task, not a shuffle of its rows. A sketch is as small as its
    viewers are few, and Spark sorts sketches that memory can't hold.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))  # the error falls with the root of a sketch's 2**size cells
    return impressions.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("total_views"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(size))).alias("approx_unique_viewers"))


def seller_daily_activity(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Listings created, sales and revenue per seller and day.

    Listings count on their listed date under their own seller. A purchase
    reaches the sellers of the distinct (item key, seller) pairs its monthly
    item key matches and counts on its purchase date; sales are distinct
    purchase keys and revenue the sum of amounts over those matches. Rows
    with a null seller or date are left out.
    """
    c = F.col
    listed = (items.where(c("seller_id").isNotNull() & c("listed_date").isNotNull())
              .groupBy("seller_id", c("listed_date").alias("activity_date"))
              .agg(F.count(F.lit(1)).alias("l_n")))
    owners = items.where(c("seller_id").isNotNull()).select("item_key", "seller_id").distinct()
    sold = (purchases.where(c("item_id").isNotNull() & c("purchase_date").isNotNull())
            .select("item_key", "purchase_key", "purchase_amount", "purchase_date")
            .join(owners, "item_key")
            .groupBy("seller_id", c("purchase_date").alias("activity_date"))
            .agg(F.countDistinct("purchase_key").alias("s_n"), money_sum("purchase_amount").alias("rev")))
    merged = merge_on_keys([listed, sold], ["seller_id", "activity_date"])
    return merged.select("seller_id", "activity_date", zero("l_n").alias("new_listings"),
                         zero("s_n").alias("sales"),
                         F.coalesce("rev", zero_money()).alias("revenue"))


def search_zero_result_rate(searches: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per day: searches, those that produced no impression, and their share.

    An impression belongs to the search with its search id in the
    impression's month (the monthly search key). Searches with a null date
    are left out; only distinct keys of impressions are shuffled.
    """
    c = F.col
    shown = (impressions.where(c("search_id").isNotNull())
             .select(monthly_key("search_id", "impression_date").alias("search_key")).distinct()
             .withColumn("hit", F.lit(True)))
    joined = searches.where(c("search_date").isNotNull()).join(shown, "search_key", "left")
    out = joined.groupBy(c("search_date").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(c("hit").isNull()).alias("searches_without_results"))
    return out.select("metric_date", "searches", "searches_without_results",
                      ratio("searches_without_results", "searches").alias("zero_result_rate"))


# Days after a notification within which a purchase by the same member counts.
CONVERSION_WINDOW_DAYS = 7


def notification_conversion(notifications: DataFrame, purchases: DataFrame,
                            window_days: int = CONVERSION_WINDOW_DAYS) -> DataFrame:
    """Per notification type and channel: sent, opened, and followed by a purchase.

    A notification converts when its member buys at or after its send time and
    within ``window_days`` of 24 hours. The range condition becomes an equi-join:
    each distinct (member, send time) is expanded to the days of its window and
    joined to the buyer's first and last purchase time of each day, so the
    fan-out is fixed at ``window_days + 1`` rows whatever the data. The times
    decide on the first and last day; on the days between, any purchase counts.
    """
    c = F.col
    pairs = (notifications.where(c("user_id").isNotNull() & c("sent_at").isNotNull())
             .select("user_id", "sent_at").distinct())
    days = pairs.withColumn("day", F.explode(F.sequence(F.to_date("sent_at"),
                                                        F.date_add(F.to_date("sent_at"), window_days))))
    bought = (purchases.where(c("buyer_id").isNotNull() & c("purchase_timestamp").isNotNull())
              .groupBy(c("buyer_id").alias("user_id"), F.to_date("purchase_timestamp").alias("day"))
              .agg(F.min("purchase_timestamp").alias("first"), F.max("purchase_timestamp").alias("last")))
    until = c("sent_at") + F.expr(f"interval {window_days} days")
    converted = (days.join(bought, ["user_id", "day"]).where((c("last") >= c("sent_at")) & (c("first") <= until))
                 .select("user_id", "sent_at").distinct().withColumn("converted", F.lit(True)))
    flagged = notifications.join(converted, ["user_id", "sent_at"], "left")
    out = flagged.groupBy("notification_type", "channel").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(F.coalesce(c("was_opened"), F.lit(False))).alias("opened"),
        F.count_if(F.coalesce(c("converted"), F.lit(False))).alias("converted"))
    return out.select("notification_type", "channel", "sent", "opened", "converted",
                      ratio("converted", "sent").alias("conversion_rate"))


def purchase_click_latency(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each purchase with the buyer's latest click on the same item key at or before it.

    An as-of join, built from an ordered window and equi-joins. Clicks and
    purchases of one member and item key are cut into minute buckets: a
    window inside each bucket carries the latest click forward to the
    purchases after it, and a purchase with no earlier click in its own
    minute takes the latest click of the earlier minutes from a per-minute
    table (one row per member, item key and minute with events, so its
    window stays bounded: item keys are month-scoped). No window spans a
    member's or a listing's whole history. Ties at one timestamp go to the greatest click
    key. Purchases with a null member, item or time match nothing; every
    purchase row appears once.
    """
    c = F.col
    keys = ["user_id", "item_key", "bucket"]
    click_rows = (clicks.where(c("user_id").isNotNull() & c("item_id").isNotNull()
                               & c("click_timestamp").isNotNull())
                  .select("user_id", "item_key", c("click_timestamp").alias("ts"), "click_key",
                          F.lit(None).cast("string").alias("purchase_key")))
    matchable = c("buyer_id").isNotNull() & c("item_id").isNotNull() & c("purchase_timestamp").isNotNull()
    buy_rows = purchases.where(matchable).select(
        c("buyer_id").alias("user_id"), "item_key", c("purchase_timestamp").alias("ts"),
        F.lit(None).cast("string").alias("click_key"), "purchase_key")
    events = click_rows.unionByName(buy_rows).withColumn("bucket", F.date_trunc("minute", c("ts")))
    is_buy = c("purchase_key").isNotNull() & c("click_key").isNull()
    click_at = F.when(~is_buy, F.struct(c("ts").alias("t"), c("click_key").alias("k")))
    in_hour = (Window.partitionBy(*keys).orderBy(c("ts"), is_buy, c("click_key"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_hour = (events.withColumn("hit", F.last(click_at, ignorenulls=True).over(in_hour))
                 .where(is_buy).select(*keys, "ts", "purchase_key", "hit"))
    per_hour = (events.where(~is_buy).groupBy(*keys)
                .agg(F.max(F.struct(c("ts").alias("t"), c("click_key").alias("k"))).alias("last")))
    buy_hours = events.where(is_buy).select(*keys).distinct()
    all_hours = buy_hours.unionByName(per_hour.select(*keys)).distinct()
    earlier = Window.partitionBy("user_id", "item_key").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (all_hours.join(per_hour, keys, "left")
              .withColumn("before", F.max("last").over(earlier)).select(*keys, "before"))
    matched = same_hour.join(before, keys, "left").select(
        "purchase_key", "ts", F.coalesce("hit", "before").alias("m"))
    found = matched.select(
        "purchase_key", c("m.k").alias("click_key"),
        F.timestamp_diff("SECOND", c("m.t"), c("ts")).cast("long").alias("seconds_since_click"))
    missing = purchases.where(~matchable | matchable.isNull()).select(
        "purchase_key", F.lit(None).cast("string").alias("click_key"),
        F.lit(None).cast("long").alias("seconds_since_click"))
    return found.unionByName(missing)
