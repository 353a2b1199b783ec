"""Marts: daily KPIs, seller and category performance, cohort retention.

Each aggregates its inputs before joining them (aggregate-before-join keeps
joins small and prevents fan-out), and zero-fills only the measures that
are zero when absent; ratios are taken where the model says, before or
after zero-filling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import (date_literal, money_avg, money_sum, month_start, ratio,
                                ts_literal, zero, zero_money)
from ..functions.keys import PLAIN_KEY, packed_key, plain_id, plain_key
from .combine import merge_on_keys

DAILY_COLUMNS = [
    "metric_date", "purchases", "gross_merchandise_value", "platform_revenue", "avg_order_value",
    "new_listings", "items_sold", "sell_through_rate", "new_users", "daily_active_users", "buyers",
    "sellers", "impressions", "searches", "users_searching", "updated_at",
]


def _daily(df: DataFrame, date_col: str, *aggs) -> DataFrame:
    return (df.where(F.col(date_col).isNotNull())
              .groupBy(F.col(date_col).alias("metric_date")).agg(*aggs))


def mart_daily_metrics(purchases: DataFrame, items: DataFrame, users: DataFrame,
                       impressions: DataFrame, clicks: DataFrame, run_ts,
                       searches: DataFrame | None = None) -> DataFrame:
    """One row per day with any purchase, listing, signup, impression or click.

    Without ``searches`` the ``searches`` and ``users_searching`` columns
    count click rows and clicking users, as the original KPI table does.
    With staged searches they count real searches, and clicks only add days.
    """
    parts = [
        _daily(purchases, "purchase_date",
               # within a day ids tell rows apart as monthly keys do
               F.countDistinct(*plain_id("purchase_id")).alias("purchases_n"),
               money_sum("purchase_amount").alias("gmv"),
               money_sum("platform_fee").alias("revenue"),
               money_avg("purchase_amount").alias("aov"),
               F.countDistinct(*plain_id("item_id")).alias("items_sold_n"),
               F.countDistinct("buyer_id").alias("buyers_n")),
        _daily(items, "listed_date", F.count(F.lit(1)).alias("listings_n"),
               F.countDistinct("seller_id").alias("sellers_n")),
        _daily(users, "signup_date", F.count(F.lit(1)).alias("users_n")),
        _daily(impressions, "impression_date", F.count(F.lit(1)).alias("impressions_n"),
               F.countDistinct("user_id").alias("dau_n")),
    ]
    if searches is None:
        parts.append(_daily(clicks, "click_date", F.count(F.lit(1)).alias("searches_n"),
                            F.countDistinct("user_id").alias("searchers_n")))
    else:
        parts.append(_daily(searches, "search_date", F.count(F.lit(1)).alias("searches_n"),
                            F.countDistinct("user_id").alias("searchers_n")))
        parts.append(clicks.where(F.col("click_date").isNotNull())
                           .select(F.col("click_date").alias("metric_date")).distinct())
    merged = merge_on_keys(parts, ["metric_date"])
    return merged.select(
        "metric_date",
        zero("purchases_n").alias("purchases"),
        F.coalesce("gmv", zero_money()).alias("gross_merchandise_value"),
        F.coalesce("revenue", zero_money()).alias("platform_revenue"),
        F.coalesce("aov", zero_money()).alias("avg_order_value"),
        zero("listings_n").alias("new_listings"),
        zero("items_sold_n").alias("items_sold"),
        ratio("items_sold_n", "listings_n").alias("sell_through_rate"),
        zero("users_n").alias("new_users"),
        zero("dau_n").alias("daily_active_users"),
        zero("buyers_n").alias("buyers"),
        zero("sellers_n").alias("sellers"),
        zero("impressions_n").alias("impressions"),
        zero("searches_n").alias("searches"),
        zero("searchers_n").alias("users_searching"),
        ts_literal(run_ts).alias("updated_at"),
    )


def _item_totals(engagement: DataFrame) -> DataFrame:
    """Item-days summed up to one row an item, so that the join with listings moves no single days. Keys are packed.

    Click-through rates are summed as decimals, which gives the same total in any order.
    """
    rate = F.try_divide(F.col("clicks").cast("decimal(20,0)"), F.col("impressions").cast("decimal(20,0)"))
    return engagement.withColumn("item_key", packed_key("item_key")).groupBy("item_key").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum(rate).alias("rates"), F.count(rate).alias("rated_days"))


def _seller_tier(total_sales):
    return (F.when(total_sales >= 50, "Power Seller")
             .when(total_sales >= 10, "Active Seller")
             .when(total_sales >= 1, "Casual Seller")
             .otherwise("New Seller"))


def mart_seller_performance(items: DataFrame, purchases: DataFrame, engagement: DataFrame,
                            as_of, run_ts) -> DataFrame:
    """One row per seller of staged listings (a null seller is its own row).

    Sales and item-days reach a seller through the listing they match by
    monthly item key, i.e. the listing's seller, not the purchase row's.
    Purchases without an item id cannot match a listing and are left out
    of the join, so their shared key never concentrates in one task.
    """
    c = F.col
    listings = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_if(c("status") == "active").alias("active_listings"),
        F.count_if(c("status") == "sold").alias("sold_listings"),
        money_avg("price").alias("avg_listing_price"),
        F.min("listed_date").alias("first_listing_date"),
        F.max("listed_date").alias("last_listing_date"))
    # Only listings with a seller can pass sales or engagement on.
    with_seller = items.where(c("seller_id").isNotNull())
    item_sellers = with_seller.select(packed_key("item_key").alias("item_key"), "seller_id")
    sales = (purchases.where(c("item_id").isNotNull())
             .select(*plain_key("item_id", "purchase_date"), "purchase_id", "purchase_amount", "platform_fee",
                     "purchase_timestamp")
             .join(with_seller.select(*plain_key("item_id", "listed_date"), "seller_id"), PLAIN_KEY)
             .groupBy("seller_id").agg(
                 # matched rows share their listing's month, so this counts monthly purchase keys
                 F.countDistinct(*plain_id("purchase_id"), "month_number").alias("s_sales"),
                 money_sum("purchase_amount").alias("s_revenue"),
                 money_sum(c("purchase_amount") - c("platform_fee")).alias("s_net"),
                 money_avg("purchase_amount").alias("s_avg"),
                 F.min("purchase_timestamp").alias("first_sale_date"),
                 F.max("purchase_timestamp").alias("last_sale_date")))
    engaged = (_item_totals(engagement).join(item_sellers, "item_key")
               .groupBy("seller_id").agg(
                   F.sum("impressions").alias("e_impressions"),
                   F.sum("clicks").alias("e_clicks"),
                   ratio(F.sum("rates"), F.sum("rated_days")).alias("e_ctr")))
    out = listings.join(sales, "seller_id", "left").join(engaged, "seller_id", "left")
    return out.select(
        "seller_id", "total_listings", "active_listings", "sold_listings",
        ratio("sold_listings", "total_listings").alias("sell_through_rate"),
        "avg_listing_price",
        zero("s_sales").alias("total_sales"),
        F.coalesce("s_revenue", zero_money()).alias("total_revenue"),
        F.coalesce("s_net", zero_money()).alias("net_revenue"),
        F.coalesce("s_avg", zero_money()).alias("avg_sale_price"),
        zero("e_impressions").alias("total_impressions"),
        zero("e_clicks").alias("total_clicks"),
        F.coalesce("e_ctr", F.lit(0.0)).alias("avg_click_through_rate"),
        "first_listing_date", "last_listing_date", "first_sale_date", "last_sale_date",
        F.datediff(date_literal(as_of), c("last_listing_date")).cast("long").alias("days_since_last_listing"),
        _seller_tier(c("s_sales")).alias("seller_tier"),
        ts_literal(run_ts).alias("updated_at"),
    )


def mart_category_performance(items: DataFrame, purchases: DataFrame, engagement: DataFrame,
                              run_ts) -> DataFrame:
    """One row per listed (category, title); the title is the sub-category.

    Sales count distinct bare ``purchase_id`` (equal ids of different months
    count once). Groups with a null category or title get no sales or
    engagement, as the plain equality join of the original model implies.
    """
    c = F.col
    groups = items.groupBy("category", c("title").alias("sub_category")).agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_if(c("status") == "active").alias("active_listings"),
        F.count_if(c("status") == "sold").alias("sold_listings"),
        F.count_if(c("status") == "removed").alias("removed_listings"),
        money_avg("price").alias("avg_price"))
    keyed = (items.where(c("category").isNotNull() & c("title").isNotNull())
             .select("item_key", "item_id", "category", c("title").alias("sub_category"), "listed_date"))
    sales = (purchases.where(c("item_id").isNotNull())
             .select(*plain_key("item_id", "purchase_date"), "purchase_id", "purchase_amount", "purchase_date")
             .join(keyed.select(*plain_key("item_id", "listed_date"), "category", "sub_category", "listed_date"), PLAIN_KEY)
             .groupBy("category", "sub_category").agg(
                 F.countDistinct("purchase_id").alias("s_sales"),
                 money_sum("purchase_amount").alias("s_revenue"),
                 money_avg("purchase_amount").alias("s_avg"),
                 F.avg(F.datediff("purchase_date", "listed_date")).alias("s_days")))
    engaged = (_item_totals(engagement)
               .join(keyed.select(packed_key("item_key").alias("item_key"), "category", "sub_category"), "item_key")
               .groupBy("category", "sub_category").agg(
                   F.sum("impressions").alias("e_impressions"),
                   F.sum("clicks").alias("e_clicks"),
                   ratio(F.sum("rates"), F.sum("rated_days")).alias("e_ctr")))
    keys = ["category", "sub_category"]
    out = groups.join(sales, keys, "left").join(engaged, keys, "left")
    return out.select(
        "category", "sub_category", "total_listings", "active_listings", "sold_listings",
        "removed_listings", ratio("sold_listings", "total_listings").alias("sell_through_rate"),
        "avg_price",
        F.coalesce("s_avg", zero_money()).alias("avg_sale_price"),
        zero("s_sales").alias("total_sales"),
        F.coalesce("s_revenue", zero_money()).alias("total_revenue"),
        F.coalesce("s_days", F.lit(0.0)).alias("avg_days_to_sell"),
        zero("e_impressions").alias("total_impressions"),
        zero("e_clicks").alias("total_clicks"),
        F.coalesce("e_ctr", F.lit(0.0)).alias("avg_click_through_rate"),
        ratio("s_sales", "e_clicks").alias("click_to_purchase_rate"),
        ts_literal(run_ts).alias("updated_at"),
    )


def _month_index(d):
    return F.year(d) * 12 + F.month(d)


def mart_cohort_retention(users: DataFrame, lifecycle: DataFrame, run_ts) -> DataFrame:
    """Signup-month cohorts against months with a lifecycle event.

    A member re-sent with another signup month belongs to both cohorts.
    Only (user, month) pairs are shuffled: both sides are deduplicated
    before the join, which exact distinct counts allow.
    """
    c = F.col
    cohorts = users.select("user_id", month_start("signup_date").alias("cohort_month")).distinct()
    sizes = cohorts.groupBy("cohort_month").agg(F.countDistinct("user_id").alias("cohort_size"))
    activity = (lifecycle.where(c("user_id").isNotNull())
                .select("user_id", month_start("event_date").alias("activity_month")).distinct())
    cells = (cohorts.where(c("user_id").isNotNull() & c("cohort_month").isNotNull())
             .join(activity, "user_id")
             .groupBy("cohort_month", "activity_month")
             .agg(F.countDistinct("user_id").alias("active_users")))
    out = cells.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "cohort_size", "activity_month",
        (_month_index(c("activity_month")) - _month_index(c("cohort_month"))).cast("long")
        .alias("months_since_signup"),
        "active_users", ratio("active_users", "cohort_size").alias("retention_rate"),
        ts_literal(run_ts).alias("updated_at"),
    )


def seller_cohort_retention(items: DataFrame) -> DataFrame:
    """Sellers by the month of their first listing, and their share listing again each month.

    Only (seller, month) pairs are shuffled: listings are reduced to distinct
    seller months before the cohort join. Listings with a null seller or
    date are left out.
    """
    c = F.col
    months = (items.where(c("seller_id").isNotNull() & c("listed_date").isNotNull())
              .select("seller_id", month_start("listed_date").alias("activity_month")).distinct())
    first = months.groupBy("seller_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = (months.join(first, "seller_id").groupBy("cohort_month", "activity_month")
             .agg(F.count(F.lit(1)).alias("active_sellers")))
    out = cells.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "cohort_size", "activity_month",
        (_month_index(c("activity_month")) - _month_index(c("cohort_month"))).cast("long")
        .alias("months_since_first_listing"),
        "active_sellers", ratio("active_sellers", "cohort_size").alias("retention_rate"))
