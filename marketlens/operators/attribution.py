"""What search queries bring: views, clicks, purchases and revenue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import MONEY_TOTAL, month_start

MEASURES = ("searches", "impressions", "clicks", "purchases")


def _measured(rows: DataFrame, keys: list, **given) -> DataFrame:
    """Rows per key with every measure, those not given being zero."""
    zero = F.lit(0)
    sums = [F.sum(given.get(m, zero)).cast("long").alias(m) for m in MEASURES]
    return rows.groupBy(*keys).agg(*sums, F.coalesce(F.sum(given.get("revenue", zero)), zero).cast(MONEY_TOTAL).alias("revenue"))


def last_click_searches(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per month and search of the buyer's latest click on the listing.

    The click must lie in the purchase's month, at or before its time. Both sides are
    summed by second first, so a window holds at most a month's seconds, however often a member clicks.
    """
    c = F.col
    keys = ["user_id", "item_id", "month", "at"]
    clicked = clicks.select("user_id", "item_id", month_start("click_date").alias("month"), c("click_timestamp").alias("at"),
                            F.struct("click_id", "search_id").alias("click"), F.lit(0).alias("n"), F.lit(None).cast(MONEY_TOTAL).alias("amount"))
    bought = purchases.select(c("buyer_id").alias("user_id"), "item_id", month_start("purchase_date").alias("month"), c("purchase_timestamp").alias("at"),
                              F.lit(None).cast(clicked.schema["click"].dataType).alias("click"), F.lit(1).alias("n"), c("purchase_amount").cast(MONEY_TOTAL).alias("amount"))
    # what lacks a part of the key matches nothing, so all of it can share one row
    known = reduce(lambda a, b: a & b, [c(k).isNotNull() for k in keys])
    rows = clicked.where(known).unionByName(bought.select(*[F.when(known, c(k)).alias(k) for k in keys], "click", "n", "amount"))
    moments = rows.groupBy(*keys).agg(F.max("click").alias("click"), F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("user_id", "item_id", "month").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    latest = moments.withColumn("click", F.last("click", ignorenulls=True).over(so_far)).where("n > 0")
    return _measured(latest, [c("click.search_id").alias("search_id"), "month"], purchases=c("n"), revenue=c("amount"))


def search_query_performance(searches: DataFrame, impressions: DataFrame, clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per normalised query: searches, impressions, clicks, purchases and revenue.

    Takes staged tables. Impressions and clicks belong to the query of their search,
    by search id and month; of several queries, to the first one in code-point
    order. Purchases follow the buyer's latest click, see ``last_click_searches``.
    What finds no query counts in the row of the null query, so each column adds
    up to its table.
    """
    one = F.lit(1)
    by_search = reduce(DataFrame.unionByName, [
        _measured(impressions, ["search_id", month_start("impression_date").alias("month")], impressions=one),
        _measured(clicks, ["search_id", month_start("click_date").alias("month")], clicks=one),
        last_click_searches(clicks, purchases),
    ])
    by_search = by_search.groupBy("search_id", "month").agg(*[F.sum(m).alias(m) for m in (*MEASURES, "revenue")])
    queries = searches.groupBy("search_id", month_start("search_date").alias("month")).agg(F.min("query_normalized").alias("query_normalized"))
    led_to = by_search.join(queries, ["search_id", "month"], "left").drop("search_id", "month")
    every = _measured(searches, ["query_normalized"], searches=one).unionByName(led_to)
    return every.groupBy("query_normalized").agg(*[F.sum(m).alias(m) for m in MEASURES], F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))
