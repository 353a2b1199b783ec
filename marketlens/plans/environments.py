"""Small copies of the raw tables for development environments."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import month_start
from ..operators.quality import union_all
from ..schemas import FEEDS, feed_by_table
from ..sources.tables import read_feed, table_path
from .concurrency import run_all

# Columns that name a member, and those by which a chosen member's own rows are found.
MEMBER_COLUMNS = ("user_id", "buyer_id", "seller_id")
OWN_COLUMNS = {"listings": ("seller_id",), "purchases": ("buyer_id",)}

# Each table after all that refer to it, so one pass follows every reference.
LEVELS = [["listing_clicks", "purchases", "notifications", "lifecycle_events"], ["impressions"],
          ["search_events", "listings"], ["members"]]
REFERRED_BY = {"impressions": ("impression_id", ["listing_clicks"]),
               "search_events": ("search_id", ["listing_clicks", "impressions"]),
               "listings": ("item_id", ["listing_clicks", "purchases", "impressions"])}


def masked_email(email: Column, key: str) -> Column:
    """An address that stands for ``email``: equal ones stay equal, and only the key's holder can test a guess."""
    return F.when(email.isNotNull(), F.concat(F.sha2(F.concat(F.lit(key), email), 256), F.lit("@masked.invalid")))


def _referred_members(kept: dict[str, DataFrame]) -> DataFrame:
    ids = [df.select(F.col(c).alias("user_id")) for df in kept.values() for c in MEMBER_COLUMNS if c in df.columns]
    return union_all(ids).where(F.col("user_id").isNotNull()).distinct()


def _referred_rows(kept: dict[str, DataFrame], table: str) -> DataFrame:
    """Ids and months of the rows of a table to which rows of others refer, each within its own month."""
    ident, sources = REFERRED_BY[table]
    found = [kept[t].select(ident, month_start(feed_by_table(t).date_col).alias("_month")) for t in sources]
    return union_all(found).dropna().distinct()


def _kept_rows(df: DataFrame, table: str, own: Column, kept: dict[str, DataFrame]) -> DataFrame:
    if table == "members":
        referred, keys = _referred_members(kept), ["user_id"]
    elif table in REFERRED_BY:
        referred, keys = _referred_rows(kept, table), [REFERRED_BY[table][0], "_month"]
        df = df.withColumn("_month", month_start(feed_by_table(table).date_col))
    else:
        return df.where(own)
    joined = df.join(referred.withColumn("_referred", F.lit(True)), keys, "left")
    return joined.where(own | F.col("_referred")).drop("_month", "_referred")


def copy_environment(spark: SparkSession, source: str, target: str, chosen: Callable[[Column], Column],
                     mask_key: str | None = None) -> DataFrame:
    """Copy some members with all they did from one data folder to another; rows per table, in all and kept.

    ``chosen`` tells from a column of member ids which to copy, for instance
    ``lambda ids: ids.isin(10, 20)``. Their own rows are kept, and then every row
    to which a kept row refers, so a reference that holds in ``source`` holds in
    ``target`` too. Members kept only because a row refers to them don't bring
    their own activity. Repeated rows stay repeated; null ids and dates refer to
    nothing. Mail addresses are masked with ``mask_key``, or a new random key that
    nobody keeps. ``target`` is a data folder like ``source``; its tables are
    replaced.
    """
    mask_key = mask_key or secrets.token_hex(16)
    kept: dict[str, DataFrame] = {}

    def copy(table: str) -> None:
        df = read_feed(spark, source, feed_by_table(table).name)
        own = reduce(Column.__or__, [chosen(F.col(c)) for c in OWN_COLUMNS.get(table, ("user_id",))])
        rows = _kept_rows(df, table, F.coalesce(own, F.lit(False)), kept).select(*df.columns)
        if "email" in rows.columns:
            rows = rows.withColumn("email", masked_email(F.col("email"), mask_key))
        rows.write.mode("overwrite").parquet(table_path(target, table))

    for level in LEVELS:
        run_all([partial(copy, table) for table in level], len(level))
        kept.update({t: read_feed(spark, target, feed_by_table(t).name) for t in level})
    count, none = F.count(F.lit(1)), F.lit(0).cast("long")
    counts = []
    for name, feed in FEEDS.items():
        table = F.lit(feed.table).alias("table_name")
        counts.append(read_feed(spark, source, name).agg(count.alias("n")).select(table, F.col("n").alias("rows_total"), none.alias("rows_kept")))
        counts.append(kept[feed.table].agg(count.alias("n")).select(table, none.alias("rows_total"), F.col("n").alias("rows_kept")))
    return union_all(counts).groupBy("table_name").agg(F.sum("rows_total").alias("rows_total"), F.sum("rows_kept").alias("rows_kept"))
