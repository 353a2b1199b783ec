"""Runnable jobs: each takes a Spark session and a data folder of raw feeds.

A data folder holds the eight raw feed tables as Parquet (``members``,
``listings``, ``search_events``, ``impressions``, ``listing_clicks``,
``purchases``, ``notifications``, ``lifecycle_events``), each row carrying
the ``drop_month`` it arrived in. Every job reads whole tables and returns a
DataFrame; jobs that store tables do so under a fresh folder in the
cluster's shared checkpoint folder and return what they stored, read back.

``RUN_TS`` and ``AS_OF`` are the fixed run timestamp and reporting date used
when a job is run without its own, so results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import rules
from .operators import alerts, analytics, attribution, buyers, dimensions, drift, facts, history, marts, quality, sampling, staging, visits
from .plans import environments, incremental, refresh, storage
from .schemas import FEEDS, feed_by_table
from .session import new_work_dir
from .sources import csv
from .sources.tables import read_feed, read_table, table_path

RUN_TS = dt.datetime(2026, 3, 1, 0, 0, 0)
AS_OF = dt.date(2026, 3, 1)


def staged(spark: SparkSession, root: str, name: str, run_ts=RUN_TS) -> DataFrame:
    """Full build of one staged table from its raw feed."""
    spec = staging.STAGED[name]
    return spec.build(read_feed(spark, root, spec.feed, with_drop_month=False), run_ts)


def _stager(spark, root):
    """A function giving full staged builds by table name."""
    def build(name):
        return staged(spark, root, name)
    return build


# Staging ---------------------------------------------------------------------

def stg_users(spark, root):
    """Typed member rows with boolean flags; one row per raw row."""
    return staged(spark, root, "stg_users")


def stg_items(spark, root):
    """Listings keyed by id and listing month, with decimal price and sold date."""
    return staged(spark, root, "stg_items")


def stg_search_events(spark, root):
    """Searches keyed by id and month, with the query normalised."""
    return staged(spark, root, "stg_search_events")


def stg_impressions(spark, root):
    """Impressions keyed by id and month; the listing keyed in the impression's month."""
    return staged(spark, root, "stg_impressions")


def stg_clicks(spark, root):
    """Clicks keyed by id and month; the listing keyed in the click's month."""
    return staged(spark, root, "stg_clicks")


def stg_purchases(spark, root):
    """Purchases with decimal money, payout and calendar parts."""
    return staged(spark, root, "stg_purchases")


def stg_notifications(spark, root):
    """Notifications keyed by id and month with a boolean opened flag."""
    return staged(spark, root, "stg_notifications")


def stg_lifecycle_events(spark, root):
    """Lifecycle events keyed by id and month, properties left as text."""
    return staged(spark, root, "stg_lifecycle_events")


def monthly_key(spark, root):
    """Each listing row's monthly key: id plus month of its listed date."""
    from .functions.keys import monthly_key as mk
    raw = read_feed(spark, root, "items", with_drop_month=False)
    return raw.select("item_id", "listed_date", mk("item_id", "listed_date").alias("item_key"))


# Models ------------------------------------------------------------------------

def mart_daily_metrics(spark, root):
    """Daily KPIs: orders, revenue, supply, new and active users, engagement."""
    s = _stager(spark, root)
    return marts.mart_daily_metrics(s("stg_purchases"), s("stg_items"), s("stg_users"),
                                    s("stg_impressions"), s("stg_clicks"), RUN_TS)


def daily_metrics_with_searches(spark, root):
    """Daily KPIs with searches counted from real search events."""
    s = _stager(spark, root)
    return marts.mart_daily_metrics(s("stg_purchases"), s("stg_items"), s("stg_users"),
                                    s("stg_impressions"), s("stg_clicks"), RUN_TS,
                                    searches=s("stg_search_events"))


def entry_daily_metrics(spark, root):
    """Flagship: raw feeds to staged tables to the daily KPI table, in one job."""
    return mart_daily_metrics(spark, root)


def dim_users(spark, root):
    """Member dimension with lifetime activity, segment and activity status."""
    s = _stager(spark, root)
    return dimensions.dim_users(s("stg_users"), s("stg_lifecycle_events"), s("stg_purchases"),
                                s("stg_items"), AS_OF, RUN_TS)


def dim_items(spark, root):
    """Listing dimension with lifetime views, clicks and click-through rate."""
    s = _stager(spark, root)
    return dimensions.dim_items(s("stg_items"), s("stg_impressions"), s("stg_clicks"), RUN_TS)


def fct_purchases(spark, root):
    """Purchases with calendar parts and the matched listing's attributes."""
    s = _stager(spark, root)
    return facts.fct_purchases(s("stg_purchases"), s("stg_items"), RUN_TS)


def fct_item_engagement(spark, root):
    """Impressions, clicks and distinct users per listing and day."""
    s = _stager(spark, root)
    return facts.fct_item_engagement(s("stg_impressions"), s("stg_clicks"), s("stg_items"), RUN_TS)


def _stored_engagement(spark, root):
    """Build fct_item_engagement, store it and read it back for the marts."""
    work = new_work_dir(spark, "engagement")
    refresh.write_model(fct_item_engagement(spark, root), work, "fct_item_engagement")
    return storage.read_stored(spark, work, "fct_item_engagement")


def mart_seller_performance(spark, root):
    """Per seller: listings, sales, revenue, engagement and tier."""
    s = _stager(spark, root)
    return marts.mart_seller_performance(s("stg_items"), s("stg_purchases"),
                                         _stored_engagement(spark, root), AS_OF, RUN_TS)


def mart_category_performance(spark, root):
    """Per category and title: listings, sales, days to sell and engagement."""
    s = _stager(spark, root)
    return marts.mart_category_performance(s("stg_items"), s("stg_purchases"),
                                           _stored_engagement(spark, root), RUN_TS)


def mart_cohort_retention(spark, root):
    """Monthly signup cohorts and their share active in each later month."""
    s = _stager(spark, root)
    return marts.mart_cohort_retention(s("stg_users"), s("stg_lifecycle_events"), RUN_TS)


def fct_user_engagement(spark, root):
    """Searches, clicks and purchases per member and day."""
    s = _stager(spark, root)
    return facts.fct_user_engagement(s("stg_search_events"), s("stg_clicks"), s("stg_purchases"))


def fct_conversion_funnel(spark, root):
    """Daily search-to-purchase funnel with step conversion rates."""
    s = _stager(spark, root)
    return facts.fct_conversion_funnel(s("stg_search_events"), s("stg_impressions"),
                                       s("stg_clicks"), s("stg_purchases"))


# Analytics -------------------------------------------------------------------

def position_click_through(spark, root):
    """Impressions, clicks and click-through at each result position."""
    s = _stager(spark, root)
    return analytics.position_click_through(s("stg_impressions"), s("stg_clicks"))


def notification_engagement(spark, root):
    """Notifications sent, opened and open rate per type and channel."""
    return analytics.notification_engagement(staged(spark, root, "stg_notifications"))


def top_search_queries(spark, root):
    """The ten most frequent normalised queries of each month."""
    return analytics.top_search_queries(staged(spark, root, "stg_search_events"), 10)


def unmatched_item_events(spark, root):
    """Events whose monthly item key finds no listing, per table and month."""
    s = _stager(spark, root)
    return analytics.unmatched_item_events(s("stg_impressions"), s("stg_clicks"),
                                           s("stg_purchases"), s("stg_items"))


def impression_search_link(spark, root):
    """Each impression linked to its search in the same month, with the delay."""
    s = _stager(spark, root)
    return analytics.impression_search_link(s("stg_impressions"), s("stg_search_events"))


def dim_dates(spark, root):
    """Calendar days from the earliest to the latest date in the feeds."""
    cols = [read_feed(spark, root, name, with_drop_month=False).select(spec.date_col)
            for name, spec in FEEDS.items()]
    return analytics.dim_dates(cols)


def approx_daily_active_users(spark, root):
    """Daily impressions and estimated distinct active users."""
    return analytics.approx_daily_active_users(read_feed(spark, root, "impressions"))


def approx_item_unique_viewers(spark, root):
    """Exact views and estimated distinct viewers per listing."""
    return analytics.approx_item_unique_viewers(staged(spark, root, "stg_impressions"))


def members_snapshot_scd2(spark, root):
    """Type-2 history of member attributes across monthly drops."""
    raw = read_feed(spark, root, "users")
    staged_rows = staging.stg_users(raw, RUN_TS, keep=("drop_month",))
    return history.members_snapshot_scd2(staged_rows)


def seller_daily_activity(spark, root):
    """Listings created, sales and revenue per seller and day."""
    s = _stager(spark, root)
    return analytics.seller_daily_activity(s("stg_items"), s("stg_purchases"))


def search_zero_result_rate(spark, root):
    """Per day: searches, searches without any impression, and their share."""
    s = _stager(spark, root)
    return analytics.search_zero_result_rate(s("stg_search_events"), s("stg_impressions"))


def seller_cohort_retention(spark, root):
    """Sellers by first listing month and their share listing again in later months."""
    return marts.seller_cohort_retention(staged(spark, root, "stg_items"))


def notification_conversion(spark, root):
    """Notifications per type and channel followed by a purchase within seven days."""
    s = _stager(spark, root)
    return analytics.notification_conversion(s("stg_notifications"), s("stg_purchases"))


def member_visits(spark, root):
    """Each member's visits: searches, impressions, clicks and purchases with no pause of over 30 minutes."""
    s = _stager(spark, root)
    return visits.member_visits(s("stg_search_events"), s("stg_impressions"), s("stg_clicks"), s("stg_purchases"))


def search_query_performance(spark, root):
    """Searches, impressions, clicks, purchases and revenue per normalised query."""
    s = _stager(spark, root)
    return attribution.search_query_performance(s("stg_search_events"), s("stg_impressions"), s("stg_clicks"), s("stg_purchases"))


def purchases_by_member_status(spark, root):
    """Each purchase with the buyer's and seller's status and account type on its day."""
    return history.purchases_by_member_status(staged(spark, root, "stg_purchases"), members_snapshot_scd2(spark, root))


def daily_metric_alerts(spark, root):
    """Daily figures that stand out from the same weekday of the eight weeks before."""
    return alerts.daily_metric_alerts(mart_daily_metrics(spark, root))


# Data quality ------------------------------------------------------------------

def latest_drop(spark, root):
    """The most recent drop month in the members feed (the month just loaded)."""
    return read_feed(spark, root, "users").agg(F.max("drop_month")).first()[0]


def _raw_tables(spark, root):
    return {FEEDS[n].table: read_feed(spark, root, n) for n in FEEDS}


def check_not_null(spark, root):
    """Null counts for each required column of the raw feeds."""
    return quality.check_not_null(_raw_tables(spark, root), rules.RAW_NOT_NULL)


def check_unique(spark, root):
    """Key values held by more than one row in raw members and each staged table."""
    tables = {"members": read_feed(spark, root, "users")}
    tables.update({n: staged(spark, root, n) for n in staging.STAGED})
    return quality.check_unique(tables, rules.UNIQUE_KEYS)


def check_accepted_values(spark, root):
    """Enum values outside their accepted lists in the raw feeds."""
    return quality.check_accepted_values(_raw_tables(spark, root), rules.RAW_ACCEPTED)


MEASURED = [("listings", "price"), ("impressions", "position"), ("listing_clicks", "position"),
            ("purchases", "purchase_amount"), ("purchases", "platform_fee")]


def drop_drift_report(spark, root):
    """Row counts, null shares and value shifts of every column in each drop, against the drop before."""
    return drift.drop_drift_report(_raw_tables(spark, root), [(t, c) for t, c, _ in rules.RAW_ACCEPTED], MEASURED)


def check_relationships(spark, root):
    """Sellers of the seller mart missing from the user dimension."""
    child = mart_seller_performance(spark, root)
    parent = dim_users(spark, root)
    return quality.check_relationships(child, "seller_id", parent, "user_id").select("seller_id")


def check_non_negative(spark, root):
    """Staged purchases with a negative amount."""
    return quality.check_non_negative(staged(spark, root, "stg_purchases")).select(
        "purchase_key", "purchase_id", "purchase_date", "purchase_amount")


def check_month_loaded(spark, root):
    """Rows the latest month already holds in purchases, clicks, impressions, searches."""
    month = latest_drop(spark, root)
    tables = {t: (read_feed(spark, root, feed_by_table(t).name), feed_by_table(t).date_col)
              for t in ("purchases", "listing_clicks", "impressions", "search_events")}
    return quality.check_month_loaded(tables, month)


def check_month_non_empty(spark, root):
    """At least one member signed up in the latest month."""
    return quality.check_month_non_empty(read_feed(spark, root, "users"), latest_drop(spark, root))


def check_purchase_amounts(spark, root):
    """Raw purchases with a non-positive amount, or a null amount in the latest month."""
    return quality.check_purchase_amounts(read_feed(spark, root, "purchases"), latest_drop(spark, root))


def check_orphan_buyers(spark, root):
    """The latest month's purchases whose buyer is not a member."""
    return quality.check_orphan_buyers(read_feed(spark, root, "purchases"),
                                       read_feed(spark, root, "users"), latest_drop(spark, root))


def table_profile(spark, root):
    """Row count and click-date range of the clicks feed."""
    return quality.table_profile(read_feed(spark, root, "clicks"), "clicks", "click_date")


def row_count_summary(spark, root):
    """Row counts of the eight raw feeds under their feed names."""
    return quality.row_count_summary({n: read_feed(spark, root, n) for n in FEEDS})


def quality_report(spark, root):
    """All 91 declared rules over the raw feeds and the stored full model builds.

    The sixteen tables are built and stored once (as after a model run), so
    each model is computed once however many rules read it.
    """
    work = new_work_dir(spark, "quality")
    tables = {n: read_feed(spark, root, n) for n in FEEDS}
    tables.update(refresh.refresh_models(spark, _history_raw(spark, root), work, AS_OF, RUN_TS,
                                         full_refresh=True))
    return quality.quality_report(tables, rules.RULES)


# Sampling ----------------------------------------------------------------------

SAMPLE_SEED = 42


def sample_weighted(spark, root):
    """10,000 impressions drawn without replacement, weight 1/sqrt(position)."""
    imp = read_feed(spark, root, "impressions")
    return sampling.sample_weighted(imp, 10000, 1.0 / F.sqrt(F.col("position")), SAMPLE_SEED)


def sample_exact(spark, root):
    """A uniform sample of 1,000 listings without replacement."""
    return sampling.sample_exact(read_feed(spark, root, "items"), 1000, SAMPLE_SEED)


def resample_weighted(spark, root):
    """5,000 member draws with replacement; sellers weigh 4, others 1."""
    members = read_feed(spark, root, "users")
    weight = F.when(F.col("is_seller") == 1, F.lit(4)).otherwise(F.lit(1))
    drawn = sampling.resample_weighted(members.select("user_id", "is_seller", "signup_date"), 5000,
                                       weight, SAMPLE_SEED)
    return drawn.select("draw", "user_id", "is_seller", "signup_date")


# Incremental refresh -------------------------------------------------------------

def incremental_filter(spark, root):
    """The latest drop of impressions, keeping rows dated after the earlier drops' mark."""
    imp = read_feed(spark, root, "impressions")
    month = imp.agg(F.max("drop_month")).first()[0]
    target = imp.where(F.col("drop_month") < F.lit(month))
    source = imp.where(F.col("drop_month") == F.lit(month))
    mark = incremental.high_water_mark(target, "impression_date")
    return incremental.incremental_filter(source, mark, "impression_date", 0)


def incremental_upsert(spark, root):
    """Staged members of the latest drop merged into those of the earlier drops."""
    raw = read_feed(spark, root, "users")
    month = raw.agg(F.max("drop_month")).first()[0]
    target = staging.stg_users(raw.where(F.col("drop_month") < F.lit(month)), RUN_TS)
    batch = staging.stg_users(raw.where(F.col("drop_month") == F.lit(month)), RUN_TS)
    work = new_work_dir(spark, "upsert")
    refresh.write_model(target, work, "stg_users")
    refresh.upsert_stored(spark, work, "stg_users", batch, ["user_id"])
    return storage.read_stored(spark, work, "stg_users")


def partitioned_clustered_write(spark, root):
    """Staged clicks stored by click month, sorted by date, user and item, read back."""
    work = new_work_dir(spark, "clicks")
    clicks = staged(spark, root, "stg_clicks")
    storage.write_partitioned(clicks, work, "stg_clicks", "click_date", ("user_id", "item_id"))
    return storage.read_stored(spark, work, "stg_clicks").select(*clicks.columns)


def _history_raw(spark, root, upto=None):
    feeds = {n: read_feed(spark, root, n) for n in FEEDS}
    if upto is not None:
        feeds = {n: df.where(F.col("drop_month") <= F.lit(upto)) for n, df in feeds.items()}
    return {n: df.drop("drop_month") for n, df in feeds.items()}


def drop_months(spark, root):
    """The drop months present in any feed, in order."""
    months = reduce(DataFrame.union, [read_feed(spark, root, n).select("drop_month").distinct() for n in FEEDS])
    return sorted(r[0] for r in months.distinct().collect() if r[0] is not None)


def replay_refresh(spark, root, work, lookback_days=0, as_of=AS_OF, run_ts=RUN_TS):
    """Run the incremental refresh once after each drop, in drop order."""
    tables = None
    for month in drop_months(spark, root):
        tables = refresh.refresh_models(spark, _history_raw(spark, root, month), work, as_of, run_ts,
                                        lookback_days=lookback_days)
    return tables


def refresh_models(spark, root):
    """Monthly incremental refresh replayed over every drop; row counts of the 16 tables."""
    work = new_work_dir(spark, "refresh")
    tables = replay_refresh(spark, root, work)
    return refresh.row_counts(tables)


def refresh_models_full(spark, root):
    """Full rebuild of the 16 tables from every raw row; their row counts."""
    work = new_work_dir(spark, "full")
    tables = refresh.refresh_models(spark, _history_raw(spark, root), work, AS_OF, RUN_TS, full_refresh=True)
    return refresh.row_counts(tables)


LOOKBACK_DAYS = 35


def late_row_lookback_refresh(spark, root):
    """Incremental refresh with a 35-day lookback; the daily KPI table as stored."""
    work = new_work_dir(spark, "lookback")
    tables = replay_refresh(spark, root, work, lookback_days=LOOKBACK_DAYS)
    return tables["mart_daily_metrics"].select(*marts.DAILY_COLUMNS)


# Monthly drops -----------------------------------------------------------------

def csv_export_monthly(spark, root):
    """All eight feeds written as monthly headed-CSV drops; rows per feed and month."""
    work = new_work_dir(spark, "export")
    return csv.csv_export_monthly(spark, {n: read_feed(spark, root, n) for n in FEEDS}, work)


# Streaming ---------------------------------------------------------------------

def streaming_item_engagement(spark, root):
    """Item-day impression and click counts kept current from two streams."""
    from .streaming import engagement
    out = new_work_dir(spark, "stream-items")
    return engagement.streaming_item_engagement(
        spark, engagement.table_stream(spark, root, "impressions"),
        engagement.table_stream(spark, root, "clicks"), out)


def streaming_daily_kpis(spark, root):
    """Daily impressions, active users, clicks, purchases and GMV from three streams."""
    from .streaming import engagement
    out = new_work_dir(spark, "stream-kpis")
    return engagement.streaming_daily_kpis(
        spark, engagement.table_stream(spark, root, "impressions"),
        engagement.table_stream(spark, root, "clicks"),
        engagement.table_stream(spark, root, "purchases"), out)


def realtime_event_stream(spark, root):
    """Impressions, clicks and purchases published as events to a bus, consumed into daily KPIs."""
    from .streaming import engagement, events
    work = new_work_dir(spark, "events")
    return events.realtime_event_stream(
        spark, engagement.table_stream(spark, root, "impressions"),
        engagement.table_stream(spark, root, "clicks"),
        engagement.table_stream(spark, root, "purchases"), work)



def purchase_click_latency(spark, root):
    """Each purchase with the buyer's latest earlier click on the same listing key."""
    s = _stager(spark, root)
    return analytics.purchase_click_latency(s("stg_purchases"), s("stg_clicks"))


def next_month_buyers(spark, root):
    """Every member's chance of buying in the month before the reporting date, learned from earlier months."""
    cutoff = (AS_OF.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    return buyers.next_month_buyers(*[read_feed(spark, root, n) for n in ("users", "search_events", "clicks", "purchases")], cutoff)


def dev_environment_copy(spark, root):
    """A tenth of the members copied with all they did and all it refers to; rows per table, in all and kept."""
    return environments.copy_environment(spark, root, new_work_dir(spark, "environment"), lambda ids: ids % 10 == 0)


def bus_file_reconciliation(spark, root):
    """Events that the message bus and the monthly files don't both hold in the same versions."""
    from .streaming import bus
    files = bus.file_events(*[read_feed(spark, root, n) for n in ("impressions", "clicks", "purchases")])
    return bus.bus_file_reconciliation(bus.bus_events(read_table(spark, root, "bus_messages")), files)


def live_bus_kpis(spark, root):
    """Hourly figures kept current from the message bus, repeated deliveries counted once and late events apart."""
    from .streaming import bus
    out = new_work_dir(spark, "bus-kpis")
    bus.keep_bus_kpis(bus.message_stream(spark, table_path(root, "bus_messages")), out).awaitTermination()
    return bus.live_bus_kpis(spark, out)
