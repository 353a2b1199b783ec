"""Streaming upkeep of engagement counts and daily KPIs, and drop ingestion.

Counts are kept by Structured Streaming's own stateful aggregation, keyed
fine enough that distinct users can be derived from it: one state row per
(key, day, user) holds that user's event count. Each micro-batch's updated
state rows carry absolute values, so ``foreachBatch`` can merge them into a
stored table by key and recompute only the touched result groups; a batch
replayed after a failure writes the same values again, which keeps the
stored result exactly-once. No watermark is set, since late rows must still
count; for large state use the RocksDB state store provider.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import MONEY_TOTAL, money
from ..functions.keys import monthly_key
from ..plans import storage
from ..plans.incremental import incremental_upsert
from ..schemas import DROP_MONTH, FEEDS, raw_schema
from ..sources.csv import most_parts, read_options, restore_empty_strings


# A file stream skips files dated more than this before the newest one it has
# read. Drops keep old dates when copied, so the limit lies beyond any history.
MAX_FILE_AGE = "36500d"


def table_stream(spark: SparkSession, root: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A raw feed table read as a stream of its Parquet files, in file order."""
    spec = FEEDS[feed]
    escaped = re.sub(r"([\[\]*?{}])", r"[\1]", spec.table)
    path = f"{root.rstrip('/')}/{escaped}.parquet*"
    reader = spark.readStream.schema(raw_schema(feed, with_drop_month=True)).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _merge_state(spark, batch: DataFrame, root: str, name: str, keys: list[str], date_col: str) -> None:
    """Merge absolute rows into a stored table partitioned by month of ``date_col``.

    Only the months the batch touches are read, merged and rewritten, by a
    dynamic partition overwrite that swaps them in when its job commits.
    """
    stored = storage.read_stored_or_none(spark, root, name)
    if stored is None:
        storage.write_partitioned(batch, root, name, date_col)
        return
    months = [r[0] for r in batch.select(F.trunc(date_col, "month")).distinct().collect()]
    touched = (storage.read_stored(spark, root, name, with_partition=True)
               .where(F.col(storage.PARTITION_COL).isin(months)).drop(storage.PARTITION_COL))
    merged = incremental_upsert(touched, batch, keys, null_safe=True)
    storage.write_partitioned(merged, root, name, date_col, dynamic=True)


def run_available(query_writer, checkpoint: str):
    """Start a stream that processes what is available now, then stops."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


ITEM_COUNTS = ["item_key", "event_date", "impressions", "unique_viewers", "clicks", "unique_clickers"]


def item_engagement_events(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impression and click rows staged on the fly to (item_key, day, user, kind)."""
    imp = impressions.select(monthly_key("item_id", "impression_date").alias("item_key"),
                             F.col("impression_date").alias("event_date"), "user_id",
                             F.lit("i").alias("kind"))
    clk = clicks.select(monthly_key("item_id", "click_date").alias("item_key"),
                        F.col("click_date").alias("event_date"), "user_id", F.lit("c").alias("kind"))
    return imp.unionByName(clk).where(F.col("event_date").isNotNull())


def item_counts_from_state(state: DataFrame) -> DataFrame:
    """Per (item_key, day) counts from per-user state rows."""
    c = F.col
    imp, clk = c("kind") == "i", c("kind") == "c"
    return state.groupBy("item_key", "event_date").agg(
        F.coalesce(F.sum(F.when(imp, c("n"))), F.lit(0)).cast("long").alias("impressions"),
        F.count_if(imp & c("user_id").isNotNull()).alias("unique_viewers"),
        F.coalesce(F.sum(F.when(clk, c("n"))), F.lit(0)).cast("long").alias("clicks"),
        F.count_if(clk & c("user_id").isNotNull()).alias("unique_clickers"))


def streaming_item_engagement(spark: SparkSession, impressions: DataFrame, clicks: DataFrame,
                              out_root: str) -> DataFrame:
    """Keep per-listing, per-day counts current from impression and click streams.

    Returns the stored result once the available input is consumed; a rerun
    with the same ``out_root`` resumes from its checkpoint.
    """
    keys = ["item_key", "event_date", "user_id", "kind"]
    state = item_engagement_events(impressions, clicks).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # the micro-batch feeds several actions; keep it instead of recomputing it
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            _merge_state(batch.sparkSession, batch, out_root, "engagement_state", keys, "event_date")
            touched = batch.select("item_key", "event_date").distinct()
            full = storage.read_stored(batch.sparkSession, out_root, "engagement_state")
            fresh = item_counts_from_state(full.join(touched, ["item_key", "event_date"]))
            _merge_state(batch.sparkSession, fresh, out_root, "item_engagement", ["item_key", "event_date"],
                         "event_date")
        finally:
            batch.unpersist()

    run_available(state.writeStream.outputMode("update").foreachBatch(merge), f"{out_root}/_checkpoint")
    return storage.read_stored(spark, out_root, "item_engagement").select(*ITEM_COUNTS)


DAILY_KPI_COLUMNS = ["metric_date", "impressions", "daily_active_users", "clicks", "purchases",
                     "gross_merchandise_value"]


def daily_kpi_events(impressions: DataFrame, clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """(day, kind, user for impressions, amount) rows from the three feeds."""
    none_long = F.lit(None).cast("long")
    none_money = F.lit(None).cast(MONEY_TOTAL)
    return reduce(DataFrame.unionByName, [
        impressions.select(F.col("impression_date").alias("metric_date"), F.lit("i").alias("kind"),
                           F.col("user_id").alias("user_key"), none_money.alias("amount")),
        clicks.select(F.col("click_date").alias("metric_date"), F.lit("c").alias("kind"),
                      none_long.alias("user_key"), none_money.alias("amount")),
        purchases.select(F.col("purchase_date").alias("metric_date"), F.lit("p").alias("kind"),
                         none_long.alias("user_key"),
                         money("purchase_amount").cast(MONEY_TOTAL).alias("amount")),
    ]).where(F.col("metric_date").isNotNull())


def daily_kpis_from_state(state: DataFrame) -> DataFrame:
    c = F.col
    kind = c("kind")
    return state.groupBy("metric_date").agg(
        F.coalesce(F.sum(F.when(kind == "i", c("n"))), F.lit(0)).cast("long").alias("impressions"),
        F.count_if((kind == "i") & c("user_key").isNotNull()).alias("daily_active_users"),
        F.coalesce(F.sum(F.when(kind == "c", c("n"))), F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(F.sum(F.when(kind == "p", c("n"))), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.sum(F.when(kind == "p", c("amount"))), F.lit(0)).cast(MONEY_TOTAL)
        .alias("gross_merchandise_value"))


def kpis_from_events(spark: SparkSession, events: DataFrame, out_root: str) -> DataFrame:
    """Maintain the daily KPI table from (metric_date, kind, user_key, amount) rows."""
    keys = ["metric_date", "kind", "user_key"]
    state = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                      F.sum("amount").cast(MONEY_TOTAL).alias("amount"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # the micro-batch feeds several actions; keep it instead of recomputing it
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            session = batch.sparkSession
            _merge_state(session, batch, out_root, "kpi_state", keys, "metric_date")
            touched = batch.select("metric_date").distinct()
            full = storage.read_stored(session, out_root, "kpi_state")
            fresh = daily_kpis_from_state(full.join(touched, "metric_date"))
            _merge_state(session, fresh, out_root, "daily_kpis", ["metric_date"], "metric_date")
        finally:
            batch.unpersist()

    run_available(state.writeStream.outputMode("update").foreachBatch(merge), f"{out_root}/_checkpoint")
    return storage.read_stored(spark, out_root, "daily_kpis").select(*DAILY_KPI_COLUMNS)


def streaming_daily_kpis(spark: SparkSession, impressions: DataFrame, clicks: DataFrame,
                         purchases: DataFrame, out_root: str) -> DataFrame:
    """Daily impressions, active users, clicks, purchases and GMV from three streams."""
    return kpis_from_events(spark, daily_kpi_events(impressions, clicks, purchases), out_root)


def ingest_new_drops(spark: SparkSession, drops_root: str, feed: str, target: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Append each newly arrived monthly file of ``feed`` to ``target`` exactly once.

    The drop folders are read as a file stream against the fixed feed
    schema; the file sink's log and the checkpoint make each file count
    once across stops and restarts. ``target`` must be written by no
    batch job, since readers of a streaming sink follow its log only.
    The run processes what is available, then stops. ``max_files`` limits
    the monthly files of one trigger; a file stored in parts counts once,
    so its parts are parsed side by side.
    """
    reader = (spark.readStream.schema(FEEDS[feed].schema).options(**read_options(feed)).option("mode", "FAILFAST")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files * most_parts(spark, drops_root, feed))
    rows = restore_empty_strings(reader.csv(f"{drops_root.rstrip('/')}/raw/*/{feed}.csv"))
    ym = F.regexp_extract(F.col("_metadata.file_path"), r"/raw/(\d{4}-\d{2})/", 1)
    rows = rows.withColumn(DROP_MONTH, F.concat(ym, F.lit("-01")).cast("date"))
    run_available(rows.writeStream.format("parquet").option("path", target), checkpoint)
    return spark.read.parquet(target)
