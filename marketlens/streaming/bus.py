"""Marketplace events on the message bus: decoding, comparing with the files, live figures.

A message has a topic, a key, a JSON value with the feed's columns, and the time
it was first sent. Messages may be repeated, late, cut off or empty.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.common import MONEY_TOTAL, money, month_start, zero_money
from ..plans import storage
from .engagement import MAX_FILE_AGE

MESSAGE = "message_id long, topic string, key string, value string, timestamp timestamp_ntz"

# Per topic, the feed columns that hold an event's id, member, time, date and amount.
TOPICS = {
    "impressions": ("impression_id", "user_id", "timestamp", "impression_date", None),
    "clicks": ("click_id", "user_id", "click_ts", "click_date", None),
    "purchases": ("purchase_id", "buyer_id", "purchase_timestamp", "purchase_date", "purchase_amount"),
}
VERSION = ["user_id", "item_id", "event_at", "event_date", "amount"]
EVENT = ["topic", "event_id", *VERSION]


def message_stream(spark: SparkSession, path: str) -> DataFrame:
    """Messages kept as Parquet under ``path``, read as a stream."""
    folder, _, name = path.rstrip("/").rpartition("/")
    escaped = re.sub(r"([\[\]*?{}])", r"[\1]", name)
    return spark.readStream.schema(MESSAGE).option("maxFileAge", MAX_FILE_AGE).parquet(f"{folder}/{escaped}*")


def bus_events(messages: DataFrame) -> DataFrame:
    """The event in each message, and when it was sent.

    Fields that a feed lacks are passed over. A value that is null, empty or cut
    off names no event, and neither does one without the event's id; such messages
    and those of other topics are left out. A field of the wrong type is null.
    """
    parsed = messages.where(F.col("topic").isin(list(TOPICS))).withColumn("_value", F.try_parse_json("value"))

    def field(at, kind):
        picked = None
        for topic, columns in TOPICS.items():
            name = columns[at] if isinstance(at, int) else at
            if name:
                value = F.try_variant_get("_value", f"$.{name}", kind)
                picked = F.when(F.col("topic") == topic, value) if picked is None else picked.when(F.col("topic") == topic, value)
        return picked

    return parsed.select(
        "topic", field(0, "bigint").alias("event_id"), field(1, "bigint").alias("user_id"), field("item_id", "bigint").alias("item_id"),
        field(2, "string").try_cast("timestamp_ntz").alias("event_at"), field(3, "string").try_cast("date").alias("event_date"),
        money(field(4, "double")).cast(MONEY_TOTAL).alias("amount"), F.col("timestamp").alias("sent_at")).where("event_id is not null")


def file_events(impressions: DataFrame, clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Raw feed rows in the columns of bus events."""
    def events(topic, rows):
        number, member, at, date, amount = TOPICS[topic]
        return rows.select(F.lit(topic).alias("topic"), F.col(number).alias("event_id"), F.col(member).alias("user_id"), "item_id", F.col(at).alias("event_at"),
                           F.col(date).alias("event_date"), (money(amount) if amount else F.lit(None)).cast(MONEY_TOTAL).alias("amount"))
    return reduce(DataFrame.unionByName, [events("impressions", impressions), events("clicks", clicks), events("purchases", purchases)])


def bus_file_reconciliation(on_bus: DataFrame, in_files: DataFrame) -> DataFrame:
    """Events on which the bus and the files disagree, with how many versions each has.

    An event is a topic, the month of its date and an id; its versions are its distinct
    contents, so repeated rows don't matter. Events without a date are left out,
    and so are files outside the months that the bus covers: their dates are
    filtered in the scan. Versions are compared by grouping, nulls being equal.
    """
    on_bus = on_bus.where("event_date is not null")
    first, last = on_bus.agg(F.min(month_start("event_date")), F.last_day(F.max("event_date"))).first()
    in_files = in_files.where(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    sides = (on_bus.select(*EVENT, F.lit(1).alias("bus"), F.lit(0).alias("file"))
             .unionByName(in_files.select(*EVENT, F.lit(0).alias("bus"), F.lit(1).alias("file"))))
    versions = sides.groupBy(*EVENT).agg(F.max("bus").alias("bus"), F.max("file").alias("file"))
    events = versions.groupBy("topic", month_start("event_date").alias("event_month"), "event_id").agg(
        F.sum("bus").alias("bus_versions"), F.sum("file").alias("file_versions"), F.max(F.col("bus") != F.col("file")).alias("differ"))
    problem = F.when(F.col("bus_versions") == 0, "missing_on_bus").when(F.col("file_versions") == 0, "missing_in_files").otherwise("different")
    return events.where("differ").select("topic", "event_month", "event_id", problem.alias("problem"), "bus_versions", "file_versions")


def hourly_kpis(events: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Figures per hour of event time from distinct events; late ones are only counted."""
    c = F.col
    late = c("sent_at") > c("event_at") + F.expr(f"interval {late_minutes} minutes")
    kept = lambda topic: F.count_if(~late & (c("topic") == topic)).alias(topic)
    return events.groupBy(F.date_trunc("hour", "event_at").cast("timestamp_ntz").alias("hour")).agg(
        *[kept(t) for t in TOPICS], F.countDistinct(F.when(~late, c("user_id"))).alias("active_users"),
        F.coalesce(F.sum(F.when(~late, c("amount"))).cast(MONEY_TOTAL), zero_money()).alias("revenue"), F.count_if(late).alias("late_events"))


def _days(spark: SparkSession, out: str, name: str, days: list) -> DataFrame | None:
    """The given days of a stored table, or None before its first write."""
    if not storage.table_exists(spark, out, name):
        return None
    return spark.read.parquet(storage.table_location(out, name)).where(F.col("day").isin(days))


def _replace_days(rows: DataFrame, out: str, name: str) -> None:
    """Writes whole days; the old files of these days go when the job commits, other days stay."""
    laid = rows.hint("rebalance", "day")
    laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(storage.table_location(out, name))


def keep_bus_kpis(messages: DataFrame, out: str, late_minutes: int = 60, **trigger) -> StreamingQuery:
    """Starts a query that keeps hourly figures under ``out`` current while messages arrive.

    ``trigger`` is that of ``writeStream``, such as ``processingTime="1 minute"`` to
    run until stopped; by default it takes what is there and ends.

    Each event is stored once with the earliest time it was sent, by day. A batch is
    merged into the days it touches and their hours are counted anew. Merging a
    message again changes nothing, so repeated deliveries, any order of arrival and a batch
    repeated after a failure give the same figures, and the query needs no
    state in memory. Events without a time are left out.
    """
    def merge(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        events = bus_events(batch).where("event_at is not null").withColumn("day", F.to_date("event_at")).persist()
        try:
            days = [r[0] for r in events.select("day").distinct().collect()]
            if not days:
                return
            held = _days(spark, out, "bus_events", days)
            rows = events if held is None else events.unionByName(held)
            _replace_days(rows.groupBy(*EVENT, "day").agg(F.min("sent_at").alias("sent_at")), out, "bus_events")
            counted = hourly_kpis(_days(spark, out, "bus_events", days), late_minutes)
            _replace_days(counted.withColumn("day", F.to_date("hour")), out, "hourly_kpis")
        finally:
            events.unpersist()

    return (messages.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def live_bus_kpis(spark: SparkSession, out: str) -> DataFrame:
    """The hourly figures as they stand."""
    return spark.read.parquet(storage.table_location(out, "hourly_kpis")).drop("day")
