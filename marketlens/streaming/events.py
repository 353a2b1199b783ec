"""The real-time path: marketplace events on a message bus, processed continuously.

Impressions, clicks and purchases are turned into one event envelope each,
keyed by the event's monthly key, and published as they arrive. With the
Kafka connector on the classpath the bus is a Kafka topic per event type;
otherwise a Parquet folder written by a file sink serves as the bus, with
the same envelope columns. A consumer reads the bus as a stream and keeps
the daily KPI table current.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import MONEY_TOTAL, money
from ..functions.keys import monthly_key
from ..plans import storage
from .engagement import MAX_FILE_AGE, kpis_from_events, run_available

ENVELOPE = "event_type string, event_key string, user_id bigint, item_key string, " \
           "event_ts timestamp_ntz, event_date date, amount decimal(38,9), payload string"

def event_envelopes(impressions: DataFrame, clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """One envelope per event row: type, monthly key, user, listing key, time, amount, raw payload."""
    def env(df, kind, id_col, date_col, ts_col, user_col, amount):
        return df.select(
            F.lit(kind).alias("event_type"), monthly_key(id_col, date_col).alias("event_key"),
            F.col(user_col).cast("long").alias("user_id"),
            monthly_key("item_id", date_col).alias("item_key"), F.col(ts_col).alias("event_ts"),
            F.col(date_col).alias("event_date"), amount.alias("amount"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("payload"))
    none = F.lit(None).cast(MONEY_TOTAL)
    return reduce(DataFrame.unionByName, [
        env(impressions, "impression", "impression_id", "impression_date", "timestamp", "user_id", none),
        env(clicks, "click", "click_id", "click_date", "click_ts", "user_id", none),
        env(purchases, "purchase", "purchase_id", "purchase_date", "purchase_timestamp", "buyer_id",
            money("purchase_amount").cast(MONEY_TOTAL)),
    ])


def publish_events(events: DataFrame, checkpoint: str, bus: str, kafka_servers: str | None = None):
    """Publish envelopes to the bus: Kafka topics ``<bus>.<event_type>`` or a Parquet folder."""
    if kafka_servers:
        out = events.select(F.col("event_key").alias("key"),
                            F.to_json(F.struct(*[F.col(c) for c in events.columns])).alias("value"),
                            F.concat(F.lit(f"{bus}."), F.col("event_type")).alias("topic"))
        writer = out.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
    else:
        writer = events.writeStream.format("parquet").option("path", bus)
    return run_available(writer, checkpoint)


def read_bus(spark: SparkSession, bus: str, kafka_servers: str | None = None) -> DataFrame:
    """The bus as a stream of envelopes."""
    if kafka_servers:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
               .option("subscribePattern", f"{bus}[.].*").option("startingOffsets", "earliest").load())
        return raw.select(F.from_json(F.col("value").cast("string"), ENVELOPE).alias("e")).select("e.*")
    return spark.readStream.schema(ENVELOPE).option("maxFileAge", MAX_FILE_AGE).parquet(bus)


def consume_daily_kpis(spark: SparkSession, envelopes: DataFrame, out_root: str) -> DataFrame:
    """Daily KPIs kept current from the envelope stream."""
    c = F.col
    kind = (F.when(c("event_type") == "impression", "i").when(c("event_type") == "click", "c")
             .when(c("event_type") == "purchase", "p"))
    events = envelopes.select(
        c("event_date").alias("metric_date"), kind.alias("kind"),
        F.when(c("event_type") == "impression", c("user_id")).alias("user_key"),
        c("amount")).where(c("metric_date").isNotNull())
    return kpis_from_events(spark, events, out_root)


def realtime_event_stream(spark: SparkSession, impressions: DataFrame, clicks: DataFrame,
                          purchases: DataFrame, work: str, kafka_servers: str | None = None) -> DataFrame:
    """Publish the three event streams to the bus, then consume it into daily KPIs."""
    bus = f"{work}/bus" if not kafka_servers else "marketplace"
    publish_events(event_envelopes(impressions, clicks, purchases), f"{work}/_publish", bus, kafka_servers)
    return consume_daily_kpis(spark, read_bus(spark, bus, kafka_servers), f"{work}/kpis")


def published(spark: SparkSession, work: str) -> DataFrame:
    """The envelopes on a file-sink bus, as a batch table."""
    return storage.read_stored(spark, work, "bus")
