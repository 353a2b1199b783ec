"""Days on which a marketplace figure stands out from the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import MONEY_TOTAL

WEEKS = 8


def daily_metric_alerts(daily: DataFrame, low: str = "0.5", high: str = "1.5") -> DataFrame:
    """Each daily figure beside its median on the same weekday of the eight weeks before.

    Takes the daily metrics table, and checks its counts and sums. A calendar day
    that the table lacks counts as zero, so that a feed that stayed away is noticed.
    ``is_alert`` marks values below ``low`` or above ``high`` times the expected one.
    The first eight weeks have no expected value. A window holds one metric's days.
    """
    metrics = [f.name for f in daily.schema.fields if f.dataType.simpleString() == "bigint" or f.dataType.simpleString() == MONEY_TOTAL]
    metrics = [m for m in metrics if not m.startswith("avg_")]
    span = daily.agg(F.min("metric_date").alias("a"), F.max("metric_date").alias("b")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("metric_date")).join(daily, "metric_date", "left")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("decimal(30,9)").alias("value")) for m in metrics])
    rows = days.select("metric_date", F.explode(pairs).alias("m")).select("m.metric", "metric_date", "m.value")
    by_day = Window.partitionBy("metric").orderBy("metric_date")
    before = F.sort_array(F.array(*[F.lag("value", 7 * k).over(by_day) for k in range(1, WEEKS + 1)]))
    middle = (before[WEEKS // 2 - 1] + before[WEEKS // 2]) * F.lit("0.5").cast("decimal(1,1)")
    expected = F.when(F.lag("value", 7 * WEEKS).over(by_day).isNotNull(), middle)
    limit = lambda share: F.col("expected") * F.lit(share).cast("decimal(3,2)")
    alert = (F.col("value") < limit(low)) | (F.col("value") > limit(high))
    out = rows.withColumn("expected", expected.cast("decimal(30,9)"))
    return out.select("metric", "metric_date", F.col("value").cast(MONEY_TOTAL).alias("value"), F.col("expected").cast(MONEY_TOTAL).alias("expected"),
                      F.coalesce(alert, F.lit(False)).alias("is_alert"))
