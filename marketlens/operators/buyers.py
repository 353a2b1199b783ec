"""Which members will buy next month, learned from the months before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.common import as_date, date_literal, month_range, month_start
from ..schemas import DROP_MONTH
from .quality import union_all

KINDS = ("purchases", "searches", "clicks")
FEATURES = ["pace", "last_month", "last_quarter", "searched", "clicked", "newcomer"]


def _months_back(month: dt.date, n: int) -> dt.date:
    index = month.year * 12 + month.month - 1 - n
    return dt.date(index // 12, index % 12 + 1, 1)


def _activity(purchases: DataFrame, searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each member's rows of each kind in each drop."""
    parts = [df.select(F.col(c).alias("user_id"), DROP_MONTH, F.lit(k).alias("kind"))
             for k, df, c in (("purchases", purchases, "buyer_id"), ("searches", searches, "user_id"), ("clicks", clicks, "user_id"))]
    return (union_all(parts).where(F.col("user_id").isNotNull()).groupBy("user_id", DROP_MONTH)
            .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in KINDS]))


def _described(joined: DataFrame, activity: DataFrame, months: list[dt.date]) -> DataFrame:
    """Every member known before each of ``months``, described by the drops before it."""
    target = F.explode(F.array(*[date_literal(m) for m in months])).alias("target")
    known = joined.select("user_id", "first_drop", target).where(F.col("first_drop") < F.col("target"))
    age = F.months_between("target", DROP_MONTH)

    def recent(kind: str, n: int) -> Column:
        return F.sum(F.when(age <= n, F.col(kind)).otherwise(0)).alias(f"{kind}_{n}")

    done = (activity.select("*", target).where(F.col(DROP_MONTH) < F.col("target")).groupBy("user_id", "target")
            .agg(F.sum("purchases").alias("purchases"), recent("purchases", 1), recent("purchases", 3), recent("searches", 3), recent("clicks", 3)))
    rows = known.join(done, ["user_id", "target"], "left").na.fill(0)
    stayed = F.months_between("target", "first_drop")
    return rows.select(
        "user_id", "target",
        # purchases a month, drawn towards one in two months while a member is new
        F.log((F.col("purchases") + 1) / (stayed + 2)).alias("pace"),
        F.log1p("purchases_1").alias("last_month"), F.log1p("purchases_3").alias("last_quarter"),
        F.log1p("searches_3").alias("searched"), F.log1p("clicks_3").alias("clicked"), (1 / stayed).alias("newcomer"))


def next_month_buyers(members: DataFrame, searches: DataFrame, clicks: DataFrame, purchases: DataFrame,
                      cutoff, months: int = 6) -> DataFrame:
    """Each member known before ``cutoff``, the chance of a purchase in its month, and whether there was one.

    A logistic regression learns from the ``months`` months before: what drops
    before a month told about each member, and whether the member bought in it.
    Everything about scores comes from drops before ``cutoff``; later rows only
    settle ``bought``. Members alike in all features count as one weighted row, so
    training stays small however many members there are. Where the months before
    show only buyers, only others, or no one, the score is their share of buyers,
    or 0.
    """
    cutoff = as_date(cutoff).replace(day=1)
    before = F.col(DROP_MONTH) < date_literal(cutoff)
    past = purchases.where(before)
    joined = members.where(before & F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(DROP_MONTH).alias("first_drop"))
    activity = _activity(past, searches.where(before), clicks.where(before))
    buyers = (past.select(F.col("buyer_id").alias("user_id"), month_start("purchase_date").alias("target"))
                  .dropna().distinct().withColumn("label", F.lit(1.0)))
    learned = (_described(joined, activity, [_months_back(cutoff, n) for n in range(months, 0, -1)])
               .join(buyers, ["user_id", "target"], "left").na.fill(0.0, ["label"])
               .groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
               .sortWithinPartitions(*FEATURES, "label").checkpoint())
    totals = {r.label: r.n for r in learned.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    now = _described(joined, activity, [cutoff])
    if len(totals) == 2:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-8, maxIter=200),
        ]).fit(learned)
        scores = model.transform(now).select("user_id", vector_to_array("probability")[1].alias("score"))
    else:
        scores = now.select("user_id", F.lit(1.0 if 1.0 in totals else 0.0).alias("score"))
    bought = (purchases.where(month_range("purchase_date", cutoff) & F.col("buyer_id").isNotNull())
                       .select(F.col("buyer_id").alias("user_id")).distinct().withColumn("bought", F.lit(True)))
    return scores.join(bought, "user_id", "left").select("user_id", "score", F.coalesce("bought", F.lit(False)).alias("bought"))
