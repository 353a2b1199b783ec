"""Type-2 history of member attributes across monthly drops, and purchases seen with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ["user_id", "email", "signup_date", "signup_at", "country", "city", "age_group",
           "is_seller", "account_type", "signup_channel", "device_type", "marketing_opt_in",
           "is_verified", "status"]


def members_snapshot_scd2(staged_members: DataFrame) -> DataFrame:
    """One row per version of a member's tracked attributes.

    ``staged_members`` holds staged member rows with their ``drop_month``.
    Within one drop the row with the latest ``signup_at`` counts, further
    ties going to the greatest tracked values in column order (nulls
    lowest), which is exactly the maximum of a struct led by ``signup_at``.
    A later drop opens a version when its row differs from the previous
    drop's row in any tracked column, nulls comparing equal; the version
    before it closes at that drop. Windows are per member and hold one row
    per drop, so no window grows with the data.
    """
    c = F.col
    picked = (staged_members
              .groupBy("user_id", "drop_month")
              .agg(F.max(F.struct(c("signup_at").alias("_order"), *[c(x) for x in TRACKED]))
                   .alias("row")))
    values = F.struct(*[c(f"row.{x}") for x in TRACKED])
    by_drop = Window.partitionBy("user_id").orderBy("drop_month")
    marked = picked.withColumn("prev", F.lag(values).over(by_drop)).withColumn("cur", values)
    starts = marked.where(c("prev").isNull() | ~c("cur").eqNullSafe(c("prev")))
    versions = starts.withColumn("valid_to", F.lead("drop_month").over(by_drop))
    return versions.select(
        *[c(f"row.{x}").alias(x) for x in TRACKED],
        c("drop_month").alias("valid_from"), "valid_to",
        c("valid_to").isNull().alias("is_current"))


def purchases_by_member_status(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """Each staged purchase with the status and account type its buyer and seller had that day.

    A member's version counts from its ``valid_from`` day up to the day before its
    ``valid_to``. Versions of a member don't overlap, so every purchase row appears
    once. Both are null for a purchase without date or member, for an unknown
    member and before a member's first version.
    """
    out = purchases.select("purchase_key", "purchase_date", "purchase_amount", "buyer_id", "seller_id")
    for side in ("buyer", "seller"):
        v = versions.select(F.col("user_id").alias(f"_{side}"), F.col("status").alias(f"{side}_status"), F.col("account_type").alias(f"{side}_account_type"),
                            F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
        valid = (F.col("_from") <= F.col("purchase_date")) & (F.col("_to").isNull() | (F.col("purchase_date") < F.col("_to")))
        out = out.join(v, (F.col(f"{side}_id") == F.col(f"_{side}")) & valid, "left").drop("_from", "_to", f"_{side}")
    return out.select("purchase_key", "purchase_date", "purchase_amount", "buyer_id", "buyer_status", "buyer_account_type",
                      "seller_id", "seller_status", "seller_account_type")
