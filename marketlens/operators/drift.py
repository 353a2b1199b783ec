"""Changes between a feed's monthly drops: row counts, nulls and how far each column's values moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import DROP_MONTH
from .quality import union_all

COLUMN = ["table_name", "column_name"]
DRIFT_COLUMNS = [*COLUMN, DROP_MONTH, "rows", "rows_change", "null_share", "null_share_change", "shift"]


def _nulls(df: DataFrame, table: str) -> DataFrame:
    """Rows and null values of every column in each drop, in one pass."""
    names = [c for c in df.columns if c != DROP_MONTH]
    counts = df.groupBy(DROP_MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls")) for c in names]).alias("columns"))
    return counts.select(F.lit(table).alias("table_name"), DROP_MONTH, "rows", F.inline("columns"))


def _values(df: DataFrame, table: str, column: str) -> DataFrame:
    return (df.groupBy(DROP_MONTH, F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), DROP_MONTH, "value", "n"))


def _side_by_side(values: DataFrame, following: DataFrame) -> DataFrame:
    """Each value's rows in a drop (``now``) and in the one before it (``before``), in either or both."""
    before = values.join(following, ["table_name", DROP_MONTH]).withColumn(DROP_MONTH, F.col("next_drop"))
    none = F.lit(0).cast("long")
    both = (values.select(*COLUMN, DROP_MONTH, "value", F.col("n").alias("now"), none.alias("before"))
            .unionByName(before.select(*COLUMN, DROP_MONTH, "value", none.alias("now"), F.col("n").alias("before"))))
    return both.groupBy(*COLUMN, DROP_MONTH, "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))


def _listed_shift(sides: DataFrame) -> DataFrame:
    """Half the sum of the differences between a value's two shares of rows."""
    keys = [*COLUMN, DROP_MONTH]
    totals = sides.groupBy(*keys).agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
    apart = F.abs(F.try_divide(F.col("now"), F.col("all_now")) - F.try_divide(F.col("before"), F.col("all_before")))
    return sides.join(totals, keys).groupBy(*keys).agg((F.sum(apart) / 2).alias("shift"))


def _stretch(value: Column) -> Column:
    """A whole number that never falls as the value grows, the same for values within about one percent."""
    steps = F.floor(F.signum(value) * F.log1p(F.abs(value)) * 100)
    return F.when(F.isnan(value), F.lit((1 << 63) - 1)).otherwise(steps)


def _measured_shift(sides: DataFrame) -> DataFrame:
    """The largest difference between two cumulative shares of non-null values.

    Running sums go over stretches of nearby values first, and then over the
    values of each stretch, starting from the sum before it. So no task orders
    all values of a column.
    """
    keys = [*COLUMN, DROP_MONTH]
    sides = sides.where(F.col("value").isNotNull()).withColumn("stretch", _stretch(F.col("value")))
    along = Window.partitionBy(*keys).orderBy("stretch")
    stretches = (sides.groupBy(*keys, "stretch").agg(F.sum("now").alias("s_now"), F.sum("before").alias("s_before"))
                 .withColumns({f"{mark}_{side}": F.sum(f"s_{side}").over(window) for side in ("now", "before")
                               for mark, window in (("upto", along), ("all", Window.partitionBy(*keys)))}))
    inside = Window.partitionBy(*keys, "stretch").orderBy("value")
    share = {side: F.try_divide(F.col(f"upto_{side}") - F.col(f"s_{side}") + F.sum(side).over(inside), F.col(f"all_{side}"))
             for side in ("now", "before")}
    return (sides.join(stretches, [*keys, "stretch"]).withColumn("apart", F.abs(share["now"] - share["before"]))
                 .groupBy(*keys).agg(F.max("apart").alias("shift")))


def drop_drift_report(tables: dict[str, DataFrame], listed: list[tuple[str, str]],
                      measured: list[tuple[str, str]]) -> DataFrame:
    """One row per table, column and drop, compared with the table's drop before it.

    ``shift`` runs from 0, the same values in the same shares, to 1, nothing in
    common. Columns in ``listed`` compare value by value, null being a value as
    well; columns in ``measured`` compare by size, without nulls. Other columns
    have none, nor has a table's first drop, nor a measured column of which
    either drop holds only nulls. Rows without a drop month are left out.
    """
    tables = {name: df.where(F.col(DROP_MONTH).isNotNull()) for name, df in tables.items()}
    counts = union_all([_nulls(df, name) for name, df in tables.items()])
    drops = union_all([df.select(F.lit(name).alias("table_name"), DROP_MONTH).distinct() for name, df in tables.items()])
    following = (drops.withColumn("next_drop", F.lead(DROP_MONTH).over(Window.partitionBy("table_name").orderBy(DROP_MONTH)))
                      .where(F.col("next_drop").isNotNull()))
    shifts = []
    if listed:
        shifts.append(_listed_shift(_side_by_side(union_all([_values(tables[t], t, c) for t, c in listed]), following)))
    if measured:
        numbers = [_values(tables[t].withColumn(c, F.col(c).cast("double")), t, c) for t, c in measured]
        shifts.append(_measured_shift(_side_by_side(union_all(numbers), following)))
    if shifts:
        counts = counts.join(union_all(shifts), [*COLUMN, DROP_MONTH], "left")
    else:
        counts = counts.withColumn("shift", F.lit(None).cast("double"))
    line = Window.partitionBy(*COLUMN).orderBy(DROP_MONTH)
    null_share = F.col("nulls") / F.col("rows")
    first = F.lag("rows").over(line).isNull()
    return (counts.withColumn("null_share", null_share)
                  .withColumn("rows_change", F.col("rows") / F.lag("rows").over(line) - 1)
                  .withColumn("null_share_change", F.col("null_share") - F.lag("null_share").over(line))
                  .withColumn("shift", F.when(~first, F.col("shift"))).select(*DRIFT_COLUMNS))
