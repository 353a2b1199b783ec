"""Reading the raw feed tables stored as Parquet.

A data folder holds one Parquet table per feed under the stored table name
(``members.parquet``, ``listings.parquet``, ...). Readers select columns by
name so the scan prunes anything a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import DROP_MONTH, FEEDS


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored table by name, as Parquet."""
    return spark.read.parquet(table_path(root, table))


def read_feed(spark: SparkSession, root: str, feed: str, with_drop_month: bool = True) -> DataFrame:
    """One raw feed in its file column order, typed as the feed schema.

    ``feed`` is a feed name (``users``, ``items``, ``clicks`` ...). The cast
    is a no-op when the stored types already match and guards against
    narrower stored types otherwise.
    """
    spec = FEEDS[feed]
    df = read_table(spark, root, spec.table)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    if with_drop_month:
        cols.append(F.col(DROP_MONTH).cast("date").alias(DROP_MONTH))
    return df.select(*cols)


def read_feeds(spark: SparkSession, root: str, names=None, with_drop_month: bool = True) -> dict[str, DataFrame]:
    return {n: read_feed(spark, root, n, with_drop_month) for n in (names or FEEDS)}
