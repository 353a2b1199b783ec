"""Stored model tables: Parquet folders under a warehouse root.

A table lives at ``<root>/<name>``. Month-partitioned tables carry a
``month`` partition column (first day of the month of their date column,
``__HIVE_DEFAULT_PARTITION__`` for a null date) and are sorted by date and
cluster columns inside each partition so Parquet row-group statistics can
skip data for selective filters.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .concurrency import run_all

PARTITION_COL = "month"
# monthly keys are hexadecimal digits, which zstd halves and snappy leaves as they are
COMPRESSION = "zstd"


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    path = table_location(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0)


def read_stored(spark: SparkSession, root: str, name: str, with_partition: bool = False) -> DataFrame:
    df = spark.read.parquet(table_location(root, name))
    if PARTITION_COL in df.columns and not with_partition:
        df = df.drop(PARTITION_COL)
    return df


def read_stored_or_none(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    if not table_exists(spark, root, name):
        return None
    try:
        return read_stored(spark, root, name)
    except AnalysisException:
        return None


def read_all(spark: SparkSession, root: str, names, parallelism: int = 8) -> dict[str, DataFrame | None]:
    """Several stored tables, opened side by side; a missing table is None."""
    names = list(names)
    return dict(zip(names, run_all([partial(read_stored_or_none, spark, root, n) for n in names], parallelism)))


def has_months_from(spark: SparkSession, root: str, name: str, first_month) -> bool:
    """Whether a month-partitioned table has a folder for ``first_month`` or a later month."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(table_location(root, name))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [s.getPath().getName().partition("=") for s in fs.listStatus(folder)]
    return any(key == PARTITION_COL and value[:1].isdigit() and value >= first_month.isoformat() for key, _, value in parts)


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(PARTITION_COL, F.trunc(F.col(date_col), "month"))


def laid_out(df: DataFrame, date_col: str, cluster_by=(), is_gathered: bool = False) -> DataFrame:
    """Rows grouped by month partition and sorted by date and cluster columns.

    A rebalance on (month, date) sends each day to one task, and adaptive
    execution splits days that are too big and merges ones that are too
    small, so files come out near the advisory size without a sampling
    pass over the data. Each task then sorts its rows by month, date and
    cluster columns, which keeps Parquet row-group statistics tight. With
    ``is_gathered`` rows stay in the tasks they are in and are only sorted.
    """
    keyed = with_month(df, date_col)
    if not is_gathered:
        keyed = keyed.hint("rebalance", PARTITION_COL, date_col)
    return keyed.sortWithinPartitions(PARTITION_COL, date_col, *cluster_by)


def write_partitioned(df: DataFrame, root: str, name: str, date_col: str, cluster_by=(),
                      mode: str = "overwrite", dynamic: bool = False, is_gathered: bool = False,
                      is_sorted: bool = False) -> None:
    """Write a month-partitioned, clustered table.

    With ``dynamic`` only the months present in ``df`` are replaced; the
    other partitions are left as they are. With ``is_sorted`` each task's
    rows are in the layout's order already.
    """
    rows = with_month(df, date_col) if is_sorted else laid_out(df, date_col, cluster_by, is_gathered)
    writer = rows.write.mode(mode).partitionBy(PARTITION_COL)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(table_location(root, name), compression=COMPRESSION)


def write_whole(df: DataFrame, root: str, name: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(table_location(root, name), compression=COMPRESSION)
