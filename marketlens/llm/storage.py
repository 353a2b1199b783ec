"""Intermediate results kept as Parquet under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_work_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Writes rows once and returns them read back, so that a lost executor never repeats the work before."""
    path = f"{new_work_dir(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
