"""Incremental refresh: high-water marks, upserts and schema following.

A refresh takes only source rows dated after the target's high-water mark
(optionally minus a lookback window) and merges them on the table's key.
The mark is one scalar fetched from the target and used as a literal, so
the source scan prunes partitions and pushes the date filter down.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import date_literal


def high_water_mark(target: DataFrame | None, column: str):
    """The latest non-null value of ``column`` in the target, or None."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def incremental_filter(source: DataFrame, mark, column: str, lookback_days: int = 0) -> DataFrame:
    """Source rows dated strictly after ``mark`` minus ``lookback_days``.

    Without a mark (missing or empty target) every row passes, null dates
    included; otherwise null dates never pass.
    """
    if lookback_days < 0:
        raise ValueError("lookback_days must be >= 0")
    if mark is None:
        return source
    if isinstance(mark, dt.datetime):
        mark = mark.date()
    since = mark - dt.timedelta(days=lookback_days)
    return source.where(F.col(column) > date_literal(since))


def incremental_upsert(target: DataFrame | None, batch: DataFrame, keys: list[str],
                       null_safe: bool = False) -> DataFrame:
    """Batch rows replace target rows with an equal key; the rest are inserted.

    Keys match only when all are equal and non-null, so target rows with a
    null key stay. Every target copy of a matched key goes and every batch
    row is inserted, repeats included. Only the batch's distinct keys are
    shuffled against the target. With ``null_safe`` a null key part
    matches a null, for state tables where null is a real group.
    """
    if target is None:
        return batch
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    if null_safe:
        batch_keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
        cond = reduce(lambda a, b: a & b, [target[k].eqNullSafe(batch_keys[f"_k_{k}"]) for k in keys])
        kept = target.join(batch_keys, cond, "left_anti")
        return kept.unionByName(batch.select(*target.columns))
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    batch_keys = batch.select(*keys).where(present).distinct()
    kept = target.join(batch_keys, keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def schema_sync(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target conformed to the batch's columns, order and types.

    Missing columns are added as nulls, vanished ones dropped and shared ones
    cast to the batch's type.
    """
    have = {f.name: f for f in target.schema.fields}
    cols = []
    for field in batch.schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return target.select(*cols)
