"""The model refresh: sixteen stored tables brought up to date in one job.

Order within a run: the eight staged tables, then ``dim_users``,
``dim_items``, ``fct_purchases``, ``fct_item_engagement``,
``mart_daily_metrics``, ``mart_cohort_retention``,
``mart_seller_performance`` and ``mart_category_performance``.

Staged tables, ``fct_purchases``, ``fct_item_engagement`` and
``mart_daily_metrics`` are incremental: they take source rows dated after
their own high-water mark (minus an optional lookback) and merge them on
their keys, rewriting only the months the batch touches. The dimensions
and the other three marts are rebuilt in full from the stored tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import as_date, date_literal
from ..operators import dimensions, facts, marts, staging
from . import storage
from .concurrency import run_all
from .incremental import incremental_filter, incremental_upsert, schema_sync

MODEL_ORDER = [
    *staging.STAGED, "dim_users", "dim_items", "fct_purchases", "fct_item_engagement",
    "mart_daily_metrics", "mart_cohort_retention", "mart_seller_performance",
    "mart_category_performance",
]


@dataclass(frozen=True)
class Layout:
    date_col: str | None
    cluster_by: tuple[str, ...] = ()


LAYOUTS: dict[str, Layout] = {
    **{n: Layout(t.date_col, t.cluster_by) for n, t in staging.STAGED.items()},
    "fct_purchases": Layout("purchase_date"), "fct_item_engagement": Layout("event_date"),
    "mart_daily_metrics": Layout("metric_date"),
    "dim_users": Layout(None), "dim_items": Layout(None), "mart_cohort_retention": Layout(None),
    "mart_seller_performance": Layout(None), "mart_category_performance": Layout(None),
}

# Keys whose month can change between versions of a row: merging into
# such a table rewrites it whole, so no stale row stays in an old month.
MOVABLE_KEYS = {"stg_users"}


def write_model(df: DataFrame, root: str, name: str) -> None:
    """Replace a stored table with ``df`` in its layout.

    Rows are sorted in the tasks that their last join or scan leaves them in. That saves a shuffle of
    the whole table, and keeps all days of an item together, so that readers can sum up an item
    before they shuffle it.
    """
    layout = LAYOUTS[name]
    if layout.date_col:
        storage.write_partitioned(df, root, name, layout.date_col, layout.cluster_by, is_gathered=True)
    else:
        storage.write_whole(df, root, name)


def write_staged(source: DataFrame, root: str, name: str, run_ts, dynamic: bool = False) -> None:
    """Replace a staged table, or with ``dynamic`` only the months in ``source``, with rows of its raw feed.

    Rows stay in the task that scans them: feeds arrive by month, so a task holds few months, and a
    shuffle would move every row. They are sorted as raw rows, before staging adds its long monthly keys.
    """
    spec, layout = staging.STAGED[name], LAYOUTS[name]
    month = F.trunc(spec.source_date_col, "month")
    rows = spec.build(source.sortWithinPartitions(month, spec.source_date_col, *layout.cluster_by), run_ts)
    storage.write_partitioned(rows, root, name, layout.date_col, layout.cluster_by, dynamic=dynamic, is_sorted=True)


def _first_month(since) -> dt.date:
    """The first month of rows dated strictly after ``since``."""
    return (as_date(since) + dt.timedelta(days=1)).replace(day=1)


def stored_since(spark: SparkSession, root: str, name: str, since) -> DataFrame:
    """A month-partitioned table's rows from the first month on that rows dated after ``since`` can lie in.

    Monthly keys hold the month of their row, so these are also all rows that such rows can match by key.
    """
    stored = storage.read_stored(spark, root, name, with_partition=True)
    return stored.where(F.col(storage.PARTITION_COL) >= date_literal(_first_month(since))).drop(storage.PARTITION_COL)


def _only_adds_months(spark: SparkSession, root: str, name: str, batch: DataFrame, since) -> bool:
    """Whether no stored row can hold a key of ``batch``, since the table is new or ends before the batch's months."""
    target = storage.read_stored_or_none(spark, root, name)
    if target is None:
        return True
    if name in MOVABLE_KEYS or since is None or _shape(target) != _shape(batch):
        return False
    return not storage.has_months_from(spark, root, name, _first_month(since))


def upsert_stored(spark: SparkSession, root: str, name: str, batch: DataFrame, keys: list[str],
                  since=None) -> None:
    """Merge ``batch`` into a stored, month-partitioned table on ``keys``.

    ``since`` is the date all batch rows lie after (the refresh mark minus
    its lookback); only months from its month on are read, merged and
    rewritten, so the partition filter prunes the scan. A dynamic partition
    overwrite stages its files and swaps the touched months in only when the
    job commits, so the old files stay readable for the whole job, retried
    tasks included. A table whose key can move between months, or whose
    schema differs from the batch's, is rewritten whole; a whole overwrite
    clears the folder before it runs, so those merged rows are checkpointed
    to the shared checkpoint folder first.
    """
    layout = LAYOUTS[name]
    target = storage.read_stored_or_none(spark, root, name)
    if target is None:
        write_model(batch, root, name)
        return
    same_schema = _shape(target) == _shape(batch)
    if name in MOVABLE_KEYS or not same_schema or since is None:
        if not same_schema:
            target = schema_sync(target, batch)
        merged = incremental_upsert(target, batch, keys).checkpoint(eager=True)
        write_model(merged, root, name)
        return
    merged = batch
    if storage.has_months_from(spark, root, name, _first_month(since)):
        merged = incremental_upsert(stored_since(spark, root, name, since), batch, keys)
    storage.write_partitioned(merged, root, name, layout.date_col, layout.cluster_by,
                              mode="overwrite", dynamic=True, is_gathered=True)


def stored_marks(spark: SparkSession, root: str, columns: dict[str, str]) -> dict[str, object]:
    """High-water marks of several stored tables, computed in one Spark job.

    ``columns`` maps a table name to its mark column; a missing or empty
    table has no mark (None).
    """
    parts = []
    tables = storage.read_all(spark, root, columns)
    for name, column in columns.items():
        df = tables[name]
        if df is not None:
            parts.append(df.agg(F.max(column).alias("mark")).select(F.lit(name).alias("t"), "mark"))
    marks = {name: None for name in columns}
    if parts:
        for row in reduce(DataFrame.unionByName, parts).collect():
            marks[row["t"]] = row["mark"]
    return marks


def _since(mark, lookback_days):
    if mark is None:
        return None
    return as_date(mark) - dt.timedelta(days=lookback_days)


def _shape(df: DataFrame) -> list:
    return [(f.name, f.dataType) for f in df.schema.fields]


def _run_level(tasks, parallelism: int) -> None:
    """Run one dependency level of independent table builds side by side."""
    run_all(tasks, parallelism)


def refresh_models(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of, run_ts,
                   full_refresh: bool = False, lookback_days: int = 0,
                   parallelism: int = 4) -> dict[str, DataFrame]:
    """Bring all sixteen tables under ``root`` up to date from the raw feeds.

    ``raw`` maps feed names to raw DataFrames. With ``full_refresh`` every
    table is rebuilt from all rows and stored marks are ignored. Tables are
    refreshed in dependency levels (staged tables; models over them; marts
    over the stored item-day fact), up to ``parallelism`` at a time within a
    level, as the model run it replaces ran four models at once.
    """
    def stored(name):
        return storage.read_stored(spark, root, name)

    marks = {} if full_refresh else stored_marks(spark, root, {
        **{n: t.date_col for n, t in staging.STAGED.items()},
        "fct_purchases": "purchase_date", "fct_item_engagement": "event_date",
        "mart_daily_metrics": "metric_date"})

    def staged_task(name, spec):
        def run():
            source = raw[spec.feed]
            if full_refresh:
                write_staged(source, root, name, run_ts)
                return
            since = _since(marks[name], lookback_days)
            rows = incremental_filter(source, marks[name], spec.source_date_col, lookback_days)
            batch = spec.build(rows, run_ts)
            if _only_adds_months(spark, root, name, batch, since):
                write_staged(rows, root, name, run_ts, dynamic=True)
            else:
                upsert_stored(spark, root, name, batch, list(spec.key), since)
        return run

    _run_level([staged_task(n, t) for n, t in staging.STAGED.items()], parallelism)

    s = storage.read_all(spark, root, staging.STAGED)

    def recent(table, name):
        """The staged table's months that can match rows after the mark of ``name``."""
        since = _since(marks.get(name), lookback_days)
        return s[table] if since is None else stored_since(spark, root, table, since)

    def after_mark(table, name):
        return incremental_filter(recent(table, name), marks.get(name), staging.STAGED[table].date_col, lookback_days)

    def incremental(name, keys, build):
        def run():
            _store_incremental(spark, root, name, build(), keys, full_refresh,
                               _since(marks.get(name), lookback_days))
        return run

    def rebuilt(name, build):
        def run():
            write_model(build(), root, name)
        return run

    _run_level([
        rebuilt("dim_users", lambda: dimensions.dim_users(
            s["stg_users"], s["stg_lifecycle_events"], s["stg_purchases"], s["stg_items"], as_of, run_ts)),
        rebuilt("dim_items", lambda: dimensions.dim_items(
            s["stg_items"], s["stg_impressions"], s["stg_clicks"], run_ts)),
        incremental("fct_purchases", ["purchase_key"], lambda: facts.fct_purchases(
            after_mark("stg_purchases", "fct_purchases"), recent("stg_items", "fct_purchases"), run_ts)),
        incremental("fct_item_engagement", ["item_key", "event_date"], lambda: facts.fct_item_engagement(
            after_mark("stg_impressions", "fct_item_engagement"), after_mark("stg_clicks", "fct_item_engagement"),
            recent("stg_items", "fct_item_engagement"), run_ts)),
        incremental("mart_daily_metrics", ["metric_date"], lambda: marts.mart_daily_metrics(
            *[after_mark(t, "mart_daily_metrics")
              for t in ("stg_purchases", "stg_items", "stg_users", "stg_impressions", "stg_clicks")], run_ts)),
        rebuilt("mart_cohort_retention", lambda: marts.mart_cohort_retention(
            s["stg_users"], s["stg_lifecycle_events"], run_ts)),
    ], parallelism)

    engagement = stored("fct_item_engagement")
    _run_level([
        rebuilt("mart_seller_performance", lambda: marts.mart_seller_performance(
            s["stg_items"], s["stg_purchases"], engagement, as_of, run_ts)),
        rebuilt("mart_category_performance", lambda: marts.mart_category_performance(
            s["stg_items"], s["stg_purchases"], engagement, run_ts)),
    ], parallelism)
    return storage.read_all(spark, root, MODEL_ORDER)


def _store_incremental(spark, root, name, batch, keys, full_refresh, since):
    if full_refresh:
        write_model(batch, root, name)
    else:
        upsert_stored(spark, root, name, batch, keys, since)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, in one union of counts."""
    from ..operators.quality import row_count_summary
    return row_count_summary(tables)


# Stored inputs of each fully rebuilt model.
REBUILD_INPUTS = {
    "dim_users": ("stg_users", "stg_lifecycle_events", "stg_purchases", "stg_items"),
    "dim_items": ("stg_items", "stg_impressions", "stg_clicks"),
    "mart_cohort_retention": ("stg_users", "stg_lifecycle_events"),
    "mart_seller_performance": ("stg_items", "stg_purchases", "fct_item_engagement"),
    "mart_category_performance": ("stg_items", "stg_purchases", "fct_item_engagement"),
}


def table_rebuild(spark: SparkSession, root: str, name: str, as_of, run_ts) -> DataFrame:
    """Replace a model's stored table with its query over the stored upstream tables.

    The new contents are written with an overwrite once they are computed,
    so after the call no stale row survives; returns the stored table.
    """
    ins = [storage.read_stored(spark, root, n) for n in REBUILD_INPUTS[name]]
    builders = {
        "dim_users": lambda u, e, p, i: dimensions.dim_users(u, e, p, i, as_of, run_ts),
        "dim_items": lambda i, v, c: dimensions.dim_items(i, v, c, run_ts),
        "mart_cohort_retention": lambda u, e: marts.mart_cohort_retention(u, e, run_ts),
        "mart_seller_performance": lambda i, p, g: marts.mart_seller_performance(i, p, g, as_of, run_ts),
        "mart_category_performance": lambda i, p, g: marts.mart_category_performance(i, p, g, run_ts),
    }
    write_model(builders[name](*ins), root, name)
    return storage.read_stored(spark, root, name)
