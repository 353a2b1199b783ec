"""Data-quality checks and table profiles.

Checks return the violating rows or values as a DataFrame; the caller
decides whether to raise. Row-level rules of one table share a single
scan (one ``count_if`` per rule in one aggregate), and key rules cost one
partially aggregated shuffle each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import month_range
from ..functions.keys import packed_key
from ..rules import Rule

NOT_NULL_COLUMNS = ["table_name", "column_name", "failures", "passed"]
VALUE_COLUMNS = ["table_name", "column_name", "value", "n_records"]


def union_all(parts: list[DataFrame]) -> DataFrame:
    """All rows of many results, united by halves: every union analyses its whole plan, so a chain of them is slow."""
    while len(parts) > 1:
        parts = [a.union(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) - len(parts) % 2:]
    return parts[0]


def _unpivot_counts(counts: DataFrame, table: str, names: list[str]) -> DataFrame:
    """One row per column of a one-row DataFrame of counts."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, failures)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("long").alias("failures"))


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rows with a null value per column, all columns of one table in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(counts, table, columns)


def check_not_null(tables: dict[str, DataFrame], rules: list[tuple[str, str]]) -> DataFrame:
    """Null-row counts per (table, column) rule with a pass flag."""
    by_table: dict[str, list[str]] = {}
    for table, column in rules:
        by_table.setdefault(table, []).append(column)
    parts = [null_counts(tables[t], t, cols) for t, cols in by_table.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.select(*NOT_NULL_COLUMNS[:3], (F.col("failures") == 0).alias("passed"))


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values held by more than one row, with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c.cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
              .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      "value", "n_records"))


def check_unique(tables: dict[str, DataFrame], rules: list[tuple[str, str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [repeated_values(tables[t], t, c) for t, c in rules])


def unexpected_values(df: DataFrame, table: str, column: str, accepted) -> DataFrame:
    """Distinct non-null values outside the accepted list, with row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(accepted)))
              .groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
              .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      "value", "n_records"))


def check_accepted_values(tables: dict[str, DataFrame], rules) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [unexpected_values(tables[t], t, c, vals) for t, c, vals in rules])


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-null key that no parent row holds."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_non_negative(purchases: DataFrame, column: str = "purchase_amount") -> DataFrame:
    """Rows whose amount is negative; zero and null pass."""
    return purchases.where(F.col(column) < 0)


def check_month_loaded(tables: dict[str, tuple[DataFrame | None, str]], month) -> DataFrame:
    """Rows each table already holds in ``month``, by its own date column.

    ``tables`` maps a table name to (DataFrame, or None when the table is
    missing, and its date column); a missing table counts 0 rows. The month
    filter is a date range, so it reaches the scan as pushed-down filters.
    """
    present = {n: (df, col) for n, (df, col) in tables.items() if df is not None}
    if not present:
        raise ValueError("no table to check")
    spark = next(iter(present.values()))[0].sparkSession
    counts = reduce(DataFrame.unionByName, [
        df.where(month_range(col, month)).agg(F.count(F.lit(1)).alias("row_count"))
          .select(F.lit(name).alias("table_name"), "row_count")
        for name, (df, col) in present.items()])
    names = spark.createDataFrame([(n, i) for i, n in enumerate(tables)], "table_name string, _pos int")
    rc = F.coalesce(F.col("row_count"), F.lit(0).cast("long"))
    return (names.join(counts, "table_name", "left").orderBy("_pos")
                 .select("table_name", rc.alias("row_count"), (rc > 0).alias("already_loaded")))


def check_month_non_empty(users: DataFrame, month, date_col: str = "signup_date") -> DataFrame:
    """Exactly one row: the month, its signups and whether there were any."""
    from ..functions.common import as_date, date_literal
    start = as_date(month).replace(day=1)
    n = users.where(month_range(date_col, start)).agg(F.count(F.lit(1)).alias("new_users"))
    return n.select(date_literal(start).alias("month"), "new_users",
                    (F.col("new_users") > 0).alias("passed"))


def check_purchase_amounts(purchases: DataFrame, month) -> DataFrame:
    """Purchases with an amount <= 0 in any month, or a null amount in ``month``."""
    amount = F.col("purchase_amount")
    return purchases.where((amount <= 0) | (amount.isNull() & month_range("purchase_date", month)))


def check_orphan_buyers(purchases: DataFrame, users: DataFrame, month) -> DataFrame:
    """The month's purchases whose buyer is null or not a known member."""
    members = users.select(F.col("user_id").alias("buyer_id")).where(F.col("buyer_id").isNotNull()).distinct()
    in_month = purchases.where(month_range("purchase_date", month))
    # a null buyer is an orphan by definition; those rows skip the anti join
    unknown = in_month.where(F.col("buyer_id").isNotNull()).join(members, "buyer_id", "left_anti")
    return unknown.select(*purchases.columns).unionByName(
        in_month.where(F.col("buyer_id").isNull()).select(*purchases.columns))


def table_profile(df: DataFrame, name: str, date_col: str) -> DataFrame:
    """Row count and date range of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.min(date_col).alias("earliest_date"),
                  F.max(date_col).alias("latest_date")).select(
        F.lit(name).alias("table_name"), "row_count", "earliest_date", "latest_date")


def row_count_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of several tables in one result."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()])


REPORT_COLUMNS = ["table_name", "column_name", "rule", "failures", "passed"]


def quality_report(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule with its failure count and a pass flag.

    All not-null, non-negative and accepted-values rules of a table are
    counted in one aggregate over one scan of it (null rows, negative rows,
    distinct values outside the list). Each unique rule is one partially
    aggregated shuffle of packed keys, and a relationship counts child rows whose key the
    parent lacks.
    """
    parts = []
    per_table: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.kind in ("not_null", "non_negative", "accepted_values"):
            per_table.setdefault(rule.table, []).append(rule)
    for table, rs in per_table.items():
        aggs = []
        for i, r in enumerate(rs):
            col = F.col(r.column)
            if r.kind == "not_null":
                aggs.append(F.count_if(col.isNull()).alias(f"r{i}"))
            elif r.kind == "non_negative":
                aggs.append(F.count_if(col < 0).alias(f"r{i}"))
            else:
                bad = col.isNotNull() & ~col.isin(list(r.values))
                aggs.append(F.countDistinct(F.when(bad, col)).alias(f"r{i}"))
        counts = tables[table].agg(*aggs)
        stack = ", ".join(f"'{r.column}', '{r.kind}', CAST(r{i} AS BIGINT)" for i, r in enumerate(rs))
        parts.append(counts.selectExpr(f"stack({len(rs)}, {stack}) AS (column_name, rule, failures)")
                     .select(F.lit(table).alias("table_name"), "column_name", "rule", "failures"))
    for rule in rules:
        df = tables.get(rule.table)
        if rule.kind == "unique":
            value = packed_key(rule.column) if dict(df.dtypes)[rule.column] == "string" else F.col(rule.column)
            bad = (df.where(F.col(rule.column).isNotNull()).groupBy(value.alias("value"))
                   .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))
        elif rule.kind == "relationships":
            parent_table, field = rule.parent
            bad = check_relationships(df, rule.column, tables[parent_table], field)
        else:
            continue
        parts.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"),
            F.lit(rule.kind).alias("rule"), "failures"))
    out = union_all(parts)
    return out.select(*REPORT_COLUMNS[:4], (F.col("failures") == 0).alias("passed"))
