"""Column helpers shared by the models: money, ratios, flags, text, dates.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staged money type and the type of sums and means over it.
MONEY = "decimal(28,9)"
MONEY_TOTAL = "decimal(38,9)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """A raw double amount as staged decimal money."""
    return _col(c).cast(MONEY)


def money_sum(c) -> Column:
    return F.sum(_col(c)).cast(MONEY_TOTAL)


def money_avg(c) -> Column:
    """Mean of decimal money rounded half-up to 9 places.

    Rounded once, by whole-number division: ``avg`` rounds on its own before.
    """
    total, n = F.sum(_col(c)), F.count(_col(c)).cast("decimal(20,0)")
    doubled = (F.abs(total) * F.lit(2_000_000_000)).cast("decimal(38,0)") + n
    whole = ((doubled - doubled % (n * 2)) / (n * 2)).cast("decimal(20,0)")
    return (F.when(n > 0, whole * F.signum(total).cast("decimal(1,0)")).cast("decimal(20,0)") * F.lit("0.000000001").cast("decimal(9,9)")).cast(MONEY_TOTAL)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_TOTAL)


def ratio(num, den) -> Column:
    """num / den as a double; null when den is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def flag(c) -> Column:
    """A 0/1 integer flag as boolean: 0 false, other values true, null null."""
    return _col(c).cast("boolean")


def zero(c) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast("long"))


# A Java regex class for Unicode white space (spaces, tabs, no-break
# spaces, line breaks and the other White_Space characters).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalize_query(c) -> Column:
    """Strip leading and trailing Unicode white space, then lower-case."""
    return F.lower(F.regexp_replace(_col(c), _EDGE_SPACE, ""))


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def day_of_week(c) -> Column:
    """Sunday 1 through Saturday 7."""
    return F.dayofweek(_col(c)).cast("long")


def ts_literal(value) -> Column:
    """A zone-less timestamp literal for run timestamps."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value.isoformat()).cast("date")


def month_range(c, month) -> Column:
    """``c`` lies in the calendar month starting at ``month`` (prunes and pushes down)."""
    if isinstance(month, str):
        month = _dt.date.fromisoformat(month)
    start = month.replace(day=1)
    end = (start + _dt.timedelta(days=32)).replace(day=1)
    return (_col(c) >= date_literal(start)) & (_col(c) < date_literal(end))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value)
    if len(text) == 7:
        text += "-01"
    return _dt.date.fromisoformat(text[:10])
