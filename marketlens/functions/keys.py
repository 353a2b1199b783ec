"""The monthly key: every id except ``user_id`` restarts each month.

A row is therefore identified by its id together with the month of its own
date. The key is the lower-case hex MD5 of ``'<id>-<yyyy-MM>'``; a null part
is written as the null token below, so the key is never null and matches
keys produced by the warehouse models this layer replaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a null key part (the surrogate-key convention).
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_id(id_col) -> list[Column]:
    """An id as two columns without nulls, ``id`` and ``no_id``, to group and join by.

    With the month of a date they tell rows apart as the monthly key does,
    in a fraction of its bytes.
    """
    return [F.coalesce(_col(id_col), F.lit(0)).alias("id"), _col(id_col).isNull().alias("no_id")]


# The columns of ``plain_key``.
PLAIN_KEY = ["id", "no_id", "month_number"]


def plain_key(id_col, date_col) -> list[Column]:
    """The parts of a monthly key as three columns without nulls, equal where the keys are equal."""
    date = _col(date_col)
    month = F.coalesce(F.year(date) * 12 + F.month(date), F.lit(-(1 << 31)))
    return [*plain_id(id_col), month.alias("month_number")]


def packed_key(key) -> Column:
    """A key's text as bytes that are equal where the text is; a monthly key takes half its length.

    Other text is padded, so that it never has the sixteen bytes of a monthly key.
    """
    text = _col(key)
    packed = F.unhex(text)
    is_monthly = (F.length(text) == 32) & (F.lower(F.hex(packed)) == text)
    return F.when(text.isNotNull(), F.when(is_monthly, packed).otherwise(F.concat(text.cast("binary"), F.lit(bytes(17)))))


def monthly_key(id_col, date_col) -> Column:
    """md5('<id>-<yyyy-MM of date>'), nulls replaced by the null token."""
    id_text = F.coalesce(_col(id_col).cast("string"), F.lit(NULL_TOKEN))
    month_text = F.coalesce(F.date_format(_col(date_col), "yyyy-MM"), F.lit(NULL_TOKEN))
    return F.md5(F.concat_ws("-", id_text, month_text))
