"""Built-in column expressions for the business rules used across jobs.

All of them stay inside Spark's code generation: no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business time is UTC + 5:30; timestamps in the data are zoneless UTC.
LOCAL_OFFSET_MINUTES = 330


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Zoneless UTC timestamp shifted to local business time."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(offset_minutes))


def local_date(ts: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Local business date of a zoneless UTC timestamp; NULL stays NULL."""
    return F.to_date(local_time(ts, offset_minutes))


def ntz_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session and Python time zones."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def line_revenue(quantity: Column | str = "quantity",
                 unit_price: Column | str = "unit_price") -> Column:
    """quantity × unit_price as DECIMAL(38,2); NULL when either side is NULL."""
    return (_col(quantity).cast("decimal(20,0)") * _col(unit_price)).cast("decimal(38,2)")


def is_blank(c: Column | str, any_whitespace: bool = False) -> Column:
    """True when a text value is NULL or empty after removing outer spaces.

    With ``any_whitespace`` every outer white-space character counts (tabs,
    line breaks), not only the space character.
    """
    text = _col(c)
    if any_whitespace:
        return F.nullif(F.regexp_replace(text, r"^\s+|\s+$", ""), F.lit("")).isNull()
    return F.nullif(F.trim(text), F.lit("")).isNull()


def drop_flag(prev: Column | str, current: Column | str, threshold: str = "0.20") -> Column:
    """1 when ``current`` fell more than ``threshold`` below a positive ``prev``.

    The comparison is done in exact decimals: prev − current > threshold × prev.
    A NULL on either side, a first row or an exact threshold drop gives 0.
    """
    p, c = _col(prev), _col(current)
    limit = F.lit(Decimal(threshold)) * p
    return F.when((p > 0) & ((p - c) > limit), F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
