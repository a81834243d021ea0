"""Time arithmetic and renderings. The session zone is UTC (``config.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_text(ts: Column | str) -> Column:
    """A zoned timestamp as UTC text 'yyyy-MM-dd HH:mm:ss[.ffffff]+00'.

    The fraction drops trailing zeros and disappears when zero; NULL stays NULL.
    """
    return F.concat(_c(ts).cast("string"), F.lit("+00"))


def whole_hours_between(start: Column | str, end: Column) -> Column:
    """Whole hours from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", _c(start), end)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds with microsecond fraction, as double."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1e6)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """end - start in hours with fraction."""
    return seconds_between(start, end) / F.lit(3600.0)


def week_start_sunday(day: Column | str) -> Column:
    """The Sunday on or before a date (Spark's dayofweek: Sunday = 1)."""
    d = _c(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def calendar_age(start: Column | str, end: Column | str) -> tuple[Column, Column, Column]:
    """Years, months and days of the calendar age from ``start`` to ``end`` (dates).

    Months count whole calendar months; a day borrow takes the length of the earlier
    date's month. When end < start the three parts are negated. NULL if either is NULL.
    """
    s, e = _c(start), _c(end)
    lo = F.least(s, e)
    hi = F.greatest(s, e)
    borrow = F.when(F.dayofmonth(hi) < F.dayofmonth(lo), 1).otherwise(0)
    total = (F.year(hi) - F.year(lo)) * 12 + F.month(hi) - F.month(lo) - borrow
    days = F.dayofmonth(hi) - F.dayofmonth(lo) + borrow * F.dayofmonth(F.last_day(lo))
    sign = F.when(e < s, -1).otherwise(1)
    valid = s.isNotNull() & e.isNotNull()
    years = F.when(valid, sign * F.floor(total / 12).cast("int"))
    months = F.when(valid, sign * (total % 12))
    return years, months, F.when(valid, sign * days)
