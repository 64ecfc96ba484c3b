"""Calendar attributes of a date, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """Integer key ``yyyymmdd``."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def month_name(d) -> Column:
    """Full English month name, such as January."""
    return F.date_format(_col(d), "MMMM")


def day_name(d) -> Column:
    """Full English weekday name, such as Monday."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_col(d)) >= 5


def iso_week(d) -> Column:
    """ISO 8601 week number (weeks start on Monday)."""
    return F.weekofyear(_col(d))


def iso_year(d) -> Column:
    """ISO 8601 week-based year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(iso_week_start(d), 3))


def iso_week_start(d) -> Column:
    """Monday of the ISO week holding the date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def month_start(d) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
