"""Calendar expressions.

Dates are carried as ``date`` or as an integer day key ``yyyyMMdd``; timestamps
are ``timestamp_ntz`` and never change zone. All helpers are plain built-in
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a date or timestamp; the time of day is dropped."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_of_key(k: Column) -> Column:
    """Integer ``yyyyMM`` of a day key."""
    return F.floor(k / 100).cast("int")


def month_label(c: Column) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(c, "yyyy-MM")


def month_label_of_key(k: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"))


def quarter_label(year: Column, quarter: Column) -> Column:
    """``2025-Q1`` style label."""
    return F.format_string("%d-Q%d", year.cast("int"), quarter.cast("int"))


def weekday_name(c: Column) -> Column:
    """Full English weekday name, Sunday to Saturday."""
    return F.date_format(c, "EEEE")


def ts_window(ts: str, start: str, end: str) -> Column:
    """Whether a timestamp lies on a day from ``start`` to ``end``.

    The bounds are zone-free text literals, so that the session time zone
    cannot shift them and the filter reaches the scan.
    """
    lo = _dt.date.fromisoformat(start).isoformat() + " 00:00:00"
    hi = (_dt.date.fromisoformat(end) + _dt.timedelta(days=1)).isoformat() + " 00:00:00"
    return (F.col(ts) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(ts) < F.lit(hi).cast("timestamp_ntz"))
