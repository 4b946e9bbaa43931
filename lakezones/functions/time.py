"""Time expressions over zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_of(col: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_c(col), "yyyy-MM")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (timestamps keep whole seconds).

    Zone-less times are taken as they stand, whatever the session's time zone.
    """
    return (_c(end) - _c(start)).cast("interval second").cast("bigint")


def days_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / F.lit(86400.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def as_instant(col: Column | str) -> Column:
    """A zone-less timestamp as a point in time, read as UTC whatever the session's time zone.

    Spark takes only points in time as the event time of a stream.
    """
    passed = _c(col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(passed.cast("interval second").cast("decimal(18,6)"))
