"""Calendar helpers on wall-clock (time-zone free) timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds as a double; wall time, no time-zone shifts."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1e6


def hours_between(start: Column, end: Column) -> Column:
    """end - start in hours as a double."""
    return seconds_between(start, end) / 3600.0


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def date_key(c: Column) -> Column:
    """yyyyMMdd as an integer."""
    d = F.to_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(c: Column) -> Column:
    """ISO day of week: Monday 1 .. Sunday 7."""
    return ((F.dayofweek(F.to_date(c)) + 5) % 7 + 1).cast("int")
