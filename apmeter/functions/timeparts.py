"""Calendar parts of instants, always in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR)
    return F.timestamp_micros(hours * _MICROS_PER_HOUR)


def utc_day_start(day: Column | str) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("bigint") * _MICROS_PER_DAY)
