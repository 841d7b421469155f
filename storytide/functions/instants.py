"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC calendar date of a datetime."""
    return timestamp.astimezone(timezone.utc).date()


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal, avoiding the Julian calendar shift `lit` applies before 1582."""
    return F.timestamp_micros(F.lit(to_micros(timestamp - EPOCH)))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds)
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional multiple of `unit`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the epoch to `timestamp`, rounded down."""
    micros = F.unix_micros(timestamp)
    return F.rint(
        (micros - F.pmod(micros, F.lit(to_micros(period)))) / to_micros(period)
    ).cast("long")


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period."""
    return F.timestamp_micros(period_index(timestamp, period) * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1
