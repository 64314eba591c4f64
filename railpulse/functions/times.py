"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

from railpulse.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC, and None means now."""
    if dt is None:
        return datetime.now(timezone.utc)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def days_before(as_of: datetime | None, days: int) -> datetime:
    return as_utc(as_of) - timedelta(days=days)


def add_micros(time: Column | str, micros: int) -> Column:
    return timestamp_micros(unix_micros(time) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in whole seconds, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def time_bucket(time: Column | str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return floor_div(unix_micros(time), bucket_micros)


def to_local_time(time: Column | str, time_zone: str) -> Column:
    """Shift a timestamp so that the `utc_` functions return local values for `time_zone`."""
    return from_utc_timestamp(time, time_zone)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(time_bucket(time, MICROS_PER_DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    return pmod(time_bucket(time, MICROS_PER_HOUR), lit(24)).cast("int")


def utc_weekday(time: Column | str) -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(time)) + 1


def format_minute(time: Column) -> Column:
    """Format a timestamp in UTC, truncated to the minute, such as '2026-04-08 08:00'."""
    minute = pmod(time_bucket(time, MICROS_PER_MINUTE), lit(60))
    time_of_day = format_string(" %02d:%02d", utc_hour(time), minute)
    return concat(utc_date(time).cast("string"), time_of_day)


def ingestion_date() -> Column:
    """Return a row's UTC ingestion date, which is the tables' partition column."""
    return utc_date("ingestion_ts").alias("ingestion_date")
