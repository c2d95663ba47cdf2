"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    regexp_replace,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

from tillhouse.functions.text import full_match_or_null

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_UP_TO_MINUTES = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_8601 = _UP_TO_MINUTES + r"(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def zoned(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to a timezone-aware datetime, treating naive values as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment


def timestamp_literal(moment: datetime | str) -> Column:
    """Return a timestamp literal for ``moment``, treating naive values as UTC."""
    return timestamp_micros(lit(to_micros(zoned(moment) - EPOCH)))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` as a fractional multiple of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def exceeds_gap(end: Column | str, start: Column | str, max_gap: timedelta) -> Column:
    """Check whether ``end`` is more than ``max_gap`` after ``start``."""
    return unix_micros(end) - unix_micros(start) > to_micros(max_gap)


def within_days(timestamp: str, end_date: date, days: int) -> Column:
    """Check whether a timestamp is in the last ``days`` days through ``end_date``. Supports predicate pushdown."""
    end = datetime.combine(end_date + timedelta(days=1), time())
    return (col(timestamp) >= timestamp_literal(end - timedelta(days=days))) & (
        col(timestamp) < timestamp_literal(end)
    )


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in ``yyyyMMdd`` format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with optional fraction and offset (UTC by default), or return null if invalid."""
    validated = translate(full_match_or_null(text, _ISO_8601), ",", ".")
    with_seconds = regexp_replace(validated, rf"\A({_UP_TO_MINUTES})(?!:)", "$1:00")
    return regexp_replace(with_seconds, r"(T[\d:.]+)\z", "$1Z").try_cast("timestamp")


def parse_plain_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as a UTC timestamp, returning null for any other input."""
    return concat(
        full_match_or_null(text, _UP_TO_MINUTES + r":\d\d"), lit("Z")
    ).try_cast("timestamp")
