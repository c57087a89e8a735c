"""UTC date and time helpers that use epoch offsets to stay independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for jobs."""
    return datetime.now(UTC)


def instant(dt: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the timestamp's `period_seconds` bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(epoch_period_index(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(timestamp)) + 1


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def add_minutes(timestamp: Column | str, minutes: Column) -> Column:
    """Add `minutes` to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + minutes.cast("long") * MICROS_PER_MINUTE
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of minutes from `start` to `end`, truncated toward zero."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_MINUTE))


def date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the dates in `[start_date, end_date)`, or only `start_date` if `end_date` is null.

    Explode the range between consecutive rows to gap-fill a daily series without a join.
    """
    start_epoch_day = unix_date(start_date)
    epoch_days = sequence(
        start_epoch_day, coalesce(unix_date(end_date) - 1, start_epoch_day)
    )
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))
