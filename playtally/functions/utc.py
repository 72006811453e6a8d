"""UTC calendar arithmetic on epoch seconds, so that results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MAX_EPOCH_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59
_EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1970 to 9999 (e.g. for epoch milliseconds)."""
    return F.timestamp_seconds(F.when(seconds.between(0, MAX_EPOCH_SECONDS), seconds))


def from_micros(micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return from_micros((aware_dt - EPOCH) // timedelta(microseconds=1))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def truncate_to_minute(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(period_number(timestamp, MINUTE) * MINUTE)


def hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the week containing `timestamp`."""
    epoch_days = period_number(timestamp, DAY).cast("int")
    return F.date_from_unix_date(
        epoch_days - F.pmod(epoch_days + _EPOCH_WEEKDAY, F.lit(7))
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp with second precision, e.g. 2025-04-07 09:30:00."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), DAY)
    time_parts = (
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    return F.format_string(
        "%s %02d:%02d:%02d", day(timestamp).cast("string"), *time_parts
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def subtract_interval(timestamp: Column | str, interval: timedelta) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) - interval // timedelta(microseconds=1)
    )
