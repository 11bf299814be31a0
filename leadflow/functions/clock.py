"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add exactly ``duration`` to ``instant``. Interval arithmetic would be affected by daylight saving time."""
    return timestamp_micros(unix_micros(instant) + to_microseconds(duration))


def time_bucket_index(instant: Column | str, bucket_size: timedelta) -> Column:
    """Return the number of full buckets since the Unix epoch. ``bucket_size`` must be a whole number of seconds."""
    return floor(unix_seconds(instant) / bucket_size.total_seconds())


def time_bucket_start(instant: Column | str, bucket_size: timedelta) -> Column:
    """Truncate ``instant`` to the start of its time bucket, such as the hour."""
    return timestamp_micros(
        time_bucket_index(instant, bucket_size) * to_microseconds(bucket_size)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def whole_units_between(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in ``unit``, rounded toward negative infinity."""
    return floor((unix_micros(end) - unix_micros(start)) / to_microseconds(unit))
