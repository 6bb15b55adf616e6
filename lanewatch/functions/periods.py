"""Derive UTC hours and dates from timestamps, independent of the session time zone.

Hourly series are keyed by hours since the Unix epoch, so adjacent hours differ by one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

from lanewatch.functions.text import as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 UTC."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(as_column(hour) * SECONDS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_epoch_seconds(timestamp: Column | str, timezone: str) -> Column:
    """Return the wall-clock time in ``timezone`` as seconds since 1970-01-01 local time."""
    return unix_seconds(from_utc_timestamp(timestamp, timezone))


def local_hour_of_day(timestamp: Column | str, timezone: str) -> Column:
    """Return the hour of the day (0 to 23) in ``timezone``."""
    return (
        pmod(local_epoch_seconds(timestamp, timezone), SECONDS_PER_DAY)
        / SECONDS_PER_HOUR
    ).cast("int")


def local_day_of_week(timestamp: Column | str, timezone: str) -> Column:
    """Return the ISO day of the week in ``timezone``, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(from_utc_timestamp(timestamp, timezone))) + 1
