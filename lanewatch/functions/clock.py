"""Parse the feed's free-text dates and times, such as ``At 3:00 pm CST``. Invalid text is null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    regexp_extract,
    replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    try_to_date,
    unix_seconds,
    when,
)

from lanewatch.functions.periods import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    local_epoch_seconds,
)
from lanewatch.functions.text import as_column, regexp_extract_or_null

MOUNTAIN_TIMEZONE = "America/Denver"

# The feed's time format, and the IANA time zone for each abbreviation it uses.
CLOCK_PATTERN = r"At (\d{1,2}:\d{2} (?:am|pm)) (\w{3})"
TIMEZONES_BY_ABBREVIATION = {
    "EST": "America/New_York",
    "EDT": "America/New_York",
    "CST": "America/Chicago",
    "CDT": "America/Chicago",
    "MST": "America/Denver",
    "MDT": "America/Denver",
    "PST": "America/Los_Angeles",
    "PDT": "America/Los_Angeles",
}


def normalize_noon(update_time: Column | str) -> Column:
    """Replace ``At Noon`` with ``At 12:00 pm``."""
    return replace(update_time, lit("At Noon"), lit("At 12:00 pm"))


def normalize_midnight(update_time: Column | str) -> Column:
    """Replace ``At Midnight`` with ``At 12:00 am``."""
    return replace(update_time, lit("At Midnight"), lit("At 12:00 am"))


def extract_clock_time(update_time: Column | str) -> Column:
    """Extract the clock time, e.g. ``3:00 pm`` from ``At 3:00 pm CST``."""
    return regexp_extract_or_null(update_time, CLOCK_PATTERN, 1)


def extract_valid_clock_time(update_time: Column | str) -> Column:
    """Extract the clock time if :func:`parse_clock_seconds` can parse it, else an empty string."""
    clock_time = regexp_extract(update_time, CLOCK_PATTERN, 1)
    return regexp_extract(clock_time, r"\A(?:\d|0[1-9]|1[0-2]):[0-5]\d [ap]m", 0)


def extract_timezone_abbreviation(update_time: Column | str) -> Column:
    """Extract the three-character time zone, e.g. ``CST``. ``AKDT`` is truncated to ``AKD``."""
    return regexp_extract_or_null(update_time, CLOCK_PATTERN, 2)


def parse_clock_seconds(clock_time: Column | str) -> Column:
    """Parse a time like ``3:00 pm`` to seconds since midnight. The feed may send hour 12 as ``0``."""
    hour_text = substring_index(clock_time, ":", 1)
    hour = when(hour_text == "0", 12).otherwise(hour_text.cast("int"))
    minute = substring(clock_time, -5, 2).cast("int")
    is_pm = as_column(clock_time).endswith("pm").cast("int")
    seconds = (hour % 12 + is_pm * 12) * SECONDS_PER_HOUR + minute * SECONDS_PER_MINUTE
    return when(hour.between(1, 12) & (minute < 60), seconds)


def format_time(seconds: Column | str) -> Column:
    """Format a number of seconds as ``HH:mm:ss``, wrapping at midnight."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return substring(timestamp_add("SECOND", seconds, epoch).cast("string"), -8, 8)


def is_valid_time(text: Column | str) -> Column:
    """Check whether the text is a valid time of day in strict ``HH:mm:ss`` format."""
    return as_column(text).rlike(r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z")


def hour_of_day(text: Column | str) -> Column:
    """Return the hour (0 to 23) of an ``HH:mm:ss`` string, or null if it is invalid."""
    return when(is_valid_time(text), substring(text, 1, 2).cast("int"))


def minute_of_day(text: Column | str) -> Column:
    """Convert an ``HH:mm:ss`` string to whole minutes since midnight, or null if it is invalid."""
    hour, minute = (substring(text, start, 2).cast("int") for start in (1, 4))
    return when(is_valid_time(text), hour * 60 + minute)


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``M/d/yyyy`` format, with or without leading zeros."""
    matches_format = as_column(text).rlike(r"\A\d\d?/\d\d?/(?!0000)\d{4}\z")
    return when(matches_format, try_to_date(text, "M/d/yyyy"))


def _local_to_epoch_seconds(local_seconds: Column, timezone: str) -> Column:
    """Convert local time to epoch seconds, resolving DST gaps and overlaps as standard time.

    Spark resolves a gap as standard time, but an overlap as daylight time. Converting the next
    hour and subtracting an hour gives the later, standard-time instant only in the overlap case.
    """

    def to_utc(seconds: Column) -> Column:
        return unix_seconds(to_utc_timestamp(timestamp_seconds(seconds), timezone))

    return greatest(
        to_utc(local_seconds),
        to_utc(local_seconds + SECONDS_PER_HOUR) - SECONDS_PER_HOUR,
    )


def convert_time_zone(
    local_seconds: Column | str,
    source_abbr: Column | str,
    target_tz: str = MOUNTAIN_TIMEZONE,
    timezones: Mapping[str, str] = TIMEZONES_BY_ABBREVIATION,
) -> Column:
    """Convert local seconds in the ``source_abbr`` time zone to ``HH:mm:ss`` in ``target_tz``.

    Abbreviations map to time zones, not offsets, so ``MST`` in July is daylight time. Each zone
    gets its own branch because Spark resolves a literal zone once but a computed one per row.
    """
    instants = [
        when(
            as_column(source_abbr).isin(
                [abbr for abbr in timezones if timezones[abbr] == timezone]
            ),
            _local_to_epoch_seconds(as_column(local_seconds), timezone),
        )
        for timezone in dict.fromkeys(timezones.values())
    ]
    return format_time(
        local_epoch_seconds(timestamp_seconds(coalesce(*instants)), target_tz)
    )
