"""Check readings against the free-text opening hours of their crossing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, when

from lanewatch.functions.clock import parse_clock_seconds, is_valid_time, minute_of_day
from lanewatch.functions.periods import SECONDS_PER_MINUTE
from lanewatch.functions.text import regexp_extract_or_null, strip_to_null
from lanewatch.jobs import job
from lanewatch.quality.readings import MINUTES_PER_DAY
from lanewatch.reports.series import drop_null_port_numbers
from lanewatch.sources.tables import read_history

ALWAYS_OPEN = "24 hrs/day"

_TIME_PATTERN = r"(Noon|Midnight|(?:0?[1-9]|1[0-2])(?::[0-5]\d)? [ap]m)"
_HOURS_RANGE_PATTERN = rf"\A{_TIME_PATTERN}-{_TIME_PATTERN}\z"


def _normalize_time(time_text: Column) -> Column:
    """Normalize an opening or closing time to the format ``5:00 am``."""
    for pattern, replacement in (
        ("Noon", "12 pm"),
        ("Midnight", "12 am"),
        (r"\A(\d+) ", "$1:00 "),
    ):
        time_text = regexp_replace(time_text, pattern, replacement)
    return time_text


def with_opening_minutes(df: DataFrame) -> DataFrame:
    """Read stripped ``hours`` such as ``7:30 am-Midnight`` as minutes after local midnight.

    Adds ``opens_minute`` and ``closes_minute``, which are both null for other text.
    """
    bounds = (("opens_minute", 1, 0), ("closes_minute", 2, MINUTES_PER_DAY))
    for name, group_index, always_open_minute in bounds:
        minute = (parse_clock_seconds(name) / SECONDS_PER_MINUTE).cast("int")
        df = df.withColumn(
            name,
            _normalize_time(
                regexp_extract_or_null("hours", _HOURS_RANGE_PATTERN, group_index)
            ),
        ).withColumn(
            name,
            when(col("hours") == ALWAYS_OPEN, always_open_minute).otherwise(minute),
        )
    return df


def count_readings_outside_hours(history: DataFrame) -> DataFrame:
    """Count readings with a valid time, and those outside opening hours, per crossing and hours.

    Readings are pre-aggregated by ``hours`` and ``time`` to avoid parsing the text for every row.
    """
    minute = col("minute")
    opens = col("opens_minute")
    closes = col("closes_minute")
    before_open = minute < opens
    after_close = minute >= closes
    is_outside_hours = when(closes > opens, before_open | after_close).otherwise(
        before_open & after_close
    )
    reading_counts = (
        drop_null_port_numbers(history)
        .dropna(subset=["hours", "time"])
        .groupBy("port_number", "hours", "time")
        .count()
        .withColumns({"hours": strip_to_null("hours"), "minute": minute_of_day("time")})
    )
    return (
        with_opening_minutes(reading_counts)
        .groupBy("port_number", "hours", "opens_minute", "closes_minute")
        .agg(
            F.sum(when(is_valid_time("time"), col("count"))).alias("readings"),
            F.sum(is_outside_hours.cast("int") * col("count")).alias(
                "outside_readings"
            ),
        )
        .dropna(subset=["hours", "readings"])
    )


@job
def opening_hours_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the opening hours, and count the readings that were published outside them."""
    return count_readings_outside_hours(read_history(spark, data_dir))
