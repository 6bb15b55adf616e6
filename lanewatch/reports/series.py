"""The hourly delay series used by most reports and all models.

Each lane has one row per hour, regardless of how many pulls include it. Aggregation happens
map-side, so the size of a lane's window partition is bounded by the time range, not input volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewatch.functions.numbers import parse_non_negative_int
from lanewatch.functions.periods import epoch_hour
from lanewatch.schemas import LANE_KEY_COLUMNS, STANDARD

LONG_WAIT_MINUTES = 60


def drop_null_port_numbers(history: DataFrame) -> DataFrame:
    """Drop rows with a null ``port_number``, which identifies the crossing."""
    return history.filter(col("port_number").isNotNull())


def is_passenger_standard() -> Column:
    """Return a predicate for the standard passenger lane, used as a proxy for its crossing."""
    matches_lane = (col("lane_type") == "passenger") & (col("lane_subtype") == STANDARD)
    return col("port_number").isNotNull() & matches_lane


def filter_passenger_standard(history: DataFrame) -> DataFrame:
    """Keep only the rows for each crossing's standard passenger lane."""
    return history.filter(is_passenger_standard())


def filter_valid_delays(history: DataFrame) -> DataFrame:
    """Keep rows with a valid delay, parsed into a numeric ``delay`` column."""
    return history.withColumn("delay", parse_non_negative_int("delay_minutes")).filter(
        col("delay").isNotNull()
    )


def pull_hour() -> Column:
    """Return the epoch hour of ``snapshot_ts``, aliased as ``hour``."""
    return epoch_hour("snapshot_ts").alias("hour")


def max_valid_delay() -> Column:
    """Return a group's maximum valid delay as ``delay``. Duplicate rows do not affect it."""
    return F.max(parse_non_negative_int("delay_minutes")).alias("delay")


def compute_hourly_delays(history: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Return the maximum ``delay`` per lane and ``hour``, omitting hours with no valid delay.

    ``extra_group_columns`` are kept in the output and must derive from the hour, e.g. its weekday.
    """
    return (
        drop_null_port_numbers(history)
        .filter(col("delay_minutes").isNotNull())
        .groupBy(*LANE_KEY_COLUMNS, pull_hour(), *extra_group_columns)
        .agg(max_valid_delay())
        .filter(col("delay").isNotNull())
    )


def lane_hour_window() -> WindowSpec:
    """Return a window partitioned by lane and ordered by hour."""
    return Window.partitionBy(*LANE_KEY_COLUMNS).orderBy("hour")
