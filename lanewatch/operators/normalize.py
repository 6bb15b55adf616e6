"""Normalize port records into observations: one row per lane, with three parsed time columns."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_date, when

from lanewatch.functions import clock
from lanewatch.functions.periods import SECONDS_PER_DAY, utc_date
from lanewatch.functions.text import empty_to_null, regexp_extract_or_null
from lanewatch.jobs import job
from lanewatch.operators.reshape import METRICS, explode_lanes, with_pull_slots
from lanewatch.schemas import CONTEXT_COLUMNS, OBSERVATION_COLUMNS, RECORD_ID
from lanewatch.sources.tables import read_port_records


def local_midnight() -> Column:
    """Return midnight of the row's ``date`` in wall-clock seconds, defaulting to the UTC pull date.

    Using the row's date instead of the current date keeps backfills consistent with live runs.
    """
    day = coalesce(clock.parse_date("date"), utc_date("snapshot_ts"))
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY


def with_clock_columns(
    lanes: DataFrame,
    midnight: Column,
    parse_midnight: bool = False,
    target_timezone: str = clock.MOUNTAIN_TIMEZONE,
    timezones: Mapping[str, str] = clock.TIMEZONES_BY_ABBREVIATION,
) -> DataFrame:
    """Parse ``update_time`` into ``time``, ``time_zone`` and ``time_mdt`` on ``midnight``'s date.

    ``At Noon`` is rewritten as a clock time. ``At Midnight`` is left unparsed for consistency with
    the stored history, unless ``parse_midnight`` is set.
    """
    text = (
        clock.normalize_midnight("update_time")
        if parse_midnight
        else col("update_time")
    )
    # Use an intermediate column for each step so that Spark evaluates it only once.
    return (
        lanes.withColumn("update_time", clock.normalize_noon("update_time"))
        .withColumns(
            {
                "_clock": clock.extract_clock_time(text),
                "time_zone": clock.extract_timezone_abbreviation(text),
            }
        )
        .withColumn("_local", midnight + clock.parse_clock_seconds("_clock"))
        .withColumns(
            {
                "time": clock.format_time("_local"),
                "time_mdt": clock.convert_time_zone(
                    "_local", "time_zone", target_timezone, timezones
                ),
            }
        )
        .drop("_clock", "_local")
    )


def to_observations(records: DataFrame, **clock_options: Any) -> DataFrame:
    """Explode records that have ``pull_slots`` into normalized lane rows, without a shuffle.

    Empty strings become null. Times are parsed by :func:`with_clock_columns`, which receives
    ``clock_options``. ``date`` is unchanged even if the time zone conversion crosses midnight.
    """
    context_cols = {name: empty_to_null(name) for name in CONTEXT_COLUMNS}
    lanes = explode_lanes(
        records.withColumns({**context_cols, "_midnight": local_midnight()})
    )
    lanes = lanes.withColumns({name: empty_to_null(name) for name in METRICS})
    return with_clock_columns(lanes, col("_midnight"), **clock_options).drop(
        "_midnight"
    )


def repair_midnight(history: DataFrame) -> DataFrame:
    """Backfill the time columns of unparsed ``At Midnight`` rows and flag them as ``repaired``."""
    zone = regexp_extract_or_null("update_time", "At Midnight ([A-Za-z]{3})")
    needs_repair = col("_zone").isNotNull()
    fixes = {
        "time": lit("00:00:00"),
        "time_zone": col("_zone"),
        "time_mdt": clock.convert_time_zone("_local", "_zone"),
    }
    return (
        history.withColumn("_zone", when(col("time").isNull(), zone))
        .withColumn("_local", when(needs_repair, local_midnight()))
        .withColumns(
            {n: when(needs_repair, fix).otherwise(col(n)) for n, fix in fixes.items()}
        )
        .withColumn("repaired", needs_repair)
        .drop("_zone", "_local")
    )


@job
def lane_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the port records into lane observations with local and Mountain clock times."""
    observations = to_observations(with_pull_slots(read_port_records(spark, data_dir)))
    return observations.select(*RECORD_ID, *OBSERVATION_COLUMNS)
