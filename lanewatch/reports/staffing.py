"""Staffing reports: lane utilization and the relationship between open lanes and delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    sqrt,
    var_pop,
    when,
)

from lanewatch.functions.numbers import parse_non_negative_int
from lanewatch.functions.periods import utc_date
from lanewatch.jobs import job
from lanewatch.reports.series import (
    LONG_WAIT_MINUTES,
    max_valid_delay,
    drop_null_port_numbers,
    pull_hour,
)
from lanewatch.schemas import LANE_KEY_COLUMNS
from lanewatch.sources.tables import read_history


def utilization(
    history: DataFrame, long_wait_minutes: int = LONG_WAIT_MINUTES
) -> DataFrame:
    """Compute the ratio of open lanes to capacity per crossing, lane type and UTC day.

    Capacity is reported per lane type, so open lanes are summed across subtypes. A snapshot is
    understaffed if the wait is at least ``long_wait_minutes`` with fewer than half the lanes open.
    """
    open_lanes = col("open")
    capacity = col("capacity")
    snapshots = (
        drop_null_port_numbers(history)
        .filter(coalesce("lanes_open", "max_lanes", "delay_minutes").isNotNull())
        .groupBy(*LANE_KEY_COLUMNS, "snapshot_ts")
        .agg(
            F.max(parse_non_negative_int("lanes_open")).alias("open"),
            F.max(parse_non_negative_int("max_lanes")).alias("capacity"),
            max_valid_delay(),
        )
        .groupBy("port_number", "lane_type", "snapshot_ts")
        .agg(
            F.sum(open_lanes).alias("open"),
            F.max(capacity).alias("capacity"),
            F.max("delay").alias("wait"),
        )
        .filter(open_lanes.isNotNull() & (capacity > 0))
    )
    snapshot_date = utc_date("snapshot_ts").alias("snapshot_date")
    return snapshots.groupBy("port_number", "lane_type", snapshot_date).agg(
        count("*").alias("moments"),
        (F.sum(open_lanes) / F.sum(capacity)).alias("utilization"),
        count_if(open_lanes > capacity).alias("over_capacity"),
        count_if(
            (col("wait") >= long_wait_minutes) & (open_lanes * 2 < capacity)
        ).alias("understaffed"),
    )


def get_staffing_points(history: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``open`` lane count and ``delay`` per lane and ``hour``."""
    return (
        drop_null_port_numbers(history)
        .dropna(subset=["lanes_open", "delay_minutes"])
        .select(
            *LANE_KEY_COLUMNS,
            pull_hour(),
            parse_non_negative_int("lanes_open").alias("open"),
            parse_non_negative_int("delay_minutes").alias("delay"),
        )
        .dropna(subset=["open", "delay"])
        .distinct()
    )


def regress_delay_on_open_lanes(history: DataFrame) -> DataFrame:
    """Compute each lane's least-squares slope and correlation of delay against open lanes.

    Each is null when undefined. Neither implies causation, since more lanes open as traffic rises.
    """

    def nonzero_variance(column: str) -> Column:
        # Merging partial aggregates leaves a rounding error where the variance should be zero.
        return when(F.min(column) < F.max(column), var_pop(column))

    covariance = covar_pop("open", "delay")
    return (
        get_staffing_points(history)
        .groupBy(*LANE_KEY_COLUMNS)
        .agg(
            count("*").alias("points"),
            avg("open").alias("mean_lanes_open"),
            avg("delay").alias("mean_delay"),
            (covariance / nonzero_variance("open")).alias("slope"),
            (
                covariance / sqrt(nonzero_variance("open") * nonzero_variance("delay"))
            ).alias("correlation"),
        )
    )


@job
def lane_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily lane utilization and the number of understaffed snapshots."""
    return utilization(read_history(spark, data_dir))


@job
def delay_vs_open_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per lane, how delay varies with the number of open lanes."""
    return regress_delay_on_open_lanes(read_history(spark, data_dir))
