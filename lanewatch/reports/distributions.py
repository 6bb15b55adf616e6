"""Delay distributions: weekly profiles, percentiles and rollups by location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    grouping,
    lit,
    percentile_approx,
    when,
)

from lanewatch.functions.clock import MOUNTAIN_TIMEZONE
from lanewatch.functions.numbers import parse_non_negative_int
from lanewatch.functions.periods import (
    local_hour_of_day,
    hour_start,
    utc_date,
    local_day_of_week,
)
from lanewatch.functions.text import empty_to_null, normalize_text, strip
from lanewatch.jobs import job
from lanewatch.operators.lookups import PORT_KEY, attach_port_ids
from lanewatch.reports.series import (
    compute_hourly_delays,
    drop_null_port_numbers,
    pull_hour,
    filter_valid_delays,
)
from lanewatch.runtime import estimate_num_partitions
from lanewatch.schemas import LANE_KEY_COLUMNS
from lanewatch.sources.tables import read_history, read_ports

PERCENTILES = (50, 90, 99)

# Rollup levels from finest to coarsest; each drops one more grouping column.
ROLLUP_LEVELS = ("crossing", "port", "border", "all")


def compute_weekly_profile(
    history: DataFrame, timezone: str = MOUNTAIN_TIMEZONE
) -> DataFrame:
    """Compute each lane's mean and maximum hourly delay by weekday and hour in ``timezone``.

    Both aggregations share one shuffle, whose partition count scales with the input size.
    Including weekday and hour in the partition key reduces skew from high-volume lanes.
    """
    hour_ts = hour_start(pull_hour())
    time_keys = {
        "weekday": local_day_of_week(hour_ts, timezone),
        "hour_mdt": local_hour_of_day(hour_ts, timezone),
    }
    repartitioned = history.withColumns(time_keys).repartition(
        estimate_num_partitions(history), *LANE_KEY_COLUMNS, *time_keys
    )
    return (
        compute_hourly_delays(repartitioned, *time_keys)
        .groupBy(*LANE_KEY_COLUMNS, *time_keys)
        .agg(
            count("*").alias("hours_seen"),
            avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def compute_daily_percentiles(history: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles per crossing, lane type and UTC day.

    Readings are pre-aggregated into a histogram, so even for a high-volume crossing the window
    processes one row per distinct delay instead of one per reading.
    """
    group_keys = ("port_number", "lane_type", "snapshot_date")
    day_window = Window.partitionBy(*group_keys)
    histogram = filter_valid_delays(
        drop_null_port_numbers(history)
        .withColumn("snapshot_date", utc_date("snapshot_ts"))
        .groupBy(*group_keys, "delay_minutes")
        .count()
    ).withColumns(
        {
            "at_most": F.sum("count").over(day_window.orderBy("delay")),
            "all": F.sum("count").over(day_window),
        }
    )

    def percentile(p: int) -> Column:
        reaches_rank = col("at_most") * 100 >= col("all") * p
        return F.min(when(reaches_rank, col("delay"))).alias(f"p{p}_delay")

    return histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("readings"),
        *map(percentile, PERCENTILES),
        F.max("delay").alias("max_delay"),
    )


def estimate_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles per port and lane type, with relative rank error ``1 / accuracy``."""
    quantiles = percentile_approx("delay", [p / 100 for p in PERCENTILES], accuracy)
    return (
        filter_valid_delays(history)
        .groupBy(*(strip(name).alias(name) for name in PORT_KEY), "lane_type")
        .agg(count("*").alias("readings"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}_delay": col("quantiles")[i] for i, p in enumerate(PERCENTILES)}
        )
        .drop("quantiles")
    )


def rollup_by_location(history: DataFrame, ports: DataFrame) -> DataFrame:
    """Aggregate delay per lane type at each of the :data:`ROLLUP_LEVELS`.

    Rows are pre-aggregated by raw location name, so normalization and lookups run once per group.
    """
    delay = parse_non_negative_int("delay_minutes")
    pre_aggregated = (
        history.groupBy("lane_type", *PORT_KEY, "crossing_name")
        .agg(
            count(delay).alias("rows"),
            F.sum(delay).alias("total"),
            F.max(delay).alias("peak"),
        )
        .filter(col("rows") > 0)
    )
    location_keys = ("border", "port_id", "crossing")
    grouping_sets = [
        ("lane_type", *location_keys[:depth]) for depth in range(len(location_keys) + 1)
    ]
    level_index = sum(grouping(name).cast("int") for name in location_keys)
    return (
        attach_port_ids(pre_aggregated, ports)
        .withColumn("crossing", empty_to_null(normalize_text("crossing_name")))
        .groupingSets(grouping_sets, "lane_type", *location_keys)
        .agg(
            get(array(*map(lit, ROLLUP_LEVELS)), level_index).alias("level"),
            F.sum("rows").alias("readings"),
            (F.sum("total") / F.sum("rows")).alias("mean_delay"),
            F.max("peak").alias("max_delay"),
        )
        .select(
            "level", "lane_type", *location_keys, "readings", "mean_delay", "max_delay"
        )
    )


@job
def weekly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lane's typical delay by weekday and Mountain Time hour."""
    return compute_weekly_profile(read_history(spark, data_dir))


@job
def daily_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact daily median and tail delays of each crossing and lane type."""
    return compute_daily_percentiles(read_history(spark, data_dir))


@job
def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delays of each port and lane type over the whole history."""
    return estimate_quantiles(read_history(spark, data_dir))


@job
def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delay by crossing, port, border and overall, with ports resolved to their ids."""
    return rollup_by_location(
        read_history(spark, data_dir), read_ports(spark, data_dir)
    )
