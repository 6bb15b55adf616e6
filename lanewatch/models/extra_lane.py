"""Estimate the minutes saved by opening one more booth.

Demand is a confounder: booths open when it gets busy, so a naive regression finds that they
increase delays. Two controls adjust for this. Each hour is compared with the same lane and hour on
other days, which removes daily seasonality. The delay of the crossing's other lane types, which
share its traffic surges but not this lane's booths, is a proxy for the remaining demand.

The residual variation gives the elasticity of delay with respect to open booths. Few crossings vary
staffing enough to estimate it per day part, so each estimate is shrunk, according to its precision,
towards the lane's all-day estimate, which is in turn shrunk towards that of its lane type and
subtype. The data is observational: a surge affecting only one lane type biases savings downwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    get,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from lanewatch.functions.numbers import parse_non_negative_int
from lanewatch.jobs import job
from lanewatch.models.features import DELAY_OFFSET, with_model_inputs
from lanewatch.operators.joins import join_lookup
from lanewatch.reports.series import (
    drop_null_port_numbers,
    pull_hour,
    filter_valid_delays,
)
from lanewatch.runtime import checkpoint, estimate_num_partitions
from lanewatch.schemas import LANE_KEY_COLUMNS
from lanewatch.sources.tables import read_history

# Six-hour periods in Mountain Time, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

# The feed uses 999 as a sentinel for unknown values.
PLACEHOLDER_DELAY = 999

_LANE_TYPE_KEY = ("lane_type", "lane_subtype")
_LANE_DAY_PART_KEY = (*LANE_KEY_COLUMNS, "day_part")

# Sums of squares below this threshold are treated as rounding error.
_EPSILON = 1e-9


def _compute_deviations(history: DataFrame, placeholder: int | None) -> DataFrame:
    """Compute hourly ``wait``, ``booths`` and ``demand`` deviations from lane/clock-hour means."""
    clock_hour_window = Window.partitionBy(*LANE_KEY_COLUMNS, "clock_hour")

    def aggregate_other_types(aggregate: Column) -> Column:
        port_hour_key = ("port_number", "hour")
        port_window = Window.partitionBy(*port_hour_key)
        lane_type_window = Window.partitionBy(*port_hour_key, "lane_type")
        return aggregate.over(port_window) - aggregate.over(lane_type_window)

    demand_proxy = try_divide(
        aggregate_other_types(F.sum("wait")), aggregate_other_types(count("*"))
    )
    is_unknown = col("open").eqNullSafe(placeholder) | col("delay").eqNullSafe(
        placeholder
    )
    hourly = (
        filter_valid_delays(drop_null_port_numbers(history))
        .withColumn("open", parse_non_negative_int("lanes_open"))
        .filter((col("open") > 0) & ~is_unknown)
        .groupBy(*LANE_KEY_COLUMNS, pull_hour())
        .agg(avg("delay").alias("delay"), avg("open").alias("open"))
        .repartition(estimate_num_partitions(history), "port_number")
    )
    return (
        with_model_inputs(hourly)
        .withColumns(
            {
                "wait": col("log_delay") - avg("log_delay").over(clock_hour_window),
                "booths": log("open") - avg(log("open")).over(clock_hour_window),
                "days": count("*").over(clock_hour_window),
            }
        )
        .withColumn("demand", demand_proxy)
    )


def _compute_residual_sums(deviations: DataFrame) -> DataFrame:
    """Compute sums of squares and cross-products per lane and day part, controlling for demand."""
    has_demand = col("demand").isNotNull()

    def sum_products(a: str, b: str) -> Column:
        return F.sum(when(has_demand, col(a) * col(b)).otherwise(0.0))

    def sum_residual_products(a: str, b: str) -> Column:
        demand_products = sum_products(a, "demand") * sum_products(b, "demand")
        return sum_products(a, b) - demand_products / (
            sum_products("demand", "demand") + _EPSILON
        )

    day_part = get(array(*map(lit, DAY_PARTS)), (col("clock_hour") / 6).cast("int"))
    return (
        deviations.withColumn("day_part", day_part)
        .groupBy(*_LANE_DAY_PART_KEY)
        .agg(
            count("*").alias("hours_seen"),
            avg("open").alias("mean_lanes_open"),
            avg("delay").alias("mean_delay"),
            sum_residual_products("booths", "booths").alias("booths_squared"),
            sum_residual_products("booths", "wait").alias("booths_by_wait"),
            sum_residual_products("wait", "wait").alias("wait_squared"),
            F.sum(when(has_demand, 1 - 1 / col("days"))).alias("freedom"),
        )
    )


def _with_pooled_elasticity(
    residual_sums: DataFrame, lane_stddev: float, day_part_stddev: float
) -> DataFrame:
    """Add ``elasticity`` and ``variance`` from a two-level hierarchical normal model."""
    lane_type_stats = (
        residual_sums.groupBy(*_LANE_TYPE_KEY)
        .agg(
            F.sum("booths_squared").alias("variation"),
            try_divide(F.sum("booths_by_wait"), F.sum("booths_squared")).alias(
                "of_kind"
            ),
            (try_divide(F.sum("wait_squared"), F.sum("freedom")) + _EPSILON).alias(
                "noise"
            ),
        )
        .filter(col("variation") > _EPSILON)
    )
    denominator = col("booths_squared") + col("noise") / day_part_stddev**2
    own_weight = col("booths_squared") / denominator
    weighted_slope = col("booths_by_wait") / denominator

    lane_window = Window.partitionBy(*LANE_KEY_COLUMNS)
    prior_weight = (day_part_stddev / lane_stddev) ** 2
    total_weight = F.sum(own_weight).over(lane_window) + prior_weight
    lane_elasticity = (
        F.sum(weighted_slope).over(lane_window) + prior_weight * col("of_kind")
    ) / total_weight
    shrinkage = 1 - own_weight
    return join_lookup(residual_sums, lane_type_stats, _LANE_TYPE_KEY).withColumns(
        {
            "elasticity": weighted_slope + shrinkage * lane_elasticity,
            "variance": day_part_stddev**2 * (shrinkage + shrinkage**2 / total_weight),
            "own_weight": own_weight,
            "lane_weight": 1 - shrinkage * prior_weight / total_weight,
        }
    )


def estimate_extra_lane_savings(
    history: DataFrame,
    lane_stddev: float = 0.2,
    day_part_stddev: float = 0.1,
    placeholder: int | None = PLACEHOLDER_DELAY,
) -> DataFrame:
    """Estimate the minutes saved by one more booth for each lane and day part.

    ``lane_stddev`` and ``day_part_stddev`` are the prior standard deviations of elasticity across
    lanes of the same type and subtype, and across a lane's day parts. ``own_weight`` is the share
    of an estimate based on the row's own data, and ``lane_weight`` the share based on the lane's
    data from all day parts. Readings whose delay or open lane count equals ``placeholder`` are
    dropped as unknown. Estimates are null for a lane type and subtype whose staffing never varies.
    """
    residual_sums = checkpoint(
        _compute_residual_sums(_compute_deviations(history, placeholder))
    )
    log_booth_ratio = log(1 + 1 / col("mean_lanes_open"))
    shifted_delay = col("mean_delay") + DELAY_OFFSET
    shifted_prediction = shifted_delay * exp(col("elasticity") * log_booth_ratio)
    minutes_saved = when(
        shifted_prediction < DELAY_OFFSET, col("mean_delay")
    ).otherwise(shifted_delay - shifted_prediction)
    return _with_pooled_elasticity(residual_sums, lane_stddev, day_part_stddev).select(
        *_LANE_DAY_PART_KEY,
        "hours_seen",
        "mean_lanes_open",
        "mean_delay",
        minutes_saved.alias("minutes_saved"),
        (shifted_prediction * log_booth_ratio * sqrt("variance")).alias(
            "standard_error"
        ),
        "elasticity",
        "own_weight",
        "lane_weight",
    )


@job
def extra_lane_effect(
    spark: SparkSession, data_dir: str, placeholder: int = PLACEHOLDER_DELAY
) -> DataFrame:
    """Estimate the minutes that one more open lane would save, per crossing and time of day."""
    return estimate_extra_lane_savings(
        read_history(spark, data_dir), placeholder=placeholder
    )
