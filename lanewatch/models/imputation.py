"""Estimate the wait in hours for which a lane only says ``Update Pending``.

The estimate starts from the lane's usual wait at that hour of the day. It is moved by how unusual
the nearest readings before and after were, the more so the nearer they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    last,
    least,
    lit,
    pmod,
    struct,
    when,
)

from lanewatch.functions.periods import hour_start
from lanewatch.jobs import job
from lanewatch.models.features import (
    shrunk_mean,
    to_minutes,
    with_model_inputs,
    with_typical_delay,
)
from lanewatch.reports.series import (
    lane_hour_window,
    max_valid_delay,
    drop_null_port_numbers,
    pull_hour,
)
from lanewatch.runtime import checkpoint, estimate_num_partitions
from lanewatch.schemas import LANE_KEY_COLUMNS
from lanewatch.sources.tables import read_history

PENDING = "Update Pending"

# Prior for the lag-1 autocorrelation of hourly residuals, updated with each lane's own readings.
DEFAULT_AUTOCORRELATION = 0.8
MAX_AUTOCORRELATION = 0.95


def _with_residual(hourly: DataFrame, num_partitions: int) -> DataFrame:
    """Add the baseline log delay per lane and clock hour (``usual``) and residual (``surprise``)."""
    lane_window = Window.partitionBy(*LANE_KEY_COLUMNS)
    clock_hour_window = Window.partitionBy(*LANE_KEY_COLUMNS, "clock_hour")
    residual = col("log_delay") - col("usual")

    def adjust_baseline(window, pseudocount: float) -> Column:
        mean_residual = shrunk_mean(
            F.sum(residual).over(window), count(residual).over(window), pseudocount
        )
        return col("usual") + mean_residual

    return (
        with_typical_delay(hourly, known=col("log_delay").isNotNull())
        .repartition(num_partitions, *LANE_KEY_COLUMNS)
        .withColumnRenamed("typical", "usual")
        .withColumn("usual", adjust_baseline(lane_window, pseudocount=0.5))
        .withColumn("usual", adjust_baseline(clock_hour_window, pseudocount=2))
        .withColumn("surprise", residual)
    )


def _with_ar1_estimate(hourly: DataFrame) -> DataFrame:
    """Add ``estimate`` by AR(1) interpolation between the previous and next observed residuals."""
    residual = col("surprise")
    previous = col("before")
    observation = when(residual.isNotNull(), struct("hour", "surprise"))

    def last_observation(order: Column) -> Column:
        window = (
            Window.partitionBy(*LANE_KEY_COLUMNS)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(observation, ignorenulls=True).over(window)

    def sum_over_adjacent_hours(product: Column) -> Column:
        is_adjacent = residual.isNotNull() & (col("hour") - previous["hour"] == 1)
        lane_window = lane_hour_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(when(is_adjacent, product).otherwise(0.0)).over(lane_window)

    autocorrelation = (
        sum_over_adjacent_hours(previous["surprise"] * residual)
        + DEFAULT_AUTOCORRELATION
    ) / (sum_over_adjacent_hours(previous["surprise"] ** 2) + 1)
    decay_before, decay_after = (
        coalesce(
            col("persistence") ** F.abs(col("hour") - col(f"{side}.hour")), lit(0.0)
        )
        for side in ("before", "after")
    )
    expected_residual = (
        decay_before * (1 - decay_after**2) * coalesce("before.surprise", lit(0.0))
        + decay_after * (1 - decay_before**2) * coalesce("after.surprise", lit(0.0))
    ) / (1 - (decay_before * decay_after) ** 2)
    return (
        hourly.withColumn("after", last_observation(desc("hour")))
        .withColumn("before", last_observation(asc("hour")))
        .withColumn(
            "persistence",
            least(greatest(autocorrelation, lit(0)), lit(MAX_AUTOCORRELATION)),
        )
        .withColumn("estimate", to_minutes(col("usual") + expected_residual))
    )


def estimate_pending(history: DataFrame, holdout_every: int = 11) -> DataFrame:
    """Impute delays for ``pending`` hours, and for ``holdout`` hours used for validation.

    The delays of every ``holdout_every``-th hour are masked for all lanes before any fitting.
    """
    is_holdout = pmod("hour", holdout_every) == 0
    delay = col("delay")
    kind = when(delay.isNull(), "pending").when(is_holdout, "holdout")
    hourly = checkpoint(
        drop_null_port_numbers(history)
        .filter(
            col("delay_minutes").isNotNull() | (col("operational_status") == PENDING)
        )
        .groupBy(*LANE_KEY_COLUMNS, pull_hour())
        .agg(
            max_valid_delay(),
            bool_or(col("operational_status") == PENDING).alias("pending"),
        )
        .filter(delay.isNotNull() | col("pending"))
        .select(
            *LANE_KEY_COLUMNS,
            "hour",
            kind.alias("kind"),
            when(is_holdout, delay).alias("actual_delay"),
            when(~is_holdout, delay).alias("delay"),
        )
    )
    return (
        _with_ar1_estimate(
            _with_residual(with_model_inputs(hourly), estimate_num_partitions(history))
        )
        .filter(col("kind").isNotNull())
        .select(
            *LANE_KEY_COLUMNS,
            hour_start("hour").alias("hour_start"),
            "kind",
            "actual_delay",
            col("estimate").alias("estimated_delay"),
        )
    )


@job
def pending_delay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unreported lane delays, and validate the method on held-out readings."""
    return estimate_pending(read_history(spark, data_dir))
