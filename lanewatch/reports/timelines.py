"""Hourly delay time series per lane: forward fill, congestion episodes and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from lanewatch.functions.numbers import parse_non_negative_int
from lanewatch.functions.periods import hour_start
from lanewatch.jobs import job
from lanewatch.reports.series import (
    LONG_WAIT_MINUTES,
    lane_hour_window,
    compute_hourly_delays,
)
from lanewatch.schemas import LANE_KEY_COLUMNS
from lanewatch.sources.tables import read_history


def forward_fill_delays(history: DataFrame, max_fill_hours: int = 3) -> DataFrame:
    """Return one row per hour from each lane's first delay reading to its last.

    Delays are forward-filled for up to ``max_fill_hours`` and are null for the rest of a gap.
    """
    last_hour_covered = coalesce(lead("hour").over(lane_hour_window()) - 1, "hour")
    age = col("age")
    return (
        compute_hourly_delays(history)
        .withColumn("max_age", (last_hour_covered - col("hour")).cast("int"))
        .withColumn("age", explode(sequence(lit(0), "max_age")))
        .select(
            *LANE_KEY_COLUMNS,
            hour_start(col("hour") + age).alias("hour_start"),
            when(age <= max_fill_hours, col("delay")).alias("delay_minutes"),
            age.alias("hours_since_reading"),
        )
    )


def find_long_wait_episodes(
    history: DataFrame, long_wait_minutes: int = LONG_WAIT_MINUTES
) -> DataFrame:
    """Find each lane's maximal runs of consecutive hours with delay >= ``long_wait_minutes``."""
    congested_hours = compute_hourly_delays(
        history.filter(parse_non_negative_int("delay_minutes") >= long_wait_minutes)
    )
    earliest_peak_hour = min_by("hour", struct(-col("delay"), "hour"))
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    return (
        congested_hours.withColumn(
            "episode", col("hour") - row_number().over(lane_hour_window())
        )
        .groupBy(*LANE_KEY_COLUMNS, "episode")
        .agg(
            hour_start(F.min("hour")).alias("start_ts"),
            hour_start(F.max("hour") + 1).alias("end_ts"),
            count("*").alias("duration_hours"),
            F.max("delay").alias("peak_delay"),
            hour_start(earliest_peak_hour).alias("peak_ts"),
            avg("delay").alias("mean_delay"),
        )
        .drop("episode")
    )


def detect_anomalies(
    history: DataFrame,
    lookback_days: int = 7,
    min_days: int = 3,
    factor: float = 2,
    margin: int = 30,
) -> DataFrame:
    """Find hours whose delay is at least ``factor`` times baseline and ``margin`` minutes above it.

    The baseline is the lane's median delay at the same UTC hour over the previous
    ``lookback_days``, of which at least ``min_days`` must have a delay reading.
    """
    baseline_window = (
        Window.partitionBy(*LANE_KEY_COLUMNS, pmod("hour", 24))
        .orderBy("hour")
        .rangeBetween(-24 * lookback_days, -24)
    )
    baseline_days = size("earlier")
    delay = col("delay")
    baseline = col("baseline_delay")
    middle_values = [
        get("earlier", shiftright(n, 1)) for n in (baseline_days - 1, baseline_days)
    ]
    return (
        compute_hourly_delays(history)
        .withColumn("earlier", collect_list("delay").over(baseline_window))
        .filter((baseline_days >= min_days) & (delay >= margin))
        .withColumn("earlier", sort_array("earlier"))
        .withColumn("baseline_delay", (middle_values[0] + middle_values[1]) / 2)
        .filter(delay >= greatest(baseline * factor, baseline + margin))
        .select(
            *LANE_KEY_COLUMNS,
            hour_start("hour").alias("hour_start"),
            delay.alias("delay_minutes"),
            baseline_days.cast("bigint").alias("baseline_days"),
            baseline,
        )
    )


@job
def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense hourly delay series per lane, forward-filling for up to three hours."""
    return forward_fill_delays(read_history(spark, data_dir))


@job
def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration and peak of each continuous period with waits of an hour or more."""
    return find_long_wait_episodes(read_history(spark, data_dir))


@job
def delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose delay is far above the lane's median for that hour over the past week."""
    return detect_anomalies(read_history(spark, data_dir))
