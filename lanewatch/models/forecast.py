"""Predict each lane's delay a few hours ahead.

The prediction sums the lane's mean level, its seasonal effect at the target hour, and a damped
residual from the latest reading. A single regression learns the weights across all lanes, so a lane
that first appears in the test period can be forecast from its first few hours.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first

from lanewatch.functions.periods import hour_start
from lanewatch.jobs import job
from lanewatch.models.features import (
    TEST_HOURS,
    LinearScore,
    first_test_hour,
    shrunk_mean,
    to_log,
    to_minutes,
    with_model_inputs,
)
from lanewatch.reports.series import lane_hour_window, compute_hourly_delays
from lanewatch.runtime import checkpoint
from lanewatch.schemas import LANE_KEY_COLUMNS
from lanewatch.sources.tables import read_history

# Without training data, assume that half of the latest residual persists.
FALLBACK_MODEL = LinearScore(
    {"level": 1.0, "usual_swing": 1.0, "swing": 0.5, "usual_swing_then": -0.5}
)


def build_forecast_features(hourly: DataFrame, horizon: int) -> DataFrame:
    """Build features as of ``horizon`` hours earlier, dropping rows with no delay at that lag."""
    history_frame = (Window.unboundedPreceding, -horizon)
    seasonal_window = (
        Window.partitionBy(*LANE_KEY_COLUMNS, "clock_hour")
        .orderBy("hour")
        .rangeBetween(*history_frame)
    )
    lag_window = lane_hour_window().rangeBetween(-horizon, -horizon)
    level = col("level")

    def seasonal_effect(total_col: str, days_col: str) -> Column:
        return shrunk_mean(
            col(total_col) - col(days_col) * level, col(days_col), doubt=0.5
        )

    return (
        with_model_inputs(hourly)
        .repartition(*LANE_KEY_COLUMNS)
        .withColumns(
            {
                "total": F.sum("log_delay").over(seasonal_window),
                "days": count("*").over(seasonal_window),
            }
        )
        .withColumns(
            {
                "level": avg("log_delay").over(
                    lane_hour_window().rangeBetween(*history_frame)
                ),
                "delay_then": first("delay").over(lag_window),
                "total_then": first("total").over(lag_window),
                "days_then": first("days").over(lag_window),
            }
        )
        .filter(col("delay_then").isNotNull())
        .select(
            *LANE_KEY_COLUMNS,
            "hour",
            "delay",
            "delay_then",
            "log_delay",
            level,
            (to_log(col("delay_then")) - level).alias("swing"),
            seasonal_effect("total", "days").alias("usual_swing"),
            seasonal_effect("total_then", "days_then").alias("usual_swing_then"),
        )
    )


def backtest(
    history: DataFrame, horizon: int = 3, test_hours: int = TEST_HOURS
) -> DataFrame:
    """Train on the hours before the test period, and predict each hour in it.

    ``baseline_delay`` is the naive persistence forecast, which assumes no change.
    """
    is_test = col("hour") >= first_test_hour(history, test_hours)
    features = checkpoint(
        build_forecast_features(compute_hourly_delays(history), horizon)
    )
    regression = LinearRegression(solver="normal", regParam=1e-4)
    model = FALLBACK_MODEL.refit(
        regression, features.filter(~is_test), col("log_delay")
    )
    return features.filter(is_test).select(
        *LANE_KEY_COLUMNS,
        hour_start("hour").alias("hour_start"),
        col("delay").alias("actual_delay"),
        col("delay_then").alias("baseline_delay"),
        to_minutes(model.column()).alias("predicted_delay"),
    )


@job
def delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each lane's delay three hours ahead, backtesting on the last three days."""
    return backtest(read_history(spark, data_dir))
