"""Predict the probability of a long wait for each hour of the coming days.

Time is split into periods of the same length as the test period. Each hour's features use only its
lane's earlier periods, so training and scoring features are consistent and a logistic regression
gives calibrated probabilities. A lane with no history falls back to lanes of the same type.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, floor, lit

from lanewatch.functions.periods import hour_start
from lanewatch.jobs import job
from lanewatch.models.features import (
    TEST_HOURS,
    LinearScore,
    first_test_hour,
    shrunk_mean,
    to_log,
    with_model_inputs,
    with_typical_delay,
)
from lanewatch.reports.series import compute_hourly_delays
from lanewatch.runtime import checkpoint
from lanewatch.schemas import LANE_KEY_COLUMNS
from lanewatch.sources.tables import read_history

# Used until there is training data. Predicts 50% when the expected wait equals the threshold.
FALLBACK_MODEL = LinearScore({"margin": 4.0, "novelty": 0.0, "novel_margin": -1.5})


def build_risk_features(hourly: DataFrame, threshold: int) -> DataFrame:
    """Build each hour's features from its lane's earlier periods; the test ``period`` is 0.

    ``margin`` is the expected wait minus the threshold, on a log scale. ``novelty`` decays from 1
    as the lane accumulates observations at that hour of the day.
    """

    def over_prior_periods(aggregate: Column, *partition_cols: str) -> Column:
        window = Window.partitionBy(*LANE_KEY_COLUMNS, *partition_cols).orderBy(
            "period"
        )
        return aggregate.over(window.rangeBetween(Window.unboundedPreceding, -1))

    residual_sum = F.sum(col("log_delay") - col("typical"))
    row_count = count("*")
    level = shrunk_mean(
        over_prior_periods(residual_sum), over_prior_periods(row_count), doubt=3
    )
    days = over_prior_periods(row_count, "clock_hour")
    hour_effect = shrunk_mean(
        over_prior_periods(residual_sum, "clock_hour") - days * col("level"),
        days,
        doubt=1.5,
    )
    margin = col("typical") + col("level") + hour_effect - to_log(lit(threshold))
    return (
        with_typical_delay(hourly, known=col("period") < 0)
        .withColumn("level", level)
        .withColumns({"margin": margin, "novelty": 1 / (days + 1)})
        .withColumn("novel_margin", col("margin") * col("novelty"))
        .withColumn("long_wait", col("delay") >= threshold)
        .select(
            *LANE_KEY_COLUMNS, "hour", "period", "long_wait", *FALLBACK_MODEL.weights
        )
    )


def score_risk(
    history: DataFrame, threshold: int = 30, test_hours: int = TEST_HOURS
) -> DataFrame:
    """Train on earlier periods and predict ``P(delay >= threshold)`` for each test hour."""
    period = floor((col("hour") - first_test_hour(history, test_hours)) / test_hours)
    hourly = checkpoint(compute_hourly_delays(history))
    features = checkpoint(
        build_risk_features(
            with_model_inputs(hourly).withColumn("period", period), threshold
        )
    )
    is_test = col("period") >= 0
    regression = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=200)
    log_odds = FALLBACK_MODEL.refit(
        regression, features.filter(~is_test), col("long_wait")
    ).column()
    return features.filter(is_test).select(
        *LANE_KEY_COLUMNS,
        hour_start("hour").alias("hour_start"),
        "long_wait",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


@job
def long_wait_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability of a wait of 30 minutes or more, and score the last three days."""
    return score_risk(read_history(spark, data_dir))
