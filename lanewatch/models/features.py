"""Shared helpers for the delay models: log transform, time features and temporal train/test split.

Rush hours and incidents have a multiplicative effect on delay, so the models work in log space,
where these effects are additive and outliers such as ``999`` have little influence.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasMaxIter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, greatest, lit, log

from lanewatch.functions.clock import MOUNTAIN_TIMEZONE
from lanewatch.functions.periods import epoch_hour, local_hour_of_day, hour_start
from lanewatch.operators.joins import join_lookup
from lanewatch.runtime import materialize_to_parquet

# Avoids log(0) and matches the five-minute increments in which most delays are published.
DELAY_OFFSET = 5.0

# Fallback delay for lane types with no history.
DEFAULT_DELAY = 10.0

TEST_HOURS = 72


def to_log(minutes: Column) -> Column:
    return log(minutes + DELAY_OFFSET)


def to_minutes(log_delay: Column) -> Column:
    return greatest(exp(log_delay) - DELAY_OFFSET, lit(0.0))


def with_model_inputs(hourly: DataFrame) -> DataFrame:
    """Add ``log_delay`` and ``clock_hour``, which follows daylight saving time as traffic does."""
    return hourly.withColumns(
        {
            "log_delay": to_log(col("delay")),
            "clock_hour": local_hour_of_day(hour_start("hour"), MOUNTAIN_TIMEZONE),
        }
    )


def first_test_hour(history: DataFrame, test_hours: int) -> int:
    """Return the first epoch hour of a test period that ends with the latest snapshot's hour."""
    last_hour = history.agg(epoch_hour(F.max("snapshot_ts"))).first()[0] or 0
    return last_hour - test_hours + 1


def with_typical_delay(df: DataFrame, known: Column) -> DataFrame:
    """Add ``typical``: mean ``log_delay`` of ``known`` rows by lane type, subtype and clock hour."""
    group_keys = ["lane_type", "lane_subtype", "clock_hour"]
    # Materialize the means so they are known to be small enough to join without shuffling ``df``.
    means = materialize_to_parquet(
        df.filter(known).groupBy(*group_keys).agg(avg("log_delay").alias("typical"))
    )
    default = to_log(lit(DEFAULT_DELAY))
    return join_lookup(df, means, group_keys).withColumn(
        "typical", coalesce("typical", default)
    )


def shrunk_mean(total: Column, count: Column, doubt: float) -> Column:
    """Return a mean deviation shrunk towards zero, using ``doubt`` as a pseudocount of zeros."""
    return coalesce(total, lit(0.0)) / (count + doubt)


def warn_if_not_converged(solver: HasMaxIter, iterations: int) -> None:
    """Warn if the solver reached its iteration limit."""
    if iterations >= solver.getMaxIter():
        message = (
            f"{type(solver).__name__} has not converged after {iterations} iterations."
        )
        warnings.warn(message, RuntimeWarning, stacklevel=2)


@dataclass(frozen=True)
class LinearScore:
    """A weighted sum of feature columns."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def column(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def refit(self, estimator: Predictor, df: DataFrame, label: Column) -> LinearScore:
        """Fit a linear MLlib ``estimator`` and return a score with the learned weights.

        There is no minimum sample size. The current weights are kept only if the fit is undefined:
        ``df`` is empty or all labels are identical.
        """
        features = array_to_vector(array(*self.weights)).alias("features")
        train_df = df.select(features, label.cast("double").alias("label"))
        if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
            return self
        model = estimator.fit(train_df)
        warn_if_not_converged(estimator, model.summary.totalIterations)
        return LinearScore(
            dict(zip(self.weights, map(float, model.coefficients))), model.intercept
        )
