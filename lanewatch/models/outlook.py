"""Forecast lane status (open, closed or unreported) with a per-lane hourly Markov chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    element_at,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    when,
)

from lanewatch.functions.periods import hour_start
from lanewatch.jobs import job
from lanewatch.reports.series import lane_hour_window, drop_null_port_numbers, pull_hour
from lanewatch.schemas import LANE_KEY_COLUMNS
from lanewatch.sources.tables import read_history

# Feed statuses for each state. If an hour has several states, the first listed takes precedence.
STATES = {
    "open": ("delay", "no delay"),
    "closed": ("Lanes Closed",),
    "pending": ("Update Pending",),
}
_STATE_INDICES = range(len(STATES))


def estimate_transition_probabilities(history: DataFrame) -> DataFrame:
    """Return each lane's last hour, last state and transition probabilities ``from_<i>_to_<j>``.

    A state with no observed transition into the next hour is treated as absorbing.
    """
    status = col("operational_status")
    state = coalesce(
        *(when(status.isin(*names), n) for n, names in enumerate(STATES.values()))
    )
    is_adjacent = lead("hour").over(lane_hour_window()) == col("hour") + 1

    def transition_probability(source: int, target: int) -> Column:
        indicator = when(
            col("state") == source, (col("next_state") == target).cast("int")
        )
        return coalesce(avg(indicator), lit(float(source == target)))

    return (
        drop_null_port_numbers(history)
        .filter(status.isin([name for names in STATES.values() for name in names]))
        .groupBy(*LANE_KEY_COLUMNS, pull_hour())
        .agg(F.min(state).alias("state"))
        .withColumn(
            "next_state", when(is_adjacent, lead("state").over(lane_hour_window()))
        )
        .groupBy(*LANE_KEY_COLUMNS)
        .agg(
            hour_start(F.max("hour")).alias("last_hour"),
            max_by("state", "hour").alias("last_state"),
            *(
                transition_probability(i, j).alias(f"from_{i}_to_{j}")
                for i in _STATE_INDICES
                for j in _STATE_INDICES
            ),
        )
    )


def forecast_status(history: DataFrame, hours: int = 12) -> DataFrame:
    """Forecast state probabilities for each of the ``hours`` after a lane's last observed hour."""

    def append_next_distribution(acc: Column, _: Column) -> Column:
        current_probs = element_at(acc, -1)
        next_probs = (
            sum(current_probs[i] * col(f"from_{i}_to_{j}") for i in _STATE_INDICES)
            for j in _STATE_INDICES
        )
        return array_append(acc, array(*next_probs))

    initial_probs = array(
        *((col("last_state") == n).cast("double") for n in _STATE_INDICES)
    )
    distributions = aggregate(
        sequence(lit(1), lit(hours)), array(initial_probs), append_next_distribution
    )
    return (
        estimate_transition_probabilities(history)
        .select(
            *LANE_KEY_COLUMNS,
            "last_hour",
            posexplode(distributions).alias("hours_ahead", "chances"),
        )
        .filter(col("hours_ahead") > 0)
        .select(
            *LANE_KEY_COLUMNS,
            "hours_ahead",
            "last_hour",
            *(col("chances")[n].alias(f"p_{state}") for n, state in enumerate(STATES)),
        )
    )


@job
def lane_status_outlook(
    spark: SparkSession, data_dir: str, hours: int = 12
) -> DataFrame:
    """Forecast the hourly probability that each lane is open, closed or unreported."""
    return forecast_status(read_history(spark, data_dir), hours)
