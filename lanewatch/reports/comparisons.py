"""Delay comparisons across crossings, across lanes, and between hours with and without a notice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    pmod,
    row_number,
    struct,
    unix_date,
    when,
)

from lanewatch.functions.periods import hour_start, utc_date
from lanewatch.functions.text import has_text, strip_to_null
from lanewatch.jobs import job
from lanewatch.operators.lookups import PORT_KEY
from lanewatch.reports.series import (
    max_valid_delay,
    compute_hourly_delays,
    filter_passenger_standard,
    pull_hour,
)
from lanewatch.schemas import LANE_KEY_COLUMNS, STANDARD
from lanewatch.sources.tables import read_history


def rank_slowest_crossings(
    history: DataFrame, top: int = 10, min_hours: int = 6
) -> DataFrame:
    """Return the ``top`` standard lanes by mean hourly delay, per UTC day and lane type.

    A lane needs at least ``min_hours`` hourly delays for a day to count. Spark applies the top-N
    limit within each task before it shuffles for the ranking.
    """
    prior_week_window = (
        Window.partitionBy("port_number", "lane_type")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(-7, -7)
    )
    rank_window = Window.partitionBy("snapshot_date", "lane_type").orderBy(
        desc("mean_delay"), "port_number"
    )
    return (
        compute_hourly_delays(history.filter(col("lane_subtype") == STANDARD))
        .groupBy(
            utc_date(hour_start("hour")).alias("snapshot_date"),
            "lane_type",
            "port_number",
        )
        .agg(count("*").alias("hours_seen"), avg("delay").alias("mean_delay"))
        .filter(col("hours_seen") >= min_hours)
        .withColumn("week_before_delay", F.max("mean_delay").over(prior_week_window))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select(
            "snapshot_date",
            "lane_type",
            "position",
            "port_number",
            "hours_seen",
            "mean_delay",
            "week_before_delay",
        )
    )


def find_fastest_crossings(history: DataFrame) -> DataFrame:
    """Return the lowest-delay crossing for each port and hour with multiple open crossings."""
    hourly_delays = (
        filter_passenger_standard(history)
        .filter(~col("port_status").eqNullSafe("Closed"))
        .withColumns({name: strip_to_null(name) for name in PORT_KEY})
        .groupBy(*PORT_KEY, pull_hour(), "port_number")
        .agg(max_valid_delay())
        .dropna()
    )
    return (
        hourly_delays.groupBy(*PORT_KEY, "hour")
        .agg(
            count("*").alias("crossings"),
            F.min(struct("delay", "port_number")).alias("best"),
            F.max("delay").alias("longest"),
        )
        .filter(col("crossings") > 1)
        .select(
            *PORT_KEY,
            hour_start("hour").alias("hour_start"),
            "crossings",
            col("best.port_number").alias("best_port_number"),
            col("best.delay").alias("best_delay"),
            (col("longest") - col("best.delay")).alias("minutes_saved"),
        )
    )


def compute_savings_over_standard(history: DataFrame) -> DataFrame:
    """Compare each special lane with the standard lane of its type, over hours that both report."""
    hour_window = Window.partitionBy("port_number", "lane_type", "hour")
    is_standard = col("lane_subtype") == STANDARD
    standard_delay = F.max(when(is_standard, col("delay"))).over(hour_window)
    saving = col("saving")
    return (
        compute_hourly_delays(history)
        .withColumn("saving", standard_delay - col("delay"))
        .filter(~is_standard & saving.isNotNull())
        .groupBy(*LANE_KEY_COLUMNS)
        .agg(
            count("*").alias("hours_compared"),
            count_if(saving > 0).alias("hours_faster"),
            count_if(saving < 0).alias("hours_slower"),
            avg(saving).alias("mean_saving"),
            F.max(saving).alias("max_saving"),
        )
    )


def compute_notice_effect(history: DataFrame) -> DataFrame:
    """Compare mean passenger delay with and without a notice, over hours of day that have both.

    Controlling for hour of day prevents overnight construction from appearing to reduce delays.
    """
    has_notice = col("noticed")
    return (
        filter_passenger_standard(history)
        .groupBy("port_number", pull_hour())
        .agg(
            max_valid_delay(), bool_or(has_text("construction_notice")).alias("noticed")
        )
        .groupBy("port_number", pmod("hour", 24).alias("hour_of_day"))
        .agg(
            avg(when(has_notice, col("delay"))).alias("with_notice"),
            avg(when(~has_notice, col("delay"))).alias("without_notice"),
        )
        .dropna()
        .groupBy("port_number")
        .agg(
            count("*").alias("hours_of_day"),
            avg("with_notice").alias("delay_with_notice"),
            avg("without_notice").alias("delay_without_notice"),
        )
    )


@job
def worst_crossings_daily(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank each day's slowest crossings per lane type, with their delay a week earlier."""
    return rank_slowest_crossings(read_history(spark, data_dir), top)


@job
def fastest_crossing_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest crossing per port and hour, and the time it saves over the slowest."""
    return find_fastest_crossings(read_history(spark, data_dir))


@job
def special_lane_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much time each special lane saves over the corresponding standard lane."""
    return compute_savings_over_standard(read_history(spark, data_dir))


@job
def notice_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crossing's passenger delay with and without a notice, matched on hour of day."""
    return compute_notice_effect(read_history(spark, data_dir))
