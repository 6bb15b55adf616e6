"""Time lost to border delays, weighted by traffic volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lanewatch.functions.periods import epoch_hour, hour_start, utc_date
from lanewatch.jobs import job
from lanewatch.reports.series import compute_hourly_delays, drop_null_port_numbers
from lanewatch.schemas import LANE_KEY_COLUMNS, TRAFFIC_COUNTS
from lanewatch.sources.tables import read_history, read_table

_CROSSING_DAY_KEY = ("port_number", "lane_type", "count_date")


def compute_hourly_arrivals(counts: DataFrame) -> DataFrame:
    """Return the maximum arrivals per lane and hour, since partial counts may be resent."""
    return (
        drop_null_port_numbers(counts)
        .filter(col("arrivals") >= 0)
        .groupBy(*LANE_KEY_COLUMNS, epoch_hour("hour_start").alias("hour"))
        .agg(F.max("arrivals").alias("arrivals"))
    )


def compute_lost_time(history: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute arrivals, hours lost, and mean and p90 wait per crossing, lane type and UTC day.

    Arrivals in hours with no delay reading are counted but excluded from the wait metrics. Both
    tables are aggregated by lane and hour before the join, so each percentile window holds at most
    one day of hourly rows for a few lanes.
    """
    timed_arrivals = when(
        col("delay").isNotNull() & (col("arrivals") > 0), col("arrivals")
    )
    day_window = Window.partitionBy(*_CROSSING_DAY_KEY)
    reaches_p90 = 10 * F.sum(timed_arrivals).over(
        day_window.orderBy("delay")
    ) >= 9 * F.sum(timed_arrivals).over(day_window)
    total_wait_minutes = F.sum(timed_arrivals.cast("double") * col("delay"))
    return (
        compute_hourly_arrivals(counts)
        .join(compute_hourly_delays(history), [*LANE_KEY_COLUMNS, "hour"], "left")
        .withColumn("count_date", utc_date(hour_start("hour")))
        .withColumn("tail_delay", when(reaches_p90, col("delay")))
        .groupBy(*_CROSSING_DAY_KEY)
        .agg(
            F.sum("arrivals").alias("arrivals"),
            coalesce(F.sum(timed_arrivals), lit(0)).alias("timed_arrivals"),
            (total_wait_minutes / 60).alias("hours_lost"),
            (total_wait_minutes / F.sum(timed_arrivals)).alias("mean_wait"),
            F.min("tail_delay").alias("p90_wait"),
        )
    )


@job
def waiting_time_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total hours that traffic spent waiting per crossing and day."""
    counts = read_table(spark, data_dir, "traffic_counts", TRAFFIC_COUNTS)
    return compute_lost_time(read_history(spark, data_dir), counts)
