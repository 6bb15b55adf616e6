"""Streaming queries over the lane history: hourly sums, new readings and long-wait alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from lanewatch.functions.periods import epoch_hour, hour_start, utc_date
from lanewatch.jobs import job
from lanewatch.plans.running_totals import DAY_COLUMN, upsert_totals, to_partition_date
from lanewatch.quality.readings import READING_KEY, filter_published_readings
from lanewatch.reports.dashboard import measure_aggregates, cast_count_columns
from lanewatch.reports.series import (
    LONG_WAIT_MINUTES,
    drop_null_port_numbers,
    pull_hour,
    filter_valid_delays,
)
from lanewatch.runtime import checkpoint
from lanewatch.schemas import HISTORY, LANE_KEY_COLUMNS, STANDARD
from lanewatch.sinks.warehouse import Transaction, Warehouse, collect_distinct_days
from lanewatch.streaming.runner import BATCH_BYTES, start_exactly_once, stream_table

HOURLY_SUMS = "hourly_sums"
READINGS = "readings"
ALERTS = "alerts"

# Maximum gap between long waits in the same alert. Must be at least one hour.
ALERT_GAP = "INTERVAL 90 MINUTES"


def _add_hourly_sums(transaction: Transaction, history: DataFrame) -> None:
    key_columns = ("hour_start", "port_name", "lane_type")
    hourly_sums = (
        cast_count_columns(history.filter(col("lane_subtype") == STANDARD))
        .withColumn("hour_start", hour_start(epoch_hour("snapshot_ts")))
        .groupBy(*key_columns)
        .agg(count("*").alias("observations"), *measure_aggregates())
    )
    upsert_totals(
        transaction, HOURLY_SUMS, hourly_sums, key_columns, day=utc_date("hour_start")
    )


def start_hourly_sums(
    history: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert standard-lane sums per UTC hour, port and lane type, including late-arriving rows."""
    projected = history.select(
        *LANE_KEY_COLUMNS, "snapshot_ts", "port_name", "delay_minutes", "lanes_open"
    )
    return start_exactly_once(
        projected, warehouse, HOURLY_SUMS, _add_hourly_sums, every
    )


def _append_new_readings(transaction: Transaction, readings: DataFrame) -> None:
    new_readings = readings.distinct().withColumn(DAY_COLUMN, to_partition_date("date"))
    if transaction.has(READINGS):
        new_readings = checkpoint(new_readings)
        # An anti join could broadcast the stored partitions, which are far larger in memory than on disk.
        new_readings = new_readings.exceptAll(
            transaction.read(READINGS, collect_distinct_days(new_readings, DAY_COLUMN))
        )
    transaction.append(
        READINGS, new_readings.hint("rebalance", DAY_COLUMN), by_day=DAY_COLUMN
    )


def start_new_readings(
    history: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append readings, deduplicating by reading key and delay within each date partition only."""
    delay = col("delay").alias("delay_minutes")
    readings = filter_valid_delays(filter_published_readings(history)).select(
        *READING_KEY, delay
    )
    return start_exactly_once(
        readings, warehouse, READINGS, _append_new_readings, every
    )


def merge_alert_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each lane's intervals (``first_ts``, ``last_ts``, ``peak_delay``) at most ``ALERT_GAP`` apart."""
    lane_window = Window.partitionBy(*LANE_KEY_COLUMNS).orderBy("first_ts", "last_ts")
    previous_max_end = F.max("last_ts").over(
        lane_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_new", col("first_ts") > previous_max_end + expr(ALERT_GAP)
        )
        .withColumn("alert", count_if(col("is_new")).over(lane_window))
        .groupBy(*LANE_KEY_COLUMNS, "alert")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("peak_delay").alias("peak_delay"),
        )
        .drop("alert")
    )


def _merge_alerts(transaction: Transaction, hits: DataFrame) -> None:
    # Long waits in the same hour always share an alert, so pre-aggregate by lane and hour.
    intervals = (
        hits.groupBy(*LANE_KEY_COLUMNS, pull_hour())
        .agg(
            F.min("snapshot_ts").alias("first_ts"),
            F.max("snapshot_ts").alias("last_ts"),
            F.max("delay").alias("peak_delay"),
        )
        .drop("hour")
    )
    affected_days = set()
    if transaction.has(ALERTS):
        # Alerts are partitioned by end date. Those ending over ALERT_GAP before the batch are unaffected.
        intervals = checkpoint(intervals)
        cutoff_date = intervals.agg(
            utc_date(F.min("first_ts") - expr(ALERT_GAP))
        ).first()[0]
        affected_days = {
            day
            for day in transaction.days(ALERTS)
            if cutoff_date and day >= cutoff_date
        }
        intervals = intervals.unionByName(
            transaction.read(ALERTS, affected_days).drop(DAY_COLUMN)
        )
    alerts = merge_alert_intervals(intervals).withColumn(
        DAY_COLUMN, utc_date("last_ts")
    )
    transaction.replace_days(
        ALERTS, alerts.hint("rebalance", DAY_COLUMN), DAY_COLUMN, affected_days
    )


def start_alerts(
    history: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    long_wait_minutes: int = LONG_WAIT_MINUTES,
) -> StreamingQuery:
    """Maintain one alert per long-wait interval. A late row may extend an alert or merge two."""
    long_waits = filter_valid_delays(drop_null_port_numbers(history)).filter(
        col("delay") >= long_wait_minutes
    )
    projected = long_waits.select(*LANE_KEY_COLUMNS, "snapshot_ts", "delay")
    return start_exactly_once(projected, warehouse, ALERTS, _merge_alerts, every)


@job
def follow_hourly_sums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the history into the dashboard's sums per hour, port and lane type."""
    warehouse = Warehouse(spark, output)
    history = stream_table(spark, data_dir, "lane_history", HISTORY, batch_bytes)
    start_hourly_sums(history, warehouse, every).awaitTermination()
    return warehouse.read(HOURLY_SUMS).drop(DAY_COLUMN)


@job
def follow_new_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the history into a deduplicated table of published readings."""
    warehouse = Warehouse(spark, output)
    history = stream_table(spark, data_dir, "lane_history", HISTORY, batch_bytes)
    start_new_readings(history, warehouse, every).awaitTermination()
    return warehouse.read(READINGS).drop(DAY_COLUMN)


@job
def follow_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the history into a table with one alert per long-wait interval."""
    warehouse = Warehouse(spark, output)
    history = stream_table(spark, data_dir, "lane_history", HISTORY, batch_bytes)
    start_alerts(history, warehouse, every).awaitTermination()
    return warehouse.read(ALERTS).drop(DAY_COLUMN)
