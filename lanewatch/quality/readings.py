"""Data quality checks on the history: duplicate readings, stale readings and coverage gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    pmod,
    struct,
    when,
    xxhash64,
)

from lanewatch.functions.clock import MOUNTAIN_TIMEZONE, minute_of_day
from lanewatch.functions.numbers import whole_number
from lanewatch.functions.periods import (
    SECONDS_PER_MINUTE,
    hour_start,
    utc_date,
    local_epoch_seconds,
)
from lanewatch.functions.text import has_text
from lanewatch.jobs import job
from lanewatch.reports.series import drop_null_port_numbers, pull_hour
from lanewatch.schemas import LANE_KEY_COLUMNS
from lanewatch.sources.tables import read_history

# Deduplication key for readings, which repeat in every pull until they are updated.
READING_KEY = (*LANE_KEY_COLUMNS, "date", "update_time")

MINUTES_PER_DAY = 1440

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def filter_published_readings(history: DataFrame) -> DataFrame:
    """Keep rows with a port number and a non-blank ``update_time``."""
    return drop_null_port_numbers(history).filter(has_text("update_time"))


def deduplicate_readings(history: DataFrame) -> DataFrame:
    """Return one row per reading with its row count, latest values and a delay revision flag."""

    def latest_non_null(name: str) -> Column:
        sort_key = when(col(name).isNotNull(), struct("snapshot_ts", name))
        return F.max(sort_key)[name].alias(name)

    count_columns = ("delay_minutes", "lanes_open")
    return (
        filter_published_readings(history)
        .withColumns({name: whole_number(name) for name in count_columns})
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
            *map(latest_non_null, count_columns),
            (~F.min("delay_minutes").eqNullSafe(F.max("delay_minutes"))).alias(
                "revised"
            ),
        )
    )


def estimate_distinct_readings(history: DataFrame) -> DataFrame:
    """Count rows and estimate distinct readings per lane type and UTC day.

    A null ``snapshot_date`` marks the total across all days. That total merges the daily sketches,
    so the history is scanned only once.
    """
    daily_sketches = (
        filter_published_readings(history)
        .groupBy("lane_type", utc_date("snapshot_ts").alias("snapshot_date"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(*READING_KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    group_keys = ("lane_type", "snapshot_date")
    return daily_sketches.groupingSets([group_keys, group_keys[:1]], *group_keys).agg(
        F.sum("rows").alias("observations"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_readings"),
    )


def compute_staleness(
    history: DataFrame, stale_after: int = 90, max_lead: int = 180
) -> DataFrame:
    """Summarize the age of readings at pull time, in minutes, per crossing and UTC day.

    A reading's time has no date component. A time up to ``max_lead`` minutes ahead of the pull is
    treated as being in the future, and any other as being in the past.
    """
    pull_minute = floor(
        local_epoch_seconds("snapshot_ts", MOUNTAIN_TIMEZONE) / SECONDS_PER_MINUTE
    )
    age_minutes = (
        pmod(pull_minute - minute_of_day("time_mdt") + max_lead, MINUTES_PER_DAY)
        - max_lead
    )
    age = col("age")
    return (
        drop_null_port_numbers(history)
        .filter(col("time_mdt").isNotNull())
        .withColumn("age", age_minutes.cast("int"))
        .groupBy("port_number", utc_date("snapshot_ts").alias("snapshot_date"))
        .agg(
            count(age).alias("readings"),
            avg(age).alias("mean_age_minutes"),
            F.max(age).alias("max_age_minutes"),
            count_if(age > stale_after).alias("stale_readings"),
            count_if(age < 0).alias("future_readings"),
        )
        .filter(col("readings") > 0)
    )


def find_coverage_gaps(history: DataFrame) -> DataFrame:
    """Return each interval of missing hours between two hours in which a crossing has data."""
    next_hour = lead("hour").over(Window.partitionBy("port_number").orderBy("hour"))
    return (
        drop_null_port_numbers(history)
        .select("port_number", pull_hour())
        .distinct()
        .select("port_number", (col("hour") + 1).alias("start"), next_hour.alias("end"))
        .filter(col("end") > col("start"))
        .select(
            "port_number",
            hour_start("start").alias("gap_start"),
            hour_start("end").alias("gap_end"),
            (col("end") - col("start")).alias("missing_hours"),
        )
    )


@job
def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per published reading."""
    return deduplicate_readings(read_history(spark, data_dir))


@job
def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct readings in the history, per day and overall."""
    return estimate_distinct_readings(read_history(spark, data_dir))


@job
def reading_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crossing's reading age at pull time and its number of future-dated readings."""
    return compute_staleness(read_history(spark, data_dir))


@job
def pull_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which the hourly job recorded no data for a crossing."""
    return find_coverage_gaps(read_history(spark, data_dir))
