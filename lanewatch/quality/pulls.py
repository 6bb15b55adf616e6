"""Data quality checks on raw feed pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    map_concat,
    nullif,
    sha2,
    unhex,
    unix_micros,
    when,
)

from lanewatch.functions.periods import utc_date
from lanewatch.functions.text import has_text
from lanewatch.jobs import job
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.sequences import with_preceding_max
from lanewatch.runtime import checkpoint
from lanewatch.schemas import PORT, leaf_paths
from lanewatch.sources.feed import extract_port_leaves
from lanewatch.sources.tables import read_pulls

MICROS_PER_SECOND = 1_000_000


def profile_tag_usage(pulls: DataFrame) -> DataFrame:
    """Count the records where each leaf field is present, and where it is non-blank, per UTC day.

    Known fields are listed even on days when they are absent, so a dropped field shows as zero.
    """
    known_paths = leaf_paths(PORT)
    # No leaf has an empty path, so use it as a sentinel to count records in the same pass.
    is_sentinel = col("path") == ""
    entries = map_concat("leaves", create_map(lit(""), lit("")))
    path_counts = (
        extract_port_leaves(pulls)
        .select(
            utc_date("snapshot_ts").alias("snapshot_date"), entries.alias("entries")
        )
        .select("snapshot_date", explode("entries").alias("path", "value"))
        .groupBy("snapshot_date", "path")
        .agg(
            count("*").alias("present"), count_if(has_text("value")).alias("non_blank")
        )
    )
    record_count = F.max(when(is_sentinel, col("present"))).over(
        Window.partitionBy("snapshot_date")
    )
    paths = when(is_sentinel, array(*map(lit, known_paths))).otherwise(array("path"))
    count_columns = ("present", "non_blank")
    return (
        path_counts.withColumn("records", record_count)
        .withColumns(
            {name: when(is_sentinel, 0).otherwise(col(name)) for name in count_columns}
        )
        .withColumn("path", explode(paths))
        .groupBy(
            "snapshot_date",
            "path",
            col("path").isin(known_paths).alias("is_known"),
            "records",
        )
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def audit_pull_arrivals(pulls: DataFrame) -> DataFrame:
    """Return each pull's lateness relative to earlier arrivals and the pull it duplicates, if any.

    Payloads are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    digests = checkpoint(
        pulls.select(
            "pull_id", "snapshot_ts", unhex(sha2("payload", 256)).alias("digest")
        )
    )
    duplicate_groups = (
        digests.filter(col("digest").isNotNull())
        .groupBy("snapshot_ts", "digest")
        .agg(F.min("pull_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    snapshot_micros = unix_micros("snapshot_ts")
    lag_seconds = floor((col("newest") - snapshot_micros) / MICROS_PER_SECOND)
    arrivals = with_preceding_max(digests, "pull_id", snapshot_micros, "newest")
    return join_lookup(arrivals, duplicate_groups, ["snapshot_ts", "digest"]).select(
        "pull_id",
        "snapshot_ts",
        greatest(lag_seconds, lit(0)).alias("late_seconds"),
        nullif("original", "pull_id").alias("repeat_of"),
    )


@job
def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's tags per day to detect added and dropped fields."""
    return profile_tag_usage(read_pulls(spark, data_dir))


@job
def pull_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and duplicate pulls, which could restore stale state or duplicate history."""
    return audit_pull_arrivals(read_pulls(spark, data_dir))
