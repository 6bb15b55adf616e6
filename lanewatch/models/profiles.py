"""Cluster crossings by their daily passenger delay profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from lanewatch.functions.clock import hour_of_day
from lanewatch.functions.numbers import parse_non_negative_int
from lanewatch.jobs import job
from lanewatch.models.features import warn_if_not_converged
from lanewatch.reports.series import filter_passenger_standard
from lanewatch.runtime import checkpoint
from lanewatch.sources.tables import read_history

HOURS_PER_DAY = 24


def build_daily_profiles(history: DataFrame, min_hours: int = 12) -> DataFrame:
    """Compute each crossing's mean delay per local hour, normalized by its peak.

    Missing hours are filled with zero. Crossings observed in fewer than ``min_hours`` distinct
    hours of the day, or with no positive delay, are excluded.
    """

    def normalized_delay(hour):
        return coalesce(try_element_at("means", hour) / col("peak_delay"), lit(0.0))

    return (
        filter_passenger_standard(history)
        .groupBy("port_number", hour_of_day("time").alias("local_hour"))
        .agg(avg(parse_non_negative_int("delay_minutes")).alias("mean"))
        .dropna()
        .groupBy("port_number")
        .agg(
            count("*").alias("hours_seen"),
            F.max("mean").alias("peak_delay"),
            map_from_entries(collect_list(struct("local_hour", "mean"))).alias("means"),
        )
        .filter((col("hours_seen") >= min_hours) & (col("peak_delay") > 0))
        .withColumn(
            "profile",
            transform(sequence(lit(0), lit(HOURS_PER_DAY - 1)), normalized_delay),
        )
        .drop("means")
    )


def cluster_profiles(history: DataFrame, clusters: int = 4, seed: int = 1) -> DataFrame:
    """Return each profiled crossing's k-means cluster and squared distance to the centroid."""
    profiles = checkpoint(build_daily_profiles(history))
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        # The default solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-3, solver="row")
        model = k_means.setPredictionCol("cluster_id").fit(profiles)
        warn_if_not_converged(k_means, model.summary.numIter)
        assignments = model.transform(profiles)

    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = broadcast(
        assignments.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    )
    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    return assignments.join(centroids, "cluster_id").select(
        "port_number",
        "hours_seen",
        "peak_delay",
        "cluster_id",
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias("distance"),
    )


@job
def delay_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster crossings whose passenger delay peaks at similar times, e.g. mornings or evenings."""
    return cluster_profiles(read_history(spark, data_dir), clusters)
