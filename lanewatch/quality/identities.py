"""Entity resolution for crossings whose names or port numbers change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_distinct, least, when

from lanewatch.functions.text import normalize_text, has_text
from lanewatch.jobs import job
from lanewatch.operators.components import find_connected_components
from lanewatch.operators.joins import join_lookup
from lanewatch.reports.series import drop_null_port_numbers
from lanewatch.runtime import checkpoint
from lanewatch.sources.tables import read_history

NAME_PARTS = ("border", "port_name", "crossing_name")


def resolve_crossing_identities(history: DataFrame) -> DataFrame:
    """Map each ``port_number`` to its cluster of port numbers connected by shared names.

    Each port number is linked to the smallest number with the same name, which yields the same
    connected components as linking all pairs.
    """
    has_full_name = least(*(has_text(part) for part in NAME_PARTS))
    name_key = when(
        has_full_name, array(*(normalize_text(part) for part in NAME_PARTS))
    )
    aliases = checkpoint(
        drop_null_port_numbers(history)
        .groupBy("port_number", *NAME_PARTS)
        .agg(
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
        )
        .select("port_number", name_key.alias("name"), "first_seen", "last_seen")
    )
    valid_aliases = aliases.filter(col("name").isNotNull())
    min_numbers = valid_aliases.groupBy("name").agg(
        F.min("port_number").alias("least_number")
    )
    components = find_connected_components(
        join_lookup(valid_aliases, min_numbers, ["name"]).select(
            "port_number", "least_number"
        )
    )

    labelled = join_lookup(aliases, components, {"node": "port_number"}).withColumn(
        "canonical_number", coalesce("root", "port_number")
    )
    cluster_stats = labelled.groupBy("canonical_number").agg(
        count_distinct("port_number").alias("numbers"),
        count_distinct("name").alias("names"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    cluster_members = labelled.select("port_number", "canonical_number").distinct()
    return join_lookup(cluster_members, cluster_stats, ["canonical_number"])


@job
def crossing_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each crossing's port numbers and names so its history has one canonical key."""
    return resolve_crossing_identities(read_history(spark, data_dir))
