"""Denormalized view of current wait times for display in applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lanewatch.functions.text import prefer_non_blank, strip
from lanewatch.jobs import job
from lanewatch.operators.joins import join_lookup, broadcast_if_small
from lanewatch.sources.tables import read_ports, read_table


def build_wait_board(
    lanes: DataFrame, groups: DataFrame, ports: DataFrame
) -> DataFrame:
    """Join each lane to its port and group. Lane-level hours and notices override the group's."""
    port_lookup = ports.select("id", struct("port_name", "border").alias("port"))
    group_lookup = broadcast_if_small(groups.select("id", struct("*").alias("group")))
    joined = join_lookup(
        join_lookup(lanes, port_lookup, {"id": "port_id"}),
        group_lookup,
        {"id": "crossing_group_id"},
    )
    return joined.select(
        "id",
        strip("port.port_name").alias("port_name"),
        strip("port.border").alias("border"),
        prefer_non_blank("group.crossing_name", "crossing_name").alias("crossing_name"),
        col("group.operational_status").alias("port_status"),
        *(
            prefer_non_blank(c, f"group.{c}").alias(c)
            for c in ("hours", "construction_notice")
        ),
        "lane_type",
        "lane_subtype",
        "operational_status",
        "delay_minutes",
        "lanes_open",
        "update_time",
    )


@job
def current_wait_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every lane's current wait time with its port, crossing status, hours and notice."""
    lanes, groups = (
        read_table(spark, data_dir, name) for name in ("lanes", "crossing_groups")
    )
    return build_wait_board(lanes, groups, read_ports(spark, data_dir))
