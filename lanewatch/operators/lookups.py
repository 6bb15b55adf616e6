"""Resolve the names in the feed to the ids of stored ports and crossing groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lanewatch.functions.text import empty_to_null, normalize_text, strip
from lanewatch.jobs import job
from lanewatch.operators.joins import join_lookup
from lanewatch.schemas import RECORD_ID
from lanewatch.sources.tables import read_port_records, read_ports, read_table

PORT_KEY = ("port_name", "border")
GROUP_KEY = ("port_id", "crossing_name_norm")


def group_key() -> dict[str, Column]:
    """Return the crossing group join key: port id and normalized name (empty if null)."""
    return {
        "port_id": col("port_id"),
        "crossing_name_norm": coalesce(normalize_text("crossing_name"), lit("")),
    }


def attach_port_ids(df: DataFrame, ports: DataFrame) -> DataFrame:
    """Strip ``port_name`` and ``border`` and add the matching ``port_id``, or null if unmatched.

    The join is case-sensitive and null-safe. Duplicate ports resolve to the smallest id.
    """
    stripped_keys = {name: strip(name) for name in PORT_KEY}
    port_ids = (
        ports.withColumns(stripped_keys)
        .groupBy(*PORT_KEY)
        .agg(F.min("id").alias("port_id"))
    )
    return join_lookup(df.withColumns(stripped_keys), port_ids, PORT_KEY)


def attach_record_ports(records: DataFrame, ports: DataFrame) -> DataFrame:
    """Apply :func:`attach_port_ids` to raw records, treating empty key values as null."""
    return attach_port_ids(
        records.withColumns({n: empty_to_null(n) for n in PORT_KEY}), ports
    )


def filter_known_ports(records: DataFrame, ports: DataFrame) -> DataFrame:
    """Keep records that match a known port and add ``port_id``. Only these can update state."""
    return attach_record_ports(records, ports).filter(col("port_id").isNotNull())


def attach_group_ids(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``crossing_group_id`` matching each row's ``port_id`` and ``crossing_name``.

    Matching ignores case and surrounding whitespace. Duplicate groups resolve to the smallest id.
    """
    group_ids = (
        groups.filter(col("port_id").isNotNull())
        .withColumns(group_key())
        .groupBy(*GROUP_KEY)
        .agg(F.min("id").alias("crossing_group_id"))
    )
    return join_lookup(df, group_ids, group_key())


@job
def attach_port_and_group_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each port record's port and crossing group, keeping unmatched records."""
    records = attach_record_ports(
        read_port_records(spark, data_dir), read_ports(spark, data_dir)
    )
    return attach_group_ids(
        records, read_table(spark, data_dir, "crossing_groups")
    ).select(
        *RECORD_ID,
        "port_number",
        *PORT_KEY,
        "crossing_name",
        "port_id",
        "crossing_group_id",
    )
