"""Integrity violations in the state tables that the refresh silently ignores.

``duplicate``
    A row with a smaller id has the same key. Lookups only match the row with the smallest id.
``unknown_port``
    ``port_id`` is null or not in the port list, so the feed never updates the row.
``shadowed_port``
    ``port_id`` references a duplicate port, so the feed never updates the row.
``unknown_group``, ``wrong_group``
    A lane's ``crossing_group_id`` references a missing group, or another crossing's group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from lanewatch.functions.text import strip
from lanewatch.jobs import job
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.lane_merge import lane_key
from lanewatch.operators.lookups import PORT_KEY, group_key
from lanewatch.sources.tables import read_ports, read_table

# Maps each violation type to its condition and the column that holds the related id.
Checks = Mapping[str, tuple[Column, str]]


def _with_canonical_id(df: DataFrame, key: Mapping[str, Column]) -> DataFrame:
    canonical_ids = df.withColumns(key).groupBy(*key).agg(F.min("id").alias("original"))
    return join_lookup(df, canonical_ids, key)


def _collect_violations(table: str, df: DataFrame, checks: Checks) -> DataFrame:
    results = [
        when(
            condition,
            struct(lit(violation).alias("fault"), col(id_column).alias("related_id")),
        )
        for violation, (condition, id_column) in checks.items()
    ]
    violations = inline(array_compact(array(*results)))
    return df.select(lit(table).alias("table_name"), "id", violations)


def find_integrity_violations(
    ports: DataFrame, groups: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Return one row per record and violation, with the id of the conflicting or missing row."""
    is_duplicate = col("original") < col("id")
    common_checks = {
        "duplicate": (is_duplicate & col("port_id").isNotNull(), "original"),
        "unknown_port": (col("listed_port").isNull(), "port_id"),
        "shadowed_port": (col("listed_port") != col("port_id"), "listed_port"),
    }
    crossing_key = struct(*(expr.alias(name) for name, expr in group_key().items()))
    foreign_key = "crossing_group_id"
    linked_crossing = col("linked_crossing")
    foreign_key_checks = {
        "unknown_group": (
            col(foreign_key).isNotNull() & linked_crossing.isNull(),
            foreign_key,
        ),
        "wrong_group": (linked_crossing != crossing_key, foreign_key),
    }

    ports = _with_canonical_id(ports, {name: strip(name) for name in PORT_KEY})
    port_lookup = ports.select("id", col("original").alias("listed_port"))
    lanes = join_lookup(
        _with_canonical_id(lanes, lane_key()), port_lookup, {"id": "port_id"}
    )
    lanes = join_lookup(
        lanes,
        groups.select("id", crossing_key.alias("linked_crossing")),
        {"id": foreign_key},
    )
    groups = join_lookup(
        _with_canonical_id(groups, group_key()), port_lookup, {"id": "port_id"}
    )
    return (
        _collect_violations("ports", ports, {"duplicate": (is_duplicate, "original")})
        .union(_collect_violations("crossing_groups", groups, common_checks))
        .union(_collect_violations("lanes", lanes, common_checks | foreign_key_checks))
    )


@job
def state_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored ports, groups and lanes that are duplicates or have invalid foreign keys."""
    groups, lanes = (
        read_table(spark, data_dir, name) for name in ("crossing_groups", "lanes")
    )
    return find_integrity_violations(read_ports(spark, data_dir), groups, lanes)
