"""Single-step jobs on the state tables. Each publishes its result atomically and reads it back."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanewatch.functions.delimited import split_fields
from lanewatch.jobs import job
from lanewatch.operators.conform import conform_to_schema
from lanewatch.operators.groups import upsert_groups, with_stored_ids
from lanewatch.operators.lane_merge import LANE_UPDATES, latest_lane_values, merge_lanes
from lanewatch.operators.lookups import attach_group_ids, filter_known_ports
from lanewatch.operators.notices import clear_notices
from lanewatch.operators.reshape import with_pull_slots
from lanewatch.plans.refresh import GROUPS, LANES
from lanewatch.sinks.load_files import SEPARATORS, read_load_records, write_load_files
from lanewatch.sinks.warehouse import Warehouse
from lanewatch.sources.tables import read_port_records, read_ports, read_table


def _read_current_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, table: str
) -> DataFrame:
    """Read a state table from the latest warehouse snapshot, falling back to ``data_dir``."""
    snapshot = warehouse.latest()
    return (
        snapshot.read(table)
        if snapshot.has(table)
        else read_table(spark, data_dir, table)
    )


@job
def upsert_crossing_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the crossings seen in the port records into the stored crossing groups."""
    warehouse = Warehouse(spark, output)
    groups = _read_current_state(spark, data_dir, warehouse, GROUPS)
    records = filter_known_ports(
        read_port_records(spark, data_dir), read_ports(spark, data_dir)
    )
    return with_stored_ids(
        warehouse.publish(GROUPS, upsert_groups(groups, records)), groups
    )


@job
def merge_lane_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge port records into the stored lanes, ignoring blank values and inserting no lanes."""
    warehouse = Warehouse(spark, output)
    records = with_pull_slots(read_port_records(spark, data_dir))
    matched_records = filter_known_ports(records, read_ports(spark, data_dir))
    lanes, groups = (
        _read_current_state(spark, data_dir, warehouse, table)
        for table in (LANES, GROUPS)
    )
    latest_values = attach_group_ids(
        latest_lane_values(matched_records, LANE_UPDATES), groups
    )
    return warehouse.publish(LANES, merge_lanes(lanes, latest_values))


@job
def clear_redundant_notices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clear lane notices that duplicate the group notice. Returns lanes with a ``cleared`` flag."""
    warehouse = Warehouse(spark, output)
    lanes, groups = (
        _read_current_state(spark, data_dir, warehouse, table)
        for table in (LANES, GROUPS)
    )
    flagged = clear_notices(lanes, groups)
    warehouse.publish(LANES, flagged.drop("cleared"))
    return flagged


@job
def migrate_legacy_lanes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate legacy lanes to the lanes table, adding group ids and clearing redundant notices."""
    groups = read_table(spark, data_dir, GROUPS)
    linked_lanes = attach_group_ids(read_table(spark, data_dir, "legacy_lanes"), groups)
    migrated = conform_to_schema(
        clear_notices(linked_lanes, groups), read_table(spark, data_dir, LANES).schema
    )
    return Warehouse(spark, output).publish(LANES, migrated)


@job
def lanes_bulk_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export lanes as bulk load files ``lanes_csv`` and ``lanes_tsv``, and return their records."""
    warehouse = Warehouse(spark, output)
    lanes = _read_current_state(spark, data_dir, warehouse, LANES)

    def export_lanes(file_format: str) -> DataFrame:
        separator = SEPARATORS[file_format]
        write_fn = partial(write_load_files, lanes, separator=separator)
        export_dir = transaction.export(f"lanes_{file_format}", write_fn)
        lane_id = split_fields("record", separator)[lanes.columns.index("id")].cast(
            "bigint"
        )
        return read_load_records(spark, export_dir, separator).select(
            lane_id.alias("id"), lit(file_format).alias("format"), "record"
        )

    with warehouse.transaction() as transaction:
        return export_lanes("csv").union(export_lanes("tsv"))
