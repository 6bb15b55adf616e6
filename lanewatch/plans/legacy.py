"""Refresh jobs for the legacy state table, which stores notices per lane and has no groups."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs import job
from lanewatch.operators.lane_merge import (
    LEGACY_UPDATES,
    READING_UPDATES,
    latest_lane_values,
    merge_lanes,
)
from lanewatch.operators.lookups import filter_known_ports
from lanewatch.operators.normalize import to_observations
from lanewatch.plans.intake import PROD, keeps_history, open_pulls
from lanewatch.runtime import cached, run_concurrently
from lanewatch.schemas import OBSERVATION_COLUMNS, STANDARD_SLOTS
from lanewatch.sinks.csv_export import read_csv, write_csv
from lanewatch.sinks.load_files import read_load_files, write_load_files
from lanewatch.sinks.warehouse import Transaction, Warehouse
from lanewatch.sources import csv_files
from lanewatch.sources.feed import parse_pulls, port_records, get_rejected_pulls
from lanewatch.sources.tables import read_files, read_ports, read_pulls, read_table

LEGACY_LANES = "legacy_lanes"


def _refresh_state(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    keep_history: bool,
    update_fn: Callable[[Transaction, DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Ingest new pulls, then overwrite the state table with the result of ``update_fn``."""
    with open_pulls(read_pulls(spark, data_dir), warehouse, keep_history) as intake:
        intake.commit_history()
        lanes = intake.transaction.read_or(
            LEGACY_LANES, read_table(spark, data_dir, LEGACY_LANES)
        )
        records = filter_known_ports(
            port_records(intake.unapplied()), read_ports(spark, data_dir)
        )
        intake.transaction.replace(
            LEGACY_LANES, update_fn(intake.transaction, lanes, records)
        )
        intake.commit_state()
    return warehouse.read(LEGACY_LANES)


def merge_legacy_lanes(lanes: DataFrame, records: DataFrame) -> DataFrame:
    """Update the readings, status and notice of each lane matched by ``records``."""
    return merge_lanes(lanes, latest_lane_values(records, LEGACY_UPDATES))


@job
def legacy_state_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, mode: str = PROD
) -> DataFrame:
    """Append history (in ``prod`` mode) and merge the feed into the legacy lanes table."""

    def update_lanes(_: Transaction, lanes: DataFrame, records: DataFrame) -> DataFrame:
        return merge_legacy_lanes(lanes, records)

    return _refresh_state(
        spark, data_dir, Warehouse(spark, output), keeps_history(mode), update_lanes
    )


@job
def dev_state_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Always append history, and refresh the readings of standard lanes through a load file.

    The table is rebuilt from the TSV file, so it reflects what a bulk loader would read.
    """

    def update_lanes(
        transaction: Transaction, lanes: DataFrame, records: DataFrame
    ) -> DataFrame:
        merged = merge_lanes(
            lanes, latest_lane_values(records, READING_UPDATES, STANDARD_SLOTS)
        )
        write_fn = partial(write_load_files, merged, separator="\t")
        export_dir = transaction.export("legacy_lanes_tsv", write_fn)
        return read_load_files(spark, export_dir, "\t", lanes.schema)

    return _refresh_state(spark, data_dir, Warehouse(spark, output), True, update_lanes)


@job
def csv_state_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into CSV-backed state, and write the observations and new state as CSV.

    Port and state files may each be UTF-8 or Latin-1. Input files are not modified. The outputs
    are published atomically as the ``observations_csv`` and ``state_csv`` exports.
    """
    warehouse = Warehouse(spark, output)
    port_list_records = csv_files.parse_port_list_records(
        read_files(spark, data_dir, "port_files")
    )
    state_records = csv_files.parse_state_records(
        read_files(spark, data_dir, "state_files")
    )
    state = csv_files.state_rows(state_records).drop("encoding")
    overlong_records = csv_files.get_overlong_records(port_list_records).union(
        csv_files.get_overlong_records(state_records)
    )

    with (
        cached(parse_pulls(read_pulls(spark, data_dir))) as parsed,
        cached(state_records),
        warehouse.transaction() as transaction,
    ):
        records = port_records(parsed)
        observations = to_observations(records).select(*OBSERVATION_COLUMNS)
        merged = merge_legacy_lanes(
            state,
            filter_known_ports(records, csv_files.build_port_list(port_list_records)),
        )
        run_concurrently(
            spark,
            lambda: transaction.export(
                "observations_csv", partial(write_csv, observations)
            ),
            lambda: transaction.export("state_csv", partial(write_csv, merged)),
            lambda: transaction.replace("pulls_quarantine", get_rejected_pulls(parsed)),
            lambda: transaction.replace("csv_quarantine", overlong_records),
        )
    return read_csv(spark, transaction.export_folder("state_csv"), state.schema)
