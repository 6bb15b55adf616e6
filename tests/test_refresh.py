"""Tests that refresh jobs processing a backlog in one batch match a pull-by-pull replay."""

import pytest

from lanewatch.plans import legacy, state
from lanewatch.schemas import OBSERVATION_COLUMNS, PORTS, PULLS, text_schema
from lanewatch.sinks.csv_export import read_csv
from tests.support import by_hand
from tests.support.rows import assert_same_rows, read_parquet_rows, parse_utc

LEGACY_COLUMNS = [*by_hand.READING_COLUMNS, "operational_status", "construction_notice"]


def load_inputs(tables):
    return [
        read_parquet_rows(tables, name)
        for name in ("feed_pulls", "ports", "crossing_groups", "lanes")
    ]


def assert_state(warehouse, expected_groups, expected_lanes):
    assert_same_rows(warehouse.read("crossing_groups"), expected_groups)
    assert_same_rows(warehouse.read("lanes"), expected_lanes)


def test_group_upsert_matches_sequential_replay_and_is_idempotent(
    spark, tables, warehouse
):
    groups = read_parquet_rows(tables, "crossing_groups")
    existing_ids = {group["id"]: group["id"] for group in groups}
    for rows in by_hand.iter_rows_by_pull(
        read_parquet_rows(tables, "port_records"), read_parquet_rows(tables, "ports")
    ):
        by_hand.upsert_groups(groups, rows)
    result = state.upsert_crossing_groups(spark, tables, warehouse.root)
    assert_same_rows(
        result,
        [group | {"stored_id": existing_ids.get(group["id"])} for group in groups],
    )
    rerun_result = state.upsert_crossing_groups(spark, tables, warehouse.root)
    assert_same_rows(rerun_result.drop("stored_id"), groups)


def test_clear_redundant_notices_is_idempotent(spark, odd_tables, warehouse):
    first_run, second_run = (
        state.clear_redundant_notices(spark, odd_tables, warehouse.root) for _ in "12"
    )
    assert not first_run.filter("cleared").isEmpty()
    assert second_run.filter("cleared").isEmpty()


def test_csv_refresh(spark, tables, warehouse):
    history = by_hand.history(read_parquet_rows(tables, "feed_pulls"))
    raw_ports = by_hand.csv_rows(read_parquet_rows(tables, "port_files"), PORTS.names)
    ports = [
        port | {"id": int(port["id"])}
        for port in raw_ports
        if (port["id"] or "").isdigit()
    ]
    state_rows = by_hand.state_rows(read_parquet_rows(tables, "state_files"))
    lanes = [by_hand.drop_keys(row, "encoding") for row in state_rows]
    result = legacy.csv_state_refresh(spark, tables, warehouse.root)
    assert_same_rows(result, by_hand.merge_lanes(lanes, history, ports, LEGACY_COLUMNS))

    folder = warehouse.latest().export_folder("observations_csv")
    expected = [{name: row[name] for name in OBSERVATION_COLUMNS} for row in history]
    assert_same_rows(
        read_csv(spark, folder, text_schema(OBSERVATION_COLUMNS)), expected
    )

    rejected_pulls = by_hand.quarantine(read_parquet_rows(tables, "feed_pulls"))
    assert_same_rows(warehouse.read("pulls_quarantine"), rejected_pulls)
    all_files = read_parquet_rows(tables, "port_files") + read_parquet_rows(
        tables, "state_files"
    )
    quarantine_df = warehouse.read("csv_quarantine").select("file_id", "record_pos")
    assert sorted(quarantine_df.collect()) == by_hand.overlong_records(all_files)
