"""Tests that streaming output matches batch output regardless of batching, arrival order or restarts."""

import random
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from lanewatch.operators.sql import OBSERVATIONS
from lanewatch.plans.running_totals import update_hourly_summary
from lanewatch.plans.upkeep import merge_small_files
from lanewatch.reports.sql import build_hourly_summary_sql
from lanewatch.schemas import (
    BLOCK_FIELDS,
    HISTORY,
    LANE_KEY_COLUMNS,
    PORT_RECORDS,
    PORTS,
    PULLS,
    LANE_SLOTS,
)
from lanewatch.sinks.warehouse import Transaction
from lanewatch.sinks.xml_files import write_xml_files
from lanewatch.sources.tables import read_history
from lanewatch.streaming import feed, lane_values, observations
from lanewatch.streaming.runner import stream_table
from tests.support import by_hand
from tests.support.rows import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    write_parquet_rows,
    read_parquet_rows,
    parse_utc,
)


@pytest.fixture
def deliver(spark, tmp_path, warehouse, monkeypatch):
    """Return a helper that writes input batches one at a time, running the stream to completion after each.

    The first attempt at the second batch fails after its first commit but before the checkpoint is
    updated, so that batch is replayed on restart.
    """
    original_commit = Transaction.commit

    def commit_and_crash(transaction):
        original_commit(transaction)
        raise OSError("made-up crash")

    def run_batches(run_stream, table, schema, batches):
        landing_dir = tmp_path / f"{table}.parquet"
        landing_dir.mkdir()
        for batch_index, batch in enumerate(batches):
            write_parquet_rows(landing_dir, batch_index, batch, schema)
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(Transaction, "commit", commit_and_crash)
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        run_stream(spark, str(tmp_path), warehouse.root)
            result_df = run_stream(spark, str(tmp_path), warehouse.root)
        return result_df

    return run_batches


def make_out_of_order_batches(rows):
    rows = random.Random(1).sample(rows, len(rows))
    return [rows[0::3], rows[1::3], [], rows[2::3]]


def iter_valid_delays(rows):
    for row in rows:
        delay = by_hand.parse_integer(row["delay_minutes"])
        if row["port_number"] is not None and delay is not None and delay >= 0:
            yield row | {"delay_minutes": delay}


def test_streams_xml_files_and_compacts_history(spark, odd_tables, tmp_path):
    pulls = read_parquet_rows(odd_tables, "feed_pulls")
    output_dir = str(tmp_path / "output")
    for batch in (pulls[0::2], pulls[1::2]):
        write_xml_files(make_df(spark, batch, PULLS), tmp_path / "feed_pulls")
        feed.follow_history(spark, str(tmp_path), output_dir)

    folder_counts = {
        row.table: row[1:] for row in merge_small_files(spark, output_dir).collect()
    }
    expected = [by_hand.drop_keys(row, "pull_id") for row in by_hand.history(pulls)]
    count_before, count_after = folder_counts["lane_history"]
    assert (
        count_before
        > count_after
        == len({row["snapshot_ts"].date() for row in expected})
    )
    quarantine_dates = {row["snapshot_ts"].date() for row in by_hand.quarantine(pulls)}
    assert folder_counts["quarantine"][1] == len(quarantine_dates)
    assert_same_rows(read_history(spark, output_dir), expected)


def test_late_records_do_not_overwrite_newer_lane_values(odd_tables, deliver):
    records = read_parquet_rows(odd_tables, "port_records")
    lanes = {}
    for record in sorted(
        records, key=lambda r: (r["snapshot_ts"], r["pull_id"], r["port_pos"])
    ):
        for slot in LANE_SLOTS if by_hand.strip(record["port_number"]) else ():
            key = (record["port_number"], slot.lane_type, slot.lane_subtype)
            lane = lanes.setdefault(
                key, dict(zip(LANE_KEY_COLUMNS, key)) | dict.fromkeys(BLOCK_FIELDS)
            )
            block = (record[slot.section] or {}).get(slot.block) or {}
            lane |= {
                name: value for name, value in block.items() if by_hand.strip(value)
            }
            lane["last_seen"] = record["snapshot_ts"]
    int_columns = ("delay_minutes", "lanes_open")
    expected = [
        lane | {c: by_hand.parse_integer(lane[c]) for c in int_columns}
        for lane in lanes.values()
    ]
    run_stream = lane_values.follow_lane_values
    assert_same_rows(
        deliver(
            run_stream, "port_records", PORT_RECORDS, make_out_of_order_batches(records)
        ),
        expected,
    )


def test_late_rows_update_hourly_sums(odd_tables, deliver):
    rows = read_parquet_rows(odd_tables, "lane_history")
    hourly_groups = by_hand.index_by(
        (
            by_hand.dashboard_types(row)
            for row in rows
            if row["lane_subtype"] == "standard"
        ),
        lambda row: (by_hand.hour_of(row), row["port_name"], row["lane_type"]),
    )
    expected = [
        dict(zip(("hour_start", "port_name", "lane_type"), key))
        | {"observations": len(group)}
        | by_hand.sum_measures(group)
        for key, group in hourly_groups.items()
    ]
    result_df = deliver(
        observations.follow_hourly_sums,
        "lane_history",
        HISTORY,
        make_out_of_order_batches(rows),
    )
    assert_same_rows(result_df, expected)


def test_deduplicates_readings_across_batches(odd_tables, deliver):
    rows = read_parquet_rows(odd_tables, "lane_history")
    columns = (*LANE_KEY_COLUMNS, "date", "update_time", "delay_minutes")
    valid_rows = (
        row for row in iter_valid_delays(rows) if by_hand.strip(row["update_time"])
    )
    expected = [
        dict(zip(columns, key))
        for key in {tuple(map(row.get, columns)) for row in valid_rows}
    ]
    result_df = deliver(
        observations.follow_new_readings,
        "lane_history",
        HISTORY,
        make_out_of_order_batches(rows),
    )
    assert_same_rows(result_df, expected)


def test_alerts_match_single_pass_in_event_time_order(odd_tables, deliver):
    rows = read_parquet_rows(odd_tables, "lane_history")
    expected = []
    latest_alerts = {}
    breaches = (row for row in iter_valid_delays(rows) if row["delay_minutes"] >= 60)
    for breach in sorted(breaches, key=lambda row: row["snapshot_ts"]):
        lane_key = by_hand.history_lane_key(breach)
        event_ts = breach["snapshot_ts"]
        if lane_key not in latest_alerts or event_ts - latest_alerts[lane_key][
            "last_ts"
        ] > timedelta(minutes=90):
            latest_alerts[lane_key] = dict(zip(LANE_KEY_COLUMNS, lane_key)) | {
                "first_ts": event_ts,
                "peak_delay": 0,
            }
            expected.append(latest_alerts[lane_key])
        peak_delay = max(latest_alerts[lane_key]["peak_delay"], breach["delay_minutes"])
        latest_alerts[lane_key] |= {"last_ts": event_ts, "peak_delay": peak_delay}
    result_df = deliver(
        observations.follow_alerts,
        "lane_history",
        HISTORY,
        make_out_of_order_batches(rows),
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "follow, table, schema",
    [
        (feed.follow_history, "feed_pulls", PULLS),
        (lane_values.follow_lane_values, "port_records", PORT_RECORDS),
        (observations.follow_hourly_sums, "lane_history", HISTORY),
        (observations.follow_new_readings, "lane_history", HISTORY),
        (observations.follow_alerts, "lane_history", HISTORY),
    ],
)
def test_processes_backlog_in_bounded_micro_batches(
    spark, odd_tables, tmp_path, follow, table, schema
):
    rows = read_parquet_rows(odd_tables, table)
    landing_dir = tmp_path / f"{table}.parquet"
    landing_dir.mkdir()
    for batch_index in range(2):
        write_parquet_rows(landing_dir, batch_index, rows[batch_index::2], schema)
    incremental_df = follow(
        spark, str(tmp_path), str(tmp_path / "output"), batch_bytes=1
    )
    assert len(list(tmp_path.glob("output/_streams/*/commits/[0-9]*"))) == 2
    assert_same_rows(incremental_df, follow(spark, str(tmp_path)))


def test_late_threshold_breach_merges_alerts_across_midnight(deliver):
    lane = dict(zip(LANE_KEY_COLUMNS, ("1", "passenger", "standard")))

    def breach(time, delay):
        return lane | {
            "snapshot_ts": parse_utc(f"2024-11-{time}"),
            "delay_minutes": str(delay),
        }

    def alert(start, end, peak_delay):
        timestamps = {
            "first_ts": parse_utc(f"2024-11-{start}"),
            "last_ts": parse_utc(f"2024-11-{end}"),
        }
        return lane | timestamps | {"peak_delay": peak_delay}

    first_batch = [
        breach("01 08:00", 61),
        breach("02 23:00", 60),
        breach("03 02:00", 90),
        breach("03 03:30:01", 70),
    ]
    batches = [first_batch, [breach("03 00:30", 75)]]
    expected = [alert("01 08:00", "01 08:00", 61), alert("02 23:00", "03 02:00", 90)]
    expected.append(alert("03 03:30:01", "03 03:30:01", 70))
    assert_same_rows(
        deliver(observations.follow_alerts, "lane_history", HISTORY, batches), expected
    )


def test_stream_ingests_new_files_and_requires_checkpoint_to_restart(
    spark, tmp_path, warehouse
):
    row = {
        "snapshot_ts": parse_utc("2024-11-01"),
        "lane_type": "passenger",
        "lane_subtype": "standard",
    }
    (tmp_path / "lane_history.parquet").mkdir()
    history_stream = stream_table(spark, str(tmp_path), "lane_history", HISTORY)
    query = observations.start_hourly_sums(
        history_stream, warehouse, every="200 milliseconds"
    )
    try:
        for expected_count in (1, 2):
            make_df(spark, [row], HISTORY).write.parquet(
                f"{tmp_path}/lane_history.parquet", "append"
            )
            # Wait twice: the first call may return after a trigger that listed the source before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert warehouse.read("hourly_sums").first().observations == expected_count
    finally:
        query.stop()

    warehouse_copy = shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=lambda *_: ["_streams"]
    )
    with pytest.raises(RuntimeError, match="progress"):
        observations.follow_hourly_sums(spark, str(tmp_path), str(warehouse_copy))


def test_hourly_summary_update_is_idempotent(spark, odd_tables, warehouse):
    expected_sql = build_hourly_summary_sql(
        f"(FROM lane_history UNION ALL BY NAME FROM ({OBSERVATIONS}))"
    )
    for _ in range(2):
        summary_df = update_hourly_summary(spark, odd_tables, "monday", warehouse.root)
        assert_matches_sql(summary_df, odd_tables, expected_sql)
