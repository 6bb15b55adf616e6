"""Tests for the query plan properties that jobs need to scale to 1000x the data volume."""

import re

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when, xxhash64

from lanewatch import runtime
from lanewatch.operators.lookups import attach_group_ids
from lanewatch.operators.normalize import lane_observations, to_observations
from lanewatch.plans.csv_scans import report_csv_scan, state_csv_scan
from lanewatch.plans.documents import archive_pulls, filter_unarchived_pulls
from lanewatch.quality.opening_hours import opening_hours_conflicts
from lanewatch.quality.pulls import pull_arrival_audit
from lanewatch.reports import (
    changes,
    comparisons,
    dashboard,
    distributions,
    staffing,
    timelines,
)
from lanewatch.sinks.warehouse import Snapshot
from lanewatch.sources.feed import parse_pulls, port_records
from lanewatch.sources.tables import read_pulls, read_table
from tests.support.rows import assert_same_rows, session_settings, read_parquet_rows

# The JVM does not JIT-compile methods above this size, so they run about ten times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def large_tables(odd_tables, monkeypatch):
    """The synthetic tables, planned as if they were large."""
    monkeypatch.setattr(runtime, "SMALL_BYTES_PER_CORE", 0)
    return odd_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_observations_are_parsed_once_without_shuffle(spark, large_tables, plan_of):
    plan = plan_of(
        to_observations(port_records(parse_pulls(read_pulls(spark, large_tables))))
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_repartitioning_small_input_preserves_results(spark, odd_tables, monkeypatch):
    repartitioned_df = lane_observations(spark, odd_tables)
    monkeypatch.setattr(runtime, "SMALL_BYTES_PER_CORE", 0)
    assert_same_rows(lane_observations(spark, odd_tables), repartitioned_df)


def test_feed_to_hourly_report_parses_once_and_shuffles_once(
    spark, large_tables, plan_of
):
    plan = plan_of(dashboard.feed_to_hourly_report(spark, large_tables))
    assert plan.count("ArrowEvalPython") == plan.count("Exchange") == 1


@pytest.mark.parametrize("job", [state_csv_scan, report_csv_scan])
def test_csv_scan_result_does_not_reparse_files(spark, large_tables, plan_of, job):
    assert "content" not in plan_of(job(spark, large_tables))


def test_incremental_archive_reads_one_date_partition_without_shuffling_payloads(
    spark, large_tables, warehouse, plan_of, monkeypatch
):
    pulls_df = read_pulls(spark, large_tables)
    latest_pull = max(
        read_parquet_rows(large_tables, "feed_pulls"), key=lambda pull: pull["pull_id"]
    )
    is_latest = col("pull_id") == latest_pull["pull_id"]
    archive_pulls(pulls_df.filter(~is_latest), warehouse)

    original_read, dates_read = Snapshot.read, []
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda *args: dates_read.append(args[2]) or original_read(*args),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unarchived_df = filter_unarchived_pulls(
            pulls_df.filter(is_latest), warehouse.latest()
        )
        assert "hashpartitioning" not in plan_of(unarchived_df)
    assert (
        dates_read == [{latest_pull["snapshot_ts"].date()}]
        and unarchived_df.count() == 1
    )


def test_history_scan_uses_column_pruning_and_predicate_pushdown(
    spark, large_tables, plan_of
):
    plan = plan_of(comparisons.worst_crossings_daily(spark, large_tables), "formatted")
    assert "EqualTo(lane_subtype,standard)" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job",
    [
        changes.daily_lane_state,
        changes.lane_change_log,
        changes.lane_status_intervals,
        changes.notice_periods,
        comparisons.special_lane_savings,
        distributions.daily_delay_percentiles,
        timelines.congestion_episodes,
        timelines.delay_anomalies,
        timelines.hourly_series_filled,
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, large_tables, plan_of, job):
    plan = plan_of(job(spark, large_tables))
    assert "Aggregate" in plan.rpartition("Exchange")[2]
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("job", [pull_arrival_audit, dashboard.hourly_delay_report])
def test_global_ordering_avoids_single_partition(spark, large_tables, plan_of, job):
    assert "SinglePartition" not in plan_of(job(spark, large_tables))


def test_skew_join_splits_hot_key_when_table_is_too_large_to_broadcast(spark, plan_of):
    def make_crossings(num_rows, port_id):
        columns = {"port_id": port_id, "crossing_name": lit("bridge")}
        return spark.range(num_rows, numPartitions=8).withColumns(columns)

    skewed_df = make_crossings(
        90_000, when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, settings):
        joined_df = attach_group_ids(skewed_df, make_crossings(5000, col("id")))
        assert (
            sum(row.crossing_group_id == row.port_id for row in joined_df.collect())
            == 90_000
        )
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("job", [lane_observations, opening_hours_conflicts])
def test_codegen_methods_stay_below_jit_limit(spark, large_tables, plan_of, job):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(job(spark, large_tables), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JIT_LIMIT_BYTES


def test_constant_predictor_has_null_slope_across_partitions(spark):
    history_df = spark.range(20_000, numPartitions=8).select(
        (xxhash64("id") % 40).cast("string").alias("port_number"),
        lit("passenger").alias("lane_type"),
        lit("standard").alias("lane_subtype"),
        timestamp_seconds(col("id") * 3600).alias("snapshot_ts"),
        lit("7").alias("lanes_open"),
        (col("id") % 97).cast("string").alias("delay_minutes"),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = staffing.regress_delay_on_open_lanes(history_df).collect()
    assert {(row.slope, row.correlation) for row in result} == {(None, None)}
