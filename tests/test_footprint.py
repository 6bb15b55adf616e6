"""Tests for job disk usage and per-task memory usage."""

import gzip
import random
import re
import tracemalloc
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lanewatch import runtime
from lanewatch.models import extra_lane
from lanewatch.models.imputation import pending_delay_estimate
from lanewatch.plans import history
from lanewatch.quality.pulls import profile_tag_usage
from lanewatch.reports import changes
from lanewatch.reports.distributions import weekly_delay_profile
from lanewatch.schemas import HISTORY, OBSERVATION_COLUMNS, PULLS, TEXT_FILES
from lanewatch.sinks.csv_export import EXTRACT, read_current_extract, publish_extract
from lanewatch.sources import feed
from lanewatch.streaming.feed import stream_pulls
from tests.support.rows import (
    assert_same_rows,
    make_df,
    session_settings,
    write_parquet_rows,
    parse_utc,
)

READING = {
    "snapshot_ts": parse_utc("2024-10-20 06:00"),
    "port_pos": 0,
    "port_number": "007",
    "lane_type": "passenger",
    "lane_subtype": "standard",
    "update_time": "At Midnight MDT",
    "operational_status": "delay",
    "delay_minutes": "5",
    "lanes_open": "2",
}


def read_extract_files(warehouse):
    folder = warehouse.latest().export_folder(EXTRACT)
    return [file.read_bytes() for file in Path(folder).glob("part-*")]


def test_published_extract_is_compressed(spark, warehouse):
    rows = [READING | {"construction_notice": ' Vía "2",\r\ncerrada 🚧'}] * 2000
    publish_extract(make_df(spark, rows, HISTORY), warehouse)
    files = read_extract_files(warehouse)
    texts = [gzip.decompress(file).decode() for file in files]
    assert all(text.startswith(",".join(OBSERVATION_COLUMNS) + "\n") for text in texts)
    assert 10 * sum(map(len, files)) < sum(map(len, texts))
    expected = [{name: row.get(name) for name in OBSERVATION_COLUMNS} for row in rows]
    assert_same_rows(read_current_extract(spark, warehouse.root), expected)


@pytest.fixture
def long_history(spark, tmp_path):
    """A 14 MB single-day history padded with random notices, planned as if for one core."""
    rng = random.Random(0)
    rows = [
        READING
        | {"snapshot_ts": READING["snapshot_ts"] + timedelta(seconds=second)}
        | {"construction_notice": rng.randbytes(5000).hex()}
        for second in range(1400)
    ]
    table = pa.Table.from_pylist(rows, to_arrow_schema(HISTORY))
    pq.write_table(
        table, tmp_path / "lane_history.parquet", row_group_size=50, compression="none"
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        original_conf = spark.conf.getAll
        yield str(tmp_path)
        assert spark.conf.getAll == original_conf


def assert_written_in_parts(warehouse):
    files = Path(warehouse.root).glob("lane_history/*/*/part-*")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 1400 and max(row_counts) <= 500


def test_repair_limits_rows_per_task(spark, long_history, warehouse):
    assert (
        history.repair_midnight_history(spark, long_history, warehouse.root).count()
        == 1400
    )
    assert_written_in_parts(warehouse)
    repaired_df = warehouse.read("lane_history")
    assert repaired_df.sparkSession is spark and repaired_df.rdd.getNumPartitions() >= 4


def test_backfill_limits_rows_per_task(spark, long_history, warehouse):
    write_parquet_rows(long_history, "rss_archive", [], TEXT_FILES)
    assert history.rss_history_backfill(spark, long_history, warehouse.root).isEmpty()
    assert_written_in_parts(warehouse)


def assert_parser_memory_bounded(monkeypatch, build_plan):
    """Capture the parser UDF from ``build_plan`` and check its peak memory on a 17 MB synthetic batch."""
    parsers, arrow_udf = [], F.arrow_udf

    def spy_arrow_udf(return_type):
        return lambda parser: parsers.append(parser) or arrow_udf(parser, return_type)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    build_plan()
    port = f"<port><hours>{'x' * 400}</hours></port>"
    batch = pa.array([f"<r>{port * 40}</r>", None, "<r>"] * 1000, pa.binary())
    tracemalloc.start()
    try:
        counts = [
            n
            for chunk in parsers[0](iter([batch]))
            for n in chunk.value_lengths().to_pylist()
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts == [40, None, None] * 1000 and peak_bytes < batch.nbytes / 3


def test_parse_pulls_uses_bounded_memory(spark, monkeypatch):
    assert_parser_memory_bounded(
        monkeypatch, lambda: feed.parse_pulls(make_df(spark, [], PULLS))
    )


def test_tag_profiling_uses_bounded_memory(spark, monkeypatch):
    assert_parser_memory_bounded(
        monkeypatch, lambda: profile_tag_usage(make_df(spark, [], PULLS))
    )


def test_streaming_parse_uses_bounded_memory(spark, monkeypatch, tmp_path):
    (tmp_path / "feed_pulls.parquet").mkdir()
    pulls_df = stream_pulls(spark, str(tmp_path))
    assert_parser_memory_bounded(monkeypatch, lambda: feed.parse_pulls(pulls_df))


def test_export_is_compressed_unless_compression_is_disabled(
    spark, tmp_path, warehouse
):
    write_parquet_rows(tmp_path, "lane_history", [READING] * 3, HISTORY)
    gzip_df = history.history_csv_export(spark, str(tmp_path), warehouse.root)
    decompressed = [gzip.decompress(file) for file in read_extract_files(warehouse)]
    plain_df = history.history_csv_export(
        spark, str(tmp_path), warehouse.root, compression="none"
    )
    assert read_extract_files(warehouse) == decompressed and gzip_df.count() == 3
    assert_same_rows(gzip_df, plain_df)


def test_extra_lane_model_partitions_scale_with_row_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2)
    extra_lane._compute_deviations(
        make_df(spark, [READING] * 998, HISTORY), None
    ).explain()
    assert re.search(
        r"hashpartitioning\(port_number#\d+, 499\)", capsys.readouterr().out
    )


def test_port_leaves_keep_their_pull_id_across_batch_slices(spark, monkeypatch):
    texts = {n: str(n) * 300_000 for n in range(10)}
    pulls = [
        {
            "pull_id": n,
            "snapshot_ts": parse_utc("2025-03-09"),
            "payload": f"<r><port><a>{text}</a>{suffix}",
        }
        for n, text in texts.items()
        for suffix in ("</port></r>", "")
    ]
    single_batch_df = make_df(spark, pulls, PULLS).coalesce(1)
    rows = feed.extract_port_leaves(single_batch_df).collect()
    assert sorted((row.pull_id, row.leaves["a"]) for row in rows) == list(texts.items())
    assert_parser_memory_bounded(
        monkeypatch, lambda: feed.extract_port_leaves(single_batch_df)
    )


def count_rows_and_scan_tasks(df):
    sc = df.sparkSession.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        rows = df.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group_id)))
    return rows, tracker.getStageInfo(min(first_job.stageIds)).numTasks


def test_daily_state_splits_scan_across_tasks(spark, long_history):
    rows, num_tasks = count_rows_and_scan_tasks(
        changes.daily_lane_state(spark, long_history)
    )
    assert num_tasks >= 4 and [(row.delay_minutes, row.lanes_open) for row in rows] == [
        (5, 2)
    ]


def test_weekly_profile_splits_scan_across_tasks(spark, long_history):
    rows, num_tasks = count_rows_and_scan_tasks(
        weekly_delay_profile(spark, long_history)
    )
    assert num_tasks >= 4 and [(row.hours_seen, row.max_delay) for row in rows] == [
        (1, 5)
    ]


def test_status_intervals_split_scan_across_tasks(spark, long_history):
    rows, num_tasks = count_rows_and_scan_tasks(
        changes.lane_status_intervals(spark, long_history)
    )
    assert num_tasks >= 4 and [(row.snapshots, row.valid_to) for row in rows] == [
        (1400, None)
    ]


def test_pending_estimate_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2)
    write_parquet_rows(tmp_path, "lane_history", [READING] * 998, HISTORY)
    pending_delay_estimate(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"hashpartitioning\(port_number.*, (\d+)\)", plan) == ["499"]


def get_write_plans(spark, folder):
    """Return the physical plans of recent writes under ``folder``, oldest first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(20)
    )
    plans = (
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    )
    return [plan for plan in plans if f"Arguments: file:{folder}" in plan]


@pytest.mark.parametrize(
    "job", [history.rss_history_backfill, history.repair_midnight_history]
)
def test_history_is_partitioned_by_date_without_sorting(
    spark, tmp_path, warehouse, monkeypatch, job
):
    monkeypatch.setattr(runtime, "MAX_OPEN_FILES", 2, raising=False)
    timestamps = [
        READING["snapshot_ts"] + timedelta(days=n % 5, seconds=n) for n in range(20)
    ]
    write_parquet_rows(
        tmp_path,
        "lane_history",
        [READING | {"snapshot_ts": ts} for ts in timestamps],
        HISTORY,
    )
    write_parquet_rows(tmp_path, "rss_archive", [], TEXT_FILES)
    original_conf = spark.conf.getAll
    job(spark, str(tmp_path), warehouse.root)
    assert "Sort" not in get_write_plans(spark, f"{warehouse.root}/lane_history/")[0]
    assert spark.conf.getAll == original_conf
    assert_same_rows(
        warehouse.read("lane_history").select("snapshot_ts", "snapshot_date"),
        [{"snapshot_ts": ts, "snapshot_date": ts.date()} for ts in timestamps],
    )


def get_shuffle_partition_counts(df, capsys):
    """Return the partition count of each hash shuffle, from the last shuffle to the first."""
    df.explain()
    return [
        int(n)
        for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)
    ]


def test_weekly_profile_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2)
    # DST ended that night, so the 01:00 hour occurred twice in Mountain Time.
    delays = {"07:10": "5", "07:40": "30", "08:10": "10", "08:40": "N/A"}
    rows = [
        READING
        | {"snapshot_ts": parse_utc(f"2024-11-03 {time}"), "delay_minutes": delay}
        for time, delay in delays.items()
    ]
    write_parquet_rows(tmp_path, "lane_history", rows * 130, HISTORY)
    profile_df = weekly_delay_profile(spark, str(tmp_path))
    assert get_shuffle_partition_counts(profile_df, capsys) == [260]
    assert profile_df.collect() == [("007", "passenger", "standard", 7, 1, 2, 20.0, 30)]


@pytest.mark.parametrize("job", [changes.lane_status_intervals, changes.notice_periods])
def test_period_report_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch, capsys, job
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2)
    rows = [
        READING
        | {"snapshot_ts": READING["snapshot_ts"] + timedelta(hours=hour)}
        | dict.fromkeys(["operational_status", "construction_notice"], text)
        for hour, text in enumerate(["open"] * 100 + ["closed"] * 3 + ["open"] * 417)
    ]
    write_parquet_rows(tmp_path, "lane_history", rows, HISTORY)
    periods_df = job(spark, str(tmp_path))
    assert get_shuffle_partition_counts(periods_df, capsys)[:2] == [260, 260]
    assert sorted(row.snapshots for row in periods_df.collect()) == [3, 100, 417]
