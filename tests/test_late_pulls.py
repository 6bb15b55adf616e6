"""Tests for late-arriving and redelivered pulls, using a directory of synthetic XML files."""

import os

import pytest

from lanewatch.plans.documents import archive_raw_pulls
from lanewatch.quality.pulls import pull_arrival_audit
from lanewatch.schemas import PORTS
from lanewatch.streaming.feed import follow_feed
from tests.support.odd_tables import GROUPS, LANES
from tests.support.rows import write_parquet_rows

FIRST_ARRIVAL_EPOCH = 1_750_000_000


@pytest.fixture
def land(tmp_path):
    lane = {
        "id": 1,
        "port_id": 1,
        "lane_type": "pedestrian",
        "lane_subtype": "standard",
    }
    write_parquet_rows(tmp_path, "ports", [{"id": 1, "port_name": "A"}], PORTS)
    write_parquet_rows(tmp_path, "crossing_groups", [], GROUPS)
    write_parquet_rows(tmp_path, "lanes", [lane], LANES)
    (tmp_path / "feed_pulls").mkdir()

    def write_pull(hour, delay, arrival_order):
        reading = f"<delay_minutes>{delay}</delay_minutes>"
        reading += "<update_time>At Midnight MDT</update_time>"
        lanes = f"<pedestrian_lanes><standard_lanes>{reading}</standard_lanes></pedestrian_lanes>"
        path = tmp_path / "feed_pulls" / f"rss-2025-06-01_{hour}-00-00.xml"
        path.write_text(f"<feed><port><port_name>A</port_name>{lanes}</port></feed>")
        os.utime(path, (FIRST_ARRIVAL_EPOCH + arrival_order,) * 2)

    write_pull(12, delay=50, arrival_order=0)
    return write_pull


def test_audit_detects_late_arriving_file(spark, tmp_path, land):
    land(10, delay=5, arrival_order=1)
    audit_df = pull_arrival_audit(spark, str(tmp_path)).orderBy("pull_id")
    assert [row.late_seconds for row in audit_df.collect()] == [0, 7200]


@pytest.mark.parametrize("batch_bytes", [1, 2**30])
def test_stream_state_is_independent_of_batch_size(spark, tmp_path, land, batch_bytes):
    land(14, delay="", arrival_order=1)
    land(13, delay=5, arrival_order=2)
    assert (
        follow_feed(spark, str(tmp_path), batch_bytes=batch_bytes).first().delay_minutes
        == 50
    )


def test_redelivered_file_is_archived_once(spark, tmp_path, warehouse, land):
    archive_raw_pulls(spark, str(tmp_path), warehouse.root)
    land(12, delay=50, arrival_order=1)
    assert archive_raw_pulls(spark, str(tmp_path), warehouse.root).count() == 1
