import json

import pytest

from lanewatch import cli
from lanewatch.reports import dashboard
from tests.support.rows import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_cli_accepts_json_filters(spark, odd_tables, tmp_path):
    filters = {"crossing_name": None, "lane_type": ["commercial", "passenger"]}
    output_path = str(tmp_path / "report")
    cli.main(
        [
            "hourly_delay_report",
            odd_tables,
            "--filters",
            json.dumps(filters),
            "--save",
            output_path,
        ]
    )
    expected = dashboard.hourly_delay_report(
        spark, odd_tables, dashboard.Filters(**filters)
    )
    assert_same_rows(spark.read.parquet(output_path), expected)
