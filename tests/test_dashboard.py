"""Test the CSV scans against Python's csv module and the dashboard against a pure-Python reference."""

from datetime import datetime
from statistics import fmean

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lanewatch.plans import csv_scans
from lanewatch.plans.history import history_csv_export
from lanewatch.plans.upkeep import locate_export
from lanewatch.reports import dashboard
from lanewatch.reports.dashboard import Filters
from lanewatch.schemas import OBSERVATION_COLUMNS, text_schema
from lanewatch.sinks.csv_export import publish_extract, read_csv
from lanewatch.sources.tables import read_history
from tests.support import by_hand
from tests.support.rows import assert_same_rows, to_dicts, read_parquet_rows

SAVED_FILTERS = {
    "port_name": ["Valdorra"],
    "crossing_name": ["Grey Heron Bridge"],
    "lane_type": ["passenger"],
    "lane_subtype": ["standard"],
}


def load_extract_rows(data_dir):
    return by_hand.extract_rows(read_parquet_rows(data_dir, "report_files"))


def apply_filters(rows, allowed_values=SAVED_FILTERS, min_port=10401, max_port=535504):
    rows_in_range = [
        r
        for r in rows
        if r["port_number"] is None or min_port <= r["port_number"] <= max_port
    ]
    return [
        row
        for row in rows_in_range
        if all(row[name] in allowed_values[name] for name in allowed_values)
    ]


def expected_hourly_totals(rows):
    rows_by_hour = by_hand.index_by(
        rows, lambda r: (r["date"], r["time_mdt"] and int(r["time_mdt"][:2]))
    )
    return [
        {"date": date, "hour_mdt": hour} | by_hand.sum_measures(group)
        for (date, hour), group in rows_by_hour.items()
    ]


def read_quarantined_keys(warehouse, table):
    return sorted(
        warehouse.read(f"{table}_quarantine").select("file_id", "record_pos").collect()
    )


def test_state_scan_reads_utf8_and_latin1_files(spark, tables, warehouse):
    files = read_parquet_rows(tables, "state_files")
    result = csv_scans.state_csv_scan(spark, tables, warehouse.root)
    assert_same_rows(result, by_hand.state_rows(files))
    assert read_quarantined_keys(warehouse, "state_files") == by_hand.overlong_records(
        files
    )


def test_extract_scan_quarantines_overlong_records(spark, tables, warehouse):
    assert_same_rows(
        csv_scans.report_csv_scan(spark, tables, warehouse.root),
        load_extract_rows(tables),
    )
    expected = by_hand.overlong_records(read_parquet_rows(tables, "report_files"))
    assert read_quarantined_keys(warehouse, "report_files") == expected


@pytest.mark.parametrize("table", ["state_files", "report_files"])
def test_synthetic_files_contain_overlong_records(odd_tables, table):
    assert by_hand.overlong_records(read_parquet_rows(odd_tables, table))


def test_report_reads_only_latest_published_extract(spark, tables, warehouse):
    history_df = read_history(spark, tables)
    rows = read_parquet_rows(tables, "lane_history")
    publish_extract(history_df.filter("port_pos = 0"), warehouse)
    history_csv_export(spark, tables, warehouse.root)
    failing_df = history_df.withColumn(
        "hours", raise_error("made-up failure").cast("string")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish_extract(failing_df, warehouse)

    normalized_rows = (
        {name: value or None for name, value in row.items()} for row in rows
    )
    expected = expected_hourly_totals(
        apply_filters(map(by_hand.dashboard_types, normalized_rows))
    )
    report_df = dashboard.hourly_delay_report(spark, warehouse.root)
    assert_same_rows(report_df.drop("position"), expected)
    export_dir = locate_export(spark, warehouse.root, "history_csv").first().folder
    assert read_csv(spark, export_dir, text_schema(OBSERVATION_COLUMNS)).count() == len(
        rows
    )

    publish_extract(history_df.limit(0), warehouse)
    assert dashboard.hourly_delay_report(spark, warehouse.root).isEmpty()


@pytest.mark.parametrize(
    "subtypes", [["ready_lanes"], ["FAST lanes", "standard"], ["no such"]]
)
def test_feed_report_filters_by_lane_subtype(spark, odd_tables, subtypes):
    rows = map(
        by_hand.dashboard_types,
        by_hand.history(read_parquet_rows(odd_tables, "feed_pulls")),
    )
    result = dashboard.feed_to_hourly_report(
        spark, odd_tables, Filters(None, None, None, subtypes)
    )
    assert_same_rows(
        result, expected_hourly_totals(apply_filters(rows, {"lane_subtype": subtypes}))
    )


def test_report_is_sorted_by_date_and_hour(spark, tables):
    def sort_key(row):
        day = by_hand.parse_date(row["date"]) or datetime.max
        return (
            day,
            row["date"] is None,
            row["date"],
            row["hour_mdt"] is None,
            row["hour_mdt"],
        )

    sorted_rows = sorted(
        expected_hourly_totals(apply_filters(load_extract_rows(tables))), key=sort_key
    )
    expected = [
        row | {"position": position}
        for position, row in enumerate(sorted_rows, start=1)
    ]
    assert (
        expected and to_dicts(dashboard.hourly_delay_report(spark, tables)) == expected
    )


def test_feed_report_matches_reference(spark, tables):
    rows = map(
        by_hand.dashboard_types,
        by_hand.history(read_parquet_rows(tables, "feed_pulls")),
    )
    assert_same_rows(
        dashboard.feed_to_hourly_report(spark, tables),
        expected_hourly_totals(apply_filters(rows)),
    )


def test_report_applies_custom_filters(spark, odd_tables):
    filters = Filters(
        None, None, ["commercial", "pedestrian"], "standard", port_numbers=(1, 20000)
    )
    allowed_values = {
        "lane_type": ["commercial", "pedestrian"],
        "lane_subtype": ["standard"],
    }
    expected = expected_hourly_totals(
        apply_filters(load_extract_rows(odd_tables), allowed_values, 1, 20000)
    )
    report_df = dashboard.hourly_delay_report(spark, odd_tables, filters)
    assert_same_rows(report_df.drop("position"), expected)


def test_totals_average_hourly_sums(spark, tables):
    hourly_totals = expected_hourly_totals(apply_filters(load_extract_rows(tables)))
    rollup_groups = by_hand.index_by(
        hourly_totals, lambda row: (False, row["date"])
    ) | {(True, None): hourly_totals}
    expected = []
    for (is_grand_total, date), rows in rollup_groups.items():
        sums = [
            r["total_delay_minutes"]
            for r in rows
            if r["total_delay_minutes"] is not None
        ]
        metrics = {
            "hours_counted": len(sums),
            "avg_delay_total": fmean(sums) if sums else None,
        }
        expected.append({"is_grand_total": is_grand_total, "date": date} | metrics)
    assert_same_rows(dashboard.average_delay_totals(spark, tables), expected)


def test_empty_report_has_grand_total(spark, odd_tables):
    no_match_filters = Filters(port_name="Nowhere")
    assert dashboard.hourly_delay_report(spark, odd_tables, no_match_filters).isEmpty()
    totals_df = dashboard.average_delay_totals(spark, odd_tables, no_match_filters)
    assert totals_df.collect() == [(True, None, 0, None)]


def test_only_crossing_choices_depend_on_other_filters(spark, tables):
    rows = load_extract_rows(tables)
    rows_by_filter = {"lane_type": rows, "port_name": rows}
    rows_by_filter["crossing_name"] = apply_filters(
        rows, by_hand.drop_keys(SAVED_FILTERS, "crossing_name")
    )
    expected = [
        {"filter_name": name, "choice": choice}
        for name, source_rows in rows_by_filter.items()
        for choice in {row[name] for row in source_rows}
    ]
    assert_same_rows(dashboard.report_filter_choices(spark, tables), expected)
