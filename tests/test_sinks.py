"""Tests for sink round trips and table state after failed writes."""

import uuid
from datetime import date
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from lanewatch.filesystem import HadoopDirectory
from lanewatch.plans.sql import CLEARED_LANES
from lanewatch.runtime import new_scratch_path
from lanewatch.sinks.csv_export import read_csv, write_csv
from lanewatch.sinks.load_files import read_load_files, write_load_files
from lanewatch.sources.tables import read_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\\N",
    '"\\N"',
    "\\",
    '\\"',
    "a,b\tc",
    "\r",
    "x\r\ny\n",
    "#",
    "007 🚧",
]
TEXTS = st.lists(
    st.none() | st.text(alphabet='aNé #,\t"\\\r\n'), min_size=1, max_size=30
)
TWO_TEXT_SCHEMA = "id long, first string, last string"
STATE_TABLES = ("ports", "crossing_groups", "lanes")


def make_numbered_rows(texts):
    return [(row_id, text, text) for row_id, text in enumerate(texts)]


def inject_failure(df):
    return df.withColumn("id", raise_error("made-up failure").cast("long"))


@pytest.mark.parametrize("separator", [",", "\t"])
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
def test_load_files_round_trip_preserves_values(spark, separator, texts):
    df = spark.createDataFrame(make_numbered_rows(texts), TWO_TEXT_SCHEMA)
    output_dir = new_scratch_path(spark)
    write_load_files(df, output_dir, separator)
    result_df = read_load_files(spark, output_dir, separator, df.schema)
    assert sorted(result_df.collect()) == make_numbered_rows(texts)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
def test_csv_round_trip_preserves_values_except_empty_strings(spark, texts):
    df = spark.createDataFrame(make_numbered_rows(texts), TWO_TEXT_SCHEMA)
    output_dir = new_scratch_path(spark)
    write_csv(df, output_dir)
    result_df = read_csv(spark, output_dir, df.schema)
    assert sorted(result_df.collect()) == make_numbered_rows(
        text or None for text in texts
    )


def test_failed_transaction_leaves_tables_unchanged(spark, warehouse):
    warehouse.publish("lanes", spark.range(3))
    with pytest.raises(
        (PySparkException, Py4JJavaError)
    ), warehouse.transaction() as transaction:
        transaction.replace("lanes", spark.range(9))
        transaction.replace("groups", inject_failure(spark.range(9)))
    assert warehouse.read("lanes").count() == 3
    assert not warehouse.latest().has("groups")


def test_overwriting_table_from_itself_keeps_previous_version_readable(
    spark, warehouse
):
    original_df = warehouse.publish("lanes", spark.range(3))
    updated_df = warehouse.publish(
        "lanes", original_df.withColumn("id", col("id") + 10)
    )
    assert sorted(original_df.union(updated_df).collect()) == [
        (0,),
        (1,),
        (2,),
        (10,),
        (11,),
        (12,),
    ]


def test_concurrent_write_rejects_stale_transaction(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_transaction:
        stale_transaction.replace("lanes", spark.range(1))
        warehouse.publish("lanes", spark.range(2))
    assert warehouse.read("lanes").count() == 2


def test_replace_days_does_not_rewrite_other_partitions(spark, warehouse):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))

    def make_totals_df(*rows):
        return spark.createDataFrame(rows, "day date, total long")

    warehouse.publish(
        "sums", make_totals_df((day1, 1), (day2, 2), (day3, 3), (None, 4)), "day"
    )
    day1_files = warehouse.latest().read("sums", {day1}).inputFiles()
    with warehouse.transaction() as transaction:
        corrected_df = make_totals_df((day3, 30), (None, 40))
        transaction.replace_days("sums", corrected_df, "day", {day2, day3, None})

    assert set(warehouse.read("sums").collect()) == {(day1, 1), (day3, 30), (None, 40)}
    assert warehouse.latest().days("sums") == {day1, day3, None}
    assert warehouse.latest().read("sums", {day1}).inputFiles() == day1_files
    assert len(list(Path(warehouse.root).glob("sums/*/day=2025-03-02"))) == 1


def test_directory_count_scales_with_partitions_not_appends(spark, warehouse):
    for run in range(19):
        df = spark.range(run, run + 1, numPartitions=1)
        day = lit(date(2025, 3, 1 + run // 6))
        with warehouse.transaction() as transaction:
            transaction.append("history", df.withColumn("day", day), by_day="day")
            transaction.append("rejects", df.filter("id < 0"))
    assert warehouse.latest().folder_counts() == {"history": 4, "rejects": 1}
    assert sorted(row.id for row in warehouse.read("history").collect()) == list(
        range(19)
    )


def test_latest_commit_lookup_does_not_list_entire_commit_log(warehouse, monkeypatch):
    transaction = warehouse.begin()
    transaction._state["version"] = 990
    for run in range(12):
        transaction.set_mark("run", run)
        transaction.commit()
    Path(warehouse.root, "_commits/v0000/002").mkdir()

    original_names_descending = HadoopDirectory.names_descending
    listed_names = []

    def spy_names_descending(directory, path):
        listed_names.extend(names := list(original_names_descending(directory, path)))
        return iter(names)

    monkeypatch.setattr(HadoopDirectory, "names_descending", spy_names_descending)
    assert warehouse.latest().mark("run") == 11
    assert sum(name.endswith(".json") for name in listed_names) == 3
