"""Tests comparing the generic operators with brute-force results on multi-partition input."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from lanewatch.operators import sequences
from lanewatch.operators.components import find_connected_components
from lanewatch.operators.conform import conform_to_schema
from lanewatch.operators.reshape import join_metric_feeds
from lanewatch.operators.similar_names import fuzzy_join_names
from lanewatch.schemas import PORT_RECORDS
from tests.support.rows import assert_same_rows, session_settings, parse_utc


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def series():
    """Time-ordered values per key: frequently changing, rarely changing, constant and single-row."""
    rng = random.Random(1)
    choices = {
        "restless": ["a", "b", None],
        None: ["a"] * 20 + ["b", None],
        "constant": ["a"],
    }
    times = {key: sorted(rng.sample(range(400), 150)) for key in choices}
    sampled = {
        key: [(time, rng.choice(choices[key])) for time in times[key]]
        for key in choices
    }
    return sampled | {"single": [(7, None)]}


def make_series_df(spark, series):
    rows = [
        (key, time, value) for key, values in series.items() for time, value in values
    ]
    return spark.createDataFrame(rows[::-1], "key string, time int, value string")


@pytest.mark.parametrize("block_size", [1, 7, 60, 1000])
def test_runs_are_independent_of_block_size(spark, series, block_size):
    expected = []
    for key, values in series.items():
        runs = [list(run) for _, run in itertools.groupby(values, lambda pair: pair[1])]
        for run, end in zip(runs, [run[0][0] for run in runs[1:]] + [None]):
            start, value = run[0]
            row = {"key": key, "value": value, "run_start": start, "run_end": end}
            expected.append(row | {"run_length": len(run)})
    block = floor(col("time") / block_size)
    result = sequences.runs(
        make_series_df(spark, series), ["key"], "time", "value", block
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("partitions", ["1", "7", "150"])
def test_previous_values_forward_fill_across_partitions(spark, series, partitions):
    expected = []
    for key, values in series.items():
        previous = None
        for time, value in values:
            expected.append(
                {"key": key, "time": time, "value": value, "previous_value": previous}
            )
            previous = value or previous
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        result = sequences.with_previous(
            make_series_df(spark, series), ["key"], ["time"], ["value"]
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_and_preceding_max_span_partitions(spark, size):
    rng = random.Random(size)
    pairs = [
        (n**7 - 9, rng.choice([None, rng.randrange(-50, 50 + n)])) for n in range(size)
    ]
    df = spark.createDataFrame(pairs[::-1], "id long, value long")

    numbered_df = sequences.with_row_numbers(df, ["id"], "number", start=2**40)
    assert sorted(numbered_df.collect()) == [
        (*pair, n) for n, pair in enumerate(pairs, start=2**40)
    ]

    maxima = [
        max((v for _, v in pairs[:n] if v is not None), default=None)
        for n in range(size)
    ]
    preceding_max_df = sequences.with_preceding_max(df, "id", col("value"), "maximum")
    assert sorted(preceding_max_df.collect()) == [
        (*pair, maximum) for pair, maximum in zip(pairs, maxima)
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = [f"{number:04d}" for number in range(2000)]
    random.Random(1).shuffle(nodes)
    path = sorted(nodes[:700]) + nodes[700:1400]
    star = nodes[1400:1900]
    cycle = nodes[1900:1999]
    edges = [*itertools.pairwise(path), *itertools.pairwise(cycle + cycle[:1])]
    edges += [(max(star), node) for node in star] + [(nodes[-1], nodes[-1])]
    expected = {
        node: min(members)
        for members in (path, star, cycle)
        for node in members
        if node > min(members)
    }
    result = find_connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert sorted(result.collect()) == sorted(expected.items())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, limit):
    rng = random.Random(limit)
    query_names, reference_names = (
        {"".join(rng.choices("aé🚧", k=rng.randrange(9))) for _ in range(120)}
        for _ in range(2)
    )
    pairs = [
        (a, b, edit_distance(a, b))
        for a in query_names
        for b in reference_names
        if a and b
    ]
    input_dfs = (
        spark.createDataFrame(
            [("north", name) for name in names], "border string, name string"
        )
        for names in (query_names, reference_names)
    )
    matches_df = fuzzy_join_names(*input_dfs, "border", limit).select(
        "name", "listed_name", "distance"
    )
    assert set(matches_df.collect()) == {pair for pair in pairs if pair[2] <= limit}


def test_conform_adds_drops_reorders_and_casts_columns(spark):
    df = spark.createDataFrame([("x", "N/A", "7")], "extra string, b string, a string")
    result = conform_to_schema(
        df, StructType.fromDDL("a bigint, missing date, b bigint")
    )
    assert result.dtypes == [("a", "bigint"), ("missing", "date"), ("b", "bigint")]
    assert result.collect() == [(7, None, None)]


def test_metric_feeds_are_deduplicated_and_left_joined_to_base_feed(spark):
    def make_feed(*rows):
        schema = "pull_id long, lane_type string, port_number string, port_pos int, value string"
        return spark.createDataFrame([(1, "passenger", *row) for row in rows], schema)

    feeds = {
        "automation_type": make_feed(
            ("a", 0, "Manual"), ("a", 0, "Manual"), ("b", 1, None)
        ),
        "delay_minutes": make_feed(
            ("a", 4, "last"), ("a", 2, "first"), ("c", 3, "no anchor")
        ),
    }
    assert set(join_metric_feeds(feeds).collect()) == {
        (1, "a", "passenger", "standard", "Manual", "last"),
        (1, "b", "passenger", "standard", None, None),
    }
