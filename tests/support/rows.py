"""Helpers for reading results as Python dictionaries and comparing rows."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return value


def to_dicts(source) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of rows to dictionaries with UTC timestamps."""
    if isinstance(source, DataFrame):
        source = source.toArrow()
    if isinstance(source, pa.Table):
        source = source.to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in source
    ]


def read_parquet_rows(data_dir, table_name) -> list[dict]:
    return to_dicts(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def write_parquet_rows(data_dir, table_name, rows, schema) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)),
        f"{data_dir}/{table_name}.parquet",
    )


def make_df(spark, rows, schema) -> DataFrame:
    """Create a DataFrame from dictionaries, treating missing keys as null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_sql(data_dir, query) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def parse_utc(text) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""

    def split_exact_and_floats(rows):
        for row in to_dicts(rows):
            items = sorted(row.items())
            exact_key = repr([item for item in items if not isinstance(item[1], float)])
            yield exact_key, [value for _, value in items if isinstance(value, float)]

    actual, expected = sorted(split_exact_and_floats(actual)), sorted(
        split_exact_and_floats(expected)
    )
    actual_counts = Counter(row for row, _ in actual)
    expected_counts = Counter(row for row, _ in expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, like {unexpected[:2]}\n"
            f"{len(missing)} missing rows, like {missing[:2]}"
        )
    for (row, actual_floats), (_, expected_floats) in zip(actual, expected):
        all_close = all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert all_close and len(actual_floats) == len(
            expected_floats
        ), f"{row}: {actual_floats} != {expected_floats}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir, query) -> None:
    expected = run_sql(data_dir, query)
    assert result.schema.names == expected.schema.names
    assert_same_rows(result, expected)
