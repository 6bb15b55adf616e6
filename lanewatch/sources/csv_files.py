"""Typed readers for CSV files with varying encodings, line endings and columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
)

from lanewatch.functions.clock import is_valid_time
from lanewatch.functions.delimited import (
    decode,
    detect_encoding,
    split_fields,
    split_records,
    unquote,
)
from lanewatch.functions.numbers import identifier, whole_number
from lanewatch.functions.text import empty_to_null
from lanewatch.schemas import COUNT_COLUMNS, LEGACY_LANES, OBSERVATION_COLUMNS, PORTS

ColumnParser = Callable[[Column], Column]


def _split_fields(record: Column) -> Column:
    unquoted = transform(split_fields(record), unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def parse_csv_records(
    files_df: DataFrame, columns: Sequence[str], by_header: bool = True
) -> DataFrame:
    """Parse CSV files into one row per record after the header, with ``columns`` as strings.

    Columns are matched against each file's header, or by position if ``by_header`` is false.
    Empty fields, missing trailing fields and missing columns are null. ``fields`` holds the full
    record, and ``overlong`` flags records with more fields than the file has columns.
    """
    column_names = array(*map(lit, columns))
    records = transform(F.slice("_records", 2, size("_records")), _split_fields)
    return (
        files_df.select(
            "file_id",
            "file_name",
            detect_encoding("content").alias("encoding"),
            split_records(decode("content")).alias("_records"),
        )
        .withColumn(
            "_header", _split_fields(get("_records", 0)) if by_header else column_names
        )
        .withColumns(
            {
                "_width": size("_header"),
                "_places": transform(
                    column_names, lambda name: array_position("_header", name) - 1
                ),
            }
        )
        .select("*", posexplode(records).alias("record_pos", "fields"))
        .select(
            "file_id",
            "file_name",
            "encoding",
            "record_pos",
            "fields",
            (size("fields") > col("_width")).alias("overlong"),
            *(
                empty_to_null(get("fields", col("_places")[index].cast("int"))).alias(
                    name
                )
                for index, name in enumerate(columns)
            ),
        )
    )


def get_overlong_records(records_df: DataFrame) -> DataFrame:
    """Return quarantine rows for the :func:`parse_csv_records` records with too many fields."""
    return records_df.filter("overlong").select(
        "file_id", "file_name", "record_pos", lit("overlong").alias("reason"), "fields"
    )


def _cast_valid_records(
    records_df: DataFrame, parsers: Mapping[str, ColumnParser]
) -> DataFrame:
    typed_cols = {name: parse(col(name)) for name, parse in parsers.items()}
    return records_df.filter(~col("overlong")).withColumns(typed_cols)


def parse_port_list_records(files_df: DataFrame) -> DataFrame:
    """Parse port list files into records."""
    return parse_csv_records(files_df, PORTS.names)


def build_port_list(records_df: DataFrame) -> DataFrame:
    """Return the valid ports from :func:`parse_port_list_records` that have an integer id."""
    return (
        _cast_valid_records(records_df, {"id": identifier})
        .filter(col("id").isNotNull())
        .select(*PORTS.names)
    )


def parse_state_records(files_df: DataFrame) -> DataFrame:
    """Parse lane state files into records."""
    return parse_csv_records(files_df, LEGACY_LANES.names)


def state_rows(records_df: DataFrame) -> DataFrame:
    """Cast valid state records to the legacy lanes schema, keeping the file id and encoding."""
    parsers = {"id": identifier, "port_id": identifier} | dict.fromkeys(
        COUNT_COLUMNS, whole_number
    )
    return _cast_valid_records(records_df, parsers).select(
        "file_id", "encoding", *LEGACY_LANES.names
    )


def parse_extract_records(files_df: DataFrame) -> DataFrame:
    """Parse the dashboard extract, mapping fields to the observation columns by position."""
    return parse_csv_records(files_df, OBSERVATION_COLUMNS, by_header=False)


def cast_to_dashboard_types(df: DataFrame) -> DataFrame:
    """Cast the extract's numeric columns and validate its times. Invalid values become null."""
    numeric_cols = {
        name: whole_number(name)
        for name in ("port_number", "lanes_open", "delay_minutes")
    }
    time_cols = {
        name: when(is_valid_time(name), col(name)) for name in ("time", "time_mdt")
    }
    return df.withColumns(numeric_cols | time_cols)


def build_extract_rows(records_df: DataFrame) -> DataFrame:
    """Cast :func:`parse_extract_records` output to dashboard types, dropping overlong records."""
    typed_df = cast_to_dashboard_types(records_df.filter(~col("overlong")))
    return typed_df.select("file_id", *OBSERVATION_COLUMNS)
