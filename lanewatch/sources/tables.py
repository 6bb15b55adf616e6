"""Readers for input tables stored at ``<data_dir>/<name>.parquet``, as a file or a directory.

A table with one file per row may instead be a directory of raw files, ``<data_dir>/<name>/``.
``data_dir`` may also be another job's output location, in which case its committed tables are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, pmod, shiftleft, unix_millis, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lanewatch import schemas
from lanewatch.filesystem import HadoopDirectory
from lanewatch.functions.delimited import decode
from lanewatch.functions.file_names import parse_pull_timestamp
from lanewatch.runtime import repartition_if_small, scan_parquet
from lanewatch.sinks.warehouse import Warehouse

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. State tables are read without a schema to preserve extra columns."""
    if not HadoopDirectory(spark, data_dir).has(f"{name}.parquet"):
        snapshot = Warehouse(spark, data_dir).latest()
        if snapshot.has(name):
            return snapshot.read(name).select(*(schema.names if schema else "*"))
    return scan_parquet(spark, name, [f"{data_dir}/{name}.parquet"], schema)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether :func:`read_table` would find the table."""
    parquet_exists = HadoopDirectory(spark, data_dir).has(f"{name}.parquet")
    return parquet_exists or Warehouse(spark, data_dir).latest().has(name)


def is_raw_file_folder(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table is stored as a directory of raw files rather than as Parquet."""
    folder = HadoopDirectory(spark, data_dir)
    return not folder.has(f"{name}.parquet") and folder.has(name)


def read_folder(
    reader: DataFrameReader | DataStreamReader, folder: str, schema: StructType
) -> DataFrame:
    """Read ``folder`` recursively into one row per file, using a pulls or files schema.

    The pull timestamp is parsed from the file name, falling back to the arrival time (the file's
    modification time). ``pull_id`` is the arrival time followed by a hash of the path, so ids
    increase in arrival order. Pulls also get a ``file_id``, which is stable when a file with a
    timestamped name is touched or copied in again.
    """
    snapshot_ts = coalesce(parse_pull_timestamp("path"), "modificationTime")
    path_hash = xxhash64("path")
    is_pulls_schema = "pull_id" in schema.names
    columns = {
        "file_id": xxhash64("path", snapshot_ts) if is_pulls_schema else path_hash,
        "file_name": col("path"),
        "content": col("content"),
        "pull_id": shiftleft(unix_millis("modificationTime"), 21)
        + pmod(path_hash, 2**21),
        "snapshot_ts": snapshot_ts,
        "payload": decode("content"),
    }
    files_df = reader.load(
        str(folder), "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    column_names = schema.names + ["file_id"] * is_pulls_schema
    return files_df.select(*(columns[name].alias(name) for name in column_names))


def read_files(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType = schemas.BINARY_FILES,
) -> DataFrame:
    """Read a table with one file per row, ready for parsing."""
    if is_raw_file_folder(spark, data_dir, name):
        return read_folder(spark.read, f"{data_dir}/{name}", schema)
    return repartition_if_small(read_table(spark, data_dir, name, schema))


def read_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched XML documents."""
    return read_files(spark, data_dir, "feed_pulls", schemas.PULLS)


def read_port_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pulls that were delivered as nested records."""
    return read_table(spark, data_dir, "port_records", schemas.PORT_RECORDS)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations appended by earlier runs."""
    return read_table(spark, data_dir, "lane_history", schemas.HISTORY)


def read_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the port list."""
    return read_table(spark, data_dir, "ports", schemas.PORTS)
