"""Typed scans of the CSV inputs that quarantine records with too many fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lanewatch.jobs import job
from lanewatch.runtime import materialize_to_parquet
from lanewatch.sinks.warehouse import Warehouse
from lanewatch.sources import csv_files
from lanewatch.sources.tables import read_files


def _screened(
    records: DataFrame, warehouse: Warehouse, quarantine_table: str
) -> DataFrame:
    """Materialize the records so files are parsed only once, and quarantine overlong records."""
    parsed = materialize_to_parquet(
        records.withColumn("fields", when(col("overlong"), col("fields")))
    )
    warehouse.publish(quarantine_table, csv_files.get_overlong_records(parsed))
    return parsed


@job
def state_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read lane state files with mixed encodings and schemas into one typed table."""
    records = csv_files.parse_state_records(read_files(spark, data_dir, "state_files"))
    parsed = _screened(records, Warehouse(spark, output), "state_files_quarantine")
    return csv_files.state_rows(parsed)


@job
def report_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the dashboard's 19-column extract into a typed table."""
    records = csv_files.parse_extract_records(
        read_files(spark, data_dir, "report_files")
    )
    parsed = _screened(records, Warehouse(spark, output), "report_files_quarantine")
    return csv_files.build_extract_rows(parsed)
