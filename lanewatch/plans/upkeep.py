"""Maintenance jobs for an output location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanewatch.jobs import job
from lanewatch.sinks.warehouse import Warehouse


@job
def merge_small_files(spark: SparkSession, output: str) -> DataFrame:
    """Compact small files from hourly appends. Returns per-table folder counts before and after."""
    with Warehouse(spark, output).transaction() as transaction:
        counts_before = transaction.folder_counts()
        for table in counts_before:
            transaction.consolidate(table)
    counts = [
        (table, counts_before[table], count_after)
        for table, count_after in transaction.folder_counts().items()
    ]
    return spark.createDataFrame(
        counts, "table string, folders_before int, folders_after int"
    )


@job
def locate_export(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Return the directory of the current version of an export, such as ``history_csv``."""
    export_dir = Warehouse(spark, output).latest().export_folder(name)
    return (
        spark.range(1).select(lit(export_dir).cast("string").alias("folder")).dropna()
    )
