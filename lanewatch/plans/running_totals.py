"""Incremental aggregates that merge new and late-arriving rows without rescanning the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_from_unix_date, pmod

from lanewatch.functions.clock import parse_date
from lanewatch.jobs import job
from lanewatch.operators.normalize import to_observations
from lanewatch.operators.reshape import with_pull_slots
from lanewatch.reports.dashboard import SUMMARY_KEY, hourly_summary
from lanewatch.runtime import checkpoint
from lanewatch.sinks.warehouse import Transaction, Warehouse, collect_distinct_days
from lanewatch.sources.tables import read_history, read_port_records

HOURLY_SUMMARY = "hourly_summary"

# Partition column for tables that are updated incrementally by day.
DAY_COLUMN = "day"

_NUM_FALLBACK_PARTITIONS = 64


def to_partition_date(date_column: str) -> Column:
    """Parse the partition date, hashing unparseable values to fallback dates in early 1970.

    With a single fallback partition, each new invalid date would force a rescan of all earlier ones.
    """
    fallback_date = date_from_unix_date(
        pmod(F.hash(date_column), _NUM_FALLBACK_PARTITIONS)
    )
    return coalesce(parse_date(date_column), fallback_date)


def upsert_totals(
    transaction: Transaction,
    table: str,
    totals: DataFrame,
    key_columns: Sequence[str],
    day: Column,
) -> None:
    """Upsert ``totals``, adding each non-key column to its stored value and ignoring nulls.

    The table is partitioned by ``day``, an expression over ``key_columns``. Only the partitions
    present in ``totals`` are read and rewritten, so the cost does not grow with the table's age.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in totals.columns if name not in key_columns
    ]
    totals, affected_days = totals.withColumn(DAY_COLUMN, day), set()
    if transaction.has(table):
        totals = checkpoint(totals)
        affected_days = collect_distinct_days(totals, DAY_COLUMN)
        totals = (
            totals.unionByName(transaction.read(table, affected_days))
            .groupBy(*key_columns, DAY_COLUMN)
            .agg(*sum_exprs)
        )
    transaction.replace_days(
        table, totals.hint("rebalance", DAY_COLUMN), DAY_COLUMN, affected_days
    )


def merge_into_summary(
    warehouse: Warehouse, instalment: str, observations: DataFrame
) -> None:
    """Idempotently merge a batch of observations into the stored hourly summary.

    The batch id ``instalment`` is committed with the totals, so resubmitting a batch is a no-op.
    """
    marker_key = f"{HOURLY_SUMMARY}/{instalment}"
    with warehouse.transaction() as transaction:
        if transaction.mark(marker_key) is None:
            totals = hourly_summary(observations)
            upsert_totals(
                transaction,
                HOURLY_SUMMARY,
                totals,
                SUMMARY_KEY,
                to_partition_date("date"),
            )
            transaction.set_mark(marker_key, 1)


def read_hourly_summary(warehouse: Warehouse) -> DataFrame:
    """Read the hourly summary of all batches merged so far."""
    return warehouse.read(HOURLY_SUMMARY).drop(DAY_COLUMN)


@job
def update_hourly_summary(
    spark: SparkSession, data_dir: str, instalment: str, output: str | None = None
) -> DataFrame:
    """Merge port records into the stored hourly summary, using ``instalment`` as the batch id.

    The first run on an output location bootstraps the summary from the history.
    """
    warehouse = Warehouse(spark, output)
    if not warehouse.latest().has(HOURLY_SUMMARY):
        merge_into_summary(warehouse, "history", read_history(spark, data_dir))
    records = with_pull_slots(read_port_records(spark, data_dir))
    merge_into_summary(warehouse, f"records/{instalment}", to_observations(records))
    return read_hourly_summary(warehouse)
