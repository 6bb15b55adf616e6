"""Maintenance jobs for the history table.

Each job publishes a new version of ``lane_history`` to its output location, where reports read it
and later loads append to it. Jobs start from the history stored there, falling back to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lanewatch.functions.file_names import parse_pull_timestamp
from lanewatch.functions.numbers import parse_non_negative_int
from lanewatch.functions.text import (
    regexp_extract_or_null,
    normalize_text,
    strip,
    strip_to_null,
)
from lanewatch.jobs import job
from lanewatch.operators.conform import conform_to_schema
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.normalize import (
    local_midnight,
    repair_midnight,
    with_clock_columns,
)
from lanewatch.plans.intake import DAY, pull_day
from lanewatch.plans.intake import HISTORY as HISTORY_TABLE
from lanewatch.runtime import (
    cached,
    for_unsorted_write,
    estimate_num_partitions,
    materialize_to_parquet,
)
from lanewatch.schemas import HISTORY, LANE_KEY_COLUMNS, PULLS, STANDARD, TEXT_FILES
from lanewatch.sinks.csv_export import (
    EXTRACT_COMPRESSION,
    read_current_extract,
    publish_extract,
)
from lanewatch.sinks.warehouse import Snapshot, Warehouse, collect_distinct_days
from lanewatch.sources.rss import parse_archive_items, archive_lanes
from lanewatch.sources.tables import read_files, read_history, read_table

BACKFILLED_FILES = "backfilled_files"
BACKFILL_QUARANTINE = "backfill_quarantine"

# Matches a reading even if its counts are malformed, e.g. "69.0", "N/A", "5 min" or empty.
_READING_PATTERN = r"(?s)\A(At .*?) (\S*(?: min)?) min delay (.*) lane\(s\) open\z"


def _to_storage_schema(history: DataFrame) -> DataFrame:
    """Conform history to the storage schema, adding the day and a null ``pull_id`` if missing."""
    return conform_to_schema(history, StructType([PULLS["pull_id"], *HISTORY])).select(
        "*", pull_day()
    )


def _read_current_history(
    spark: SparkSession, data_dir: str, snapshot: Snapshot
) -> DataFrame:
    if snapshot.has(HISTORY_TABLE):
        return snapshot.read(HISTORY_TABLE)
    return _to_storage_schema(read_table(spark, data_dir, HISTORY_TABLE))


def compact_history_rows(history: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns except ``pull_id`` and cluster them by day.

    Both steps share one shuffle. Sorting by lane first improves shuffle compression, and range
    partitioning splits a skewed day or crossing across as many tasks as needed.
    """
    range_columns = (DAY, *LANE_KEY_COLUMNS, "snapshot_ts")
    other_columns = (name for name in HISTORY.names if name not in range_columns)
    dedup_window = Window.partitionBy(*range_columns, *other_columns).orderBy(
        asc_nulls_last("pull_id")
    )
    return (
        history.sortWithinPartitions(*LANE_KEY_COLUMNS, "snapshot_ts")
        .repartitionByRange(estimate_num_partitions(history), *range_columns)
        .withColumn("_copy", row_number().over(dedup_window))
        .filter(col("_copy") == 1)
        .drop("_copy")
    )


def rss_archive_to_observations(lanes: DataFrame, history: DataFrame) -> DataFrame:
    """Convert RSS archive lane rows to history rows, preserving malformed counts as raw text.

    The archive has no port numbers or borders, so each crossing gets the most frequent pair in
    ``history`` for its port and crossing name. A reading's status is derived from its delay.
    """
    join_key = {"port": strip("port_name"), "crossing": normalize_text("crossing_name")}
    most_frequent = F.min(
        struct((-col("count")).alias("rarity"), "port_number", "border")
    )
    port_lookup = (
        history.dropna(subset=["port_number", "port_name", "crossing_name"])
        .groupBy("port_name", "crossing_name", "port_number", "border")
        .count()
        .withColumns({**join_key, "border": strip("border")})
        .groupBy(*join_key, "port_number", "border")
        .agg(F.sum("count").alias("count"))
        .groupBy(*join_key)
        .agg(
            most_frequent["port_number"].alias("port_number"),
            most_frequent["border"].alias("border"),
        )
    )
    is_malformed_reading = col("status_text").rlike(_READING_PATTERN)
    reading_columns = {}
    for group_index, column in enumerate(
        ("update_time", "delay_minutes", "lanes_open"), start=1
    ):
        raw_value = strip_to_null(
            regexp_extract_or_null("status_text", _READING_PATTERN, group_index)
        )
        reading_columns[column] = coalesce(col(column).cast("string"), raw_value)
    delay = parse_non_negative_int("delay_minutes")
    status = when(delay > 0, "delay").when(delay == 0, "no delay")
    observations = lanes.withColumns(reading_columns).withColumns(
        {
            "port_pos": col("item_pos"),
            "operational_status": status.when(
                ~is_malformed_reading, col("status_text")
            ),
            "max_lanes": when(col("lane_subtype") == STANDARD, col("max_lanes")),
        }
    )
    return conform_to_schema(
        with_clock_columns(
            join_lookup(observations, port_lookup, join_key), local_midnight()
        ),
        HISTORY,
    )


@job
def rss_history_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the history from the RSS archive so that reports can cover the archived period.

    Processes each file once and returns the rows added by this run. Malformed files, malformed
    items and items from files with no pull timestamp in their name go to ``backfill_quarantine``.
    """
    files = read_files(spark, data_dir, "rss_archive", TEXT_FILES)
    reason = coalesce(
        "reason", when(parse_pull_timestamp("file_name").isNull(), "no_pull_time")
    )
    with Warehouse(spark, output).transaction() as transaction:
        history = _read_current_history(spark, data_dir, transaction)
        if not transaction.has(HISTORY_TABLE):
            transaction.replace(HISTORY_TABLE, for_unsorted_write(history), by_day=DAY)
        if transaction.has(BACKFILLED_FILES):
            processed_files = transaction.read(BACKFILLED_FILES)
            new_file_ids = files.select("file_id").join(
                processed_files, "file_id", "anti"
            )
            files = files.join(materialize_to_parquet(new_file_ids), "file_id", "semi")
        with cached(parse_archive_items(files).withColumn("reason", reason)) as items:
            added = materialize_to_parquet(
                rss_archive_to_observations(archive_lanes(items), history)
            )
            transaction.append(
                BACKFILL_QUARANTINE, items.filter(col("reason").isNotNull())
            )
        transaction.append(
            HISTORY_TABLE, _to_storage_schema(added).hint("rebalance", DAY), by_day=DAY
        )
        transaction.append(BACKFILLED_FILES, files.select("file_id"))
    return added


@job
def history_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and rewrite the history by day, returning daily row counts before and after."""
    with Warehouse(spark, output).transaction() as transaction:
        history = _read_current_history(spark, data_dir, transaction)
        transaction.replace(HISTORY_TABLE, compact_history_rows(history), by_day=DAY)
    counts_before = history.groupBy(DAY).agg(count("*").alias("rows_before"))
    count_exprs = count("*").alias("rows_after"), count_distinct("port_number").alias(
        "crossings"
    )
    return counts_before.join(
        transaction.read(HISTORY_TABLE).groupBy(DAY).agg(*count_exprs), DAY
    )


@job
def repair_midnight_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill in missing times for ``At Midnight`` readings and return the repaired rows.

    If the history already exists in the output location, only affected partitions are rewritten.
    """
    with Warehouse(spark, output).transaction() as transaction:
        history = _read_current_history(spark, data_dir, transaction)
        repaired = materialize_to_parquet(repair_midnight(history).filter("repaired"))
        affected_days = collect_distinct_days(repaired, DAY)
        if transaction.has(HISTORY_TABLE):
            history = transaction.read(HISTORY_TABLE, affected_days)
        rewritten = repair_midnight(history).drop("repaired")
        transaction.replace_days(
            HISTORY_TABLE, for_unsorted_write(rewritten), DAY, affected_days
        )
    return repaired.select(*HISTORY.names)


@job
def history_csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = EXTRACT_COMPRESSION,
) -> DataFrame:
    """Publish the history as the dashboard's CSV extract, and read it back.

    Dashboard reports read the current version when given ``output`` as their input.
    Set ``compression`` to ``none`` for consumers that do not support gzip.
    """
    warehouse = Warehouse(spark, output)
    publish_extract(read_history(spark, data_dir), warehouse, compression)
    return read_current_extract(spark, warehouse.root)
