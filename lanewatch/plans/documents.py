"""Jobs that validate, extract, recover and archive raw feed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    length,
    lit,
    posexplode,
    sha2,
)
from pyspark.sql.types import StructType

from lanewatch.functions.file_names import format_pull_file_name
from lanewatch.functions.text import empty_to_null
from lanewatch.jobs import job
from lanewatch.plans.intake import DAY, identity_of, ids_of, only_these, pull_day
from lanewatch.runtime import cached, run_concurrently
from lanewatch.schemas import PORT, TEXT_FILES
from lanewatch.sinks.warehouse import Snapshot, Warehouse, collect_distinct_days
from lanewatch.sources.feed import (
    parse_pulls,
    get_rejected_pulls,
    recover_port_fragments,
)
from lanewatch.sources.rss import parse_archive_items, archive_lanes
from lanewatch.sources.tables import read_files, read_pulls

RAW_PULLS = "raw_pulls"

_PASSENGER_LANE = "passenger_vehicle_lanes.standard_lanes"

# Maps each passenger summary column to its source field path.
PASSENGER_SUMMARY = {
    "port_number": "port_number",
    "port_name": "port_name",
    "crossing_name": "crossing_name",
    "hours": "hours",
    "date": "date",
    "port_status": "port_status",
    "passenger_status": f"{_PASSENGER_LANE}.operational_status",
    "passenger_delay": f"{_PASSENGER_LANE}.delay_minutes",
    "passenger_lanes_open": f"{_PASSENGER_LANE}.lanes_open",
}


def _publish_with_quarantine(
    warehouse: Warehouse, table: str, df: DataFrame, rejected: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Atomically overwrite ``table`` and ``<table>_quarantine``, then read both back."""
    with warehouse.transaction() as transaction:
        run_concurrently(
            df.sparkSession,
            lambda: transaction.replace(table, df),
            lambda: transaction.replace(f"{table}_quarantine", rejected),
        )
    return transaction.read(table), transaction.read(f"{table}_quarantine")


def summarize_pull_statuses(parsed: DataFrame) -> DataFrame:
    """Return the status, port count and duplicate port number count of each parsed pull."""
    port_numbers = F.filter("ports.port_number", lambda number: number != "")
    counts = {
        "port_count": array_size("ports"),
        "repeated_ports": array_size(port_numbers)
        - array_size(array_distinct(port_numbers)),
    }
    counts_or_zero = (
        coalesce(count, lit(0)).alias(name) for name, count in counts.items()
    )
    return parsed.select("pull_id", "snapshot_ts", "status", *counts_or_zero)


def filter_unarchived_pulls(pulls: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return unarchived pulls by anti-joining on id against only the matching day partitions."""
    if not snapshot.has(RAW_PULLS):
        return pulls
    join_key = identity_of(pulls)
    archived = snapshot.read(
        RAW_PULLS, collect_distinct_days(pulls, pull_day())
    ).select(join_key)
    return only_these(pulls, ids_of(pulls).join(archived, join_key, "left_anti"))


def archive_pulls(pulls: DataFrame, warehouse: Warehouse) -> None:
    """Append unarchived payloads as binary, partitioned by day and keyed by ``pull_id``.

    Using Parquet instead of one file per pull keeps the archive compact and quick to list.
    """
    with warehouse.transaction() as transaction:
        new_pulls = filter_unarchived_pulls(pulls, transaction).filter(
            col("payload").isNotNull()
        )
        archive_rows = new_pulls.select(
            *ids_of(pulls).columns,
            "snapshot_ts",
            format_pull_file_name("snapshot_ts").alias("archive_name"),
            col("payload").cast("binary").alias("content"),
            pull_day(),
        )
        transaction.append(RAW_PULLS, archive_rows, by_day=DAY)


@job
def feed_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate fetched documents and quarantine invalid ones with a rejection reason."""
    port_number_schema = StructType([PORT["port_number"]])
    with cached(parse_pulls(read_pulls(spark, data_dir), port_number_schema)) as parsed:
        statuses, _ = _publish_with_quarantine(
            Warehouse(spark, output),
            "validation",
            summarize_pull_statuses(parsed),
            get_rejected_pulls(parsed),
        )
    return statuses


@job
def passenger_summary_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract each crossing's standard passenger lane directly from the raw documents.

    Unlike the refresh jobs, this job uses the first occurrence of a duplicate tag.
    """
    required_fields = {path.partition(".")[0] for path in PASSENGER_SUMMARY.values()}
    schema = StructType([field for field in PORT if field.name in required_fields])
    columns = [
        empty_to_null(f"port.{path}").alias(name)
        for name, path in PASSENGER_SUMMARY.items()
    ]
    with cached(
        parse_pulls(read_pulls(spark, data_dir), schema, first_wins=True)
    ) as parsed:
        ports = parsed.select("pull_id", posexplode("ports").alias("port_pos", "port"))
        summary, _ = _publish_with_quarantine(
            Warehouse(spark, output),
            "passenger_summary",
            ports.select("pull_id", "port_pos", *columns),
            get_rejected_pulls(parsed),
        )
    return summary


@job
def salvage_port_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover valid port records from malformed documents and quarantine the corrupt ones.

    Recovered records are stored with all their fields. Returns one row per fragment.
    """
    is_valid = col("port").isNotNull()
    with cached(recover_port_fragments(read_pulls(spark, data_dir))) as fragments:
        recovered, corrupt = _publish_with_quarantine(
            Warehouse(spark, output),
            "salvaged_records",
            fragments.filter(is_valid).select("*", "port.*").drop("port"),
            fragments.filter(~is_valid).drop("port"),
        )
    field_paths = {name: name for name in ("port_number", "port_name", "crossing_name")}
    field_paths["passenger_delay"] = f"{_PASSENGER_LANE}.delay_minutes"
    return (
        recovered.withColumn("recovered", lit(True))
        .unionByName(
            corrupt.withColumn("recovered", lit(False)), allowMissingColumns=True
        )
        .select(
            "pull_id",
            "piece_pos",
            "recovered",
            *(empty_to_null(path).alias(name) for name, path in field_paths.items()),
            "piece",
        )
    )


@job
def archive_raw_pulls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive raw pulls unchanged and return a manifest computed from the archived data."""
    warehouse = Warehouse(spark, output)
    archive_pulls(read_pulls(spark, data_dir), warehouse)
    return warehouse.read(RAW_PULLS).select(
        "pull_id",
        "snapshot_ts",
        "archive_name",
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )


@job
def rss_archive_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load pulls archived in the legacy RSS format as one row per lane."""
    with cached(
        parse_archive_items(read_files(spark, data_dir, "rss_archive", TEXT_FILES))
    ) as items:
        rejected = items.filter(col("reason").isNotNull())
        lanes, _ = _publish_with_quarantine(
            Warehouse(spark, output), "archive_lanes", archive_lanes(items), rejected
        )
    return lanes
