"""Maintain each lane's latest known values from port records that may arrive out of order.

The table has one row per crossing. Each value is stored in a struct prefixed with its source
record's sort key, so the upsert is a simple ``max``. A late record can fill in a missing value but
never overwrites a newer one, and neither duplicates nor batch boundaries affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from lanewatch.functions.aggregates import positioned
from lanewatch.functions.numbers import whole_number
from lanewatch.functions.text import has_text
from lanewatch.jobs import job
from lanewatch.schemas import BLOCK_FIELDS, PORT_RECORDS, RECORD_ORDER, LANE_SLOTS
from lanewatch.sinks.warehouse import Transaction, Warehouse
from lanewatch.streaming.runner import BATCH_BYTES, start_exactly_once, stream_table

LANE_VALUES = "lane_values"


def _upsert_lane_values(transaction: Transaction, records: DataFrame) -> None:
    state_cols = {"last_seen": col("snapshot_ts")}
    for index, slot in enumerate(LANE_SLOTS):
        for field in BLOCK_FIELDS:
            state_cols[f"{field}_{index}"] = positioned(slot.path(field), RECORD_ORDER)
    candidates_df = records.filter(has_text("port_number")).select(
        "port_number", *(column.alias(name) for name, column in state_cols.items())
    )
    if transaction.has(LANE_VALUES):
        candidates_df = candidates_df.unionByName(transaction.read(LANE_VALUES))
    latest_df = candidates_df.groupBy("port_number").agg(
        *(F.max(name).alias(name) for name in state_cols)
    )
    transaction.replace(LANE_VALUES, latest_df)


def start_lane_values(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts a stream of port records into the lane values table."""
    return start_exactly_once(
        records, warehouse, LANE_VALUES, _upsert_lane_values, every
    )


def read_current_lane_values(warehouse: Warehouse) -> DataFrame:
    """Read the lane values table, unpivoted to one row per lane with counts cast to integers."""
    lane_structs = [
        struct(
            lit(slot.lane_type).alias("lane_type"),
            lit(slot.lane_subtype).alias("lane_subtype"),
            *(col(f"{field}_{index}.value").alias(field) for field in BLOCK_FIELDS),
        )
        for index, slot in enumerate(LANE_SLOTS)
    ]
    return (
        warehouse.read(LANE_VALUES)
        .select("port_number", inline(array(*lane_structs)), "last_seen")
        .withColumns(
            {name: whole_number(name) for name in ("delay_minutes", "lanes_open")}
        )
    )


@job
def follow_lane_values(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream port records into a table of every lane's latest known readings."""
    warehouse = Warehouse(spark, output)
    records_df = stream_table(
        spark, data_dir, "port_records", PORT_RECORDS, batch_bytes
    )
    start_lane_values(records_df, warehouse, every).awaitTermination()
    return read_current_lane_values(warehouse)
