"""Streaming versions of the history load and the production job.

Both run the batch job on each micro-batch. Its pull log already makes replays idempotent.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanewatch.jobs import job
from lanewatch.plans.intake import load_history, stored_history
from lanewatch.plans.refresh import FeedRefresh
from lanewatch.runtime import repartition_if_small
from lanewatch.schemas import PULLS
from lanewatch.sinks.warehouse import Warehouse
from lanewatch.sources.tables import is_raw_file_folder, read_folder
from lanewatch.streaming.runner import BATCH_BYTES, batched_reader, start, stream_table

# Soft limit on the bytes of XML per Arrow batch sent to a Python worker. Documents are never split.
WORKER_BATCH_BYTES = 4 * 2**20


def stream_pulls(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream incoming pulls from Parquet files or from one raw XML file per pull."""
    if is_raw_file_folder(spark, data_dir, "feed_pulls"):
        return read_folder(
            batched_reader(spark, batch_bytes), f"{data_dir}/feed_pulls", PULLS
        )
    return stream_table(spark, data_dir, "feed_pulls", PULLS, batch_bytes)


def _prepare_batch(batch_df: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and repartition a small micro-batch to use all cores.

    A streaming query runs in a cloned session, so the caller's configuration is unaffected.
    """
    batch_df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", WORKER_BATCH_BYTES
    )
    return repartition_if_small(batch_df)


def start_history_load(
    pulls_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    parse_midnight: bool = False,
) -> StreamingQuery:
    """Append each accepted pull to history exactly once, even if late, and quarantine the rest."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_history(_prepare_batch(batch_df), warehouse, parse_midnight=parse_midnight)

    return start(pulls_df, warehouse, "history", process_batch, every)


def start_refresh(
    pulls_df: DataFrame, refresh: FeedRefresh, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates history, groups and lanes. Late pulls never overwrite newer state.

    Pulls must arrive in ``pull_id`` order.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        replace(refresh, skip_stale=True).run(_prepare_batch(batch_df))

    return start(pulls_df, refresh.warehouse, "refresh", process_batch, every)


@job
def follow_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    parse_midnight: bool = False,
) -> DataFrame:
    """Stream incoming documents into the history table."""
    warehouse = Warehouse(spark, output)
    pulls_df = stream_pulls(spark, data_dir, batch_bytes)
    start_history_load(pulls_df, warehouse, every, parse_midnight).awaitTermination()
    return stored_history(warehouse)


@job
def follow_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    parse_midnight: bool = False,
) -> DataFrame:
    """Stream incoming documents through the production job."""
    refresh = FeedRefresh.from_tables(
        spark, data_dir, output, parse_midnight=parse_midnight
    )
    start_refresh(
        stream_pulls(spark, data_dir, batch_bytes), refresh, every
    ).awaitTermination()
    return refresh.lanes_with_group_names()
