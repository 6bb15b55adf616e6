"""Start streaming queries whose checkpoints are stored alongside their output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from lanewatch.filesystem import HadoopDirectory
from lanewatch.sinks.warehouse import Transaction, Warehouse

_CHECKPOINT_FOLDER = "_streams"

# On-disk size limit for the files in one micro-batch. Progress is checkpointed after each batch.
BATCH_BYTES = 2**30


def batched_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a reader that streams files in arrival order, up to ``batch_bytes`` or one larger file per batch."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read the directory ``<data_dir>/<table_name>.parquet`` as a streaming DataFrame."""
    return (
        batched_reader(spark, batch_bytes)
        .schema(schema)
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, resuming from the last checkpoint.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes
    all available files and stops. After a crash, the last batch may be replayed.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/{_CHECKPOINT_FOLDER}/{name}")
        .trigger(**trigger)
        .start()
    )


def start_exactly_once(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Like :func:`start`, but commit each batch with its ID so that replays are idempotent.

    Batch IDs are only meaningful with their checkpoint, so the query refuses to start if the
    checkpoint is missing while its table still exists.
    """
    marker_key = f"{_CHECKPOINT_FOLDER}/{name}"
    has_checkpoint = HadoopDirectory(stream.sparkSession, warehouse.root).has(
        f"{_CHECKPOINT_FOLDER}/{name}"
    )
    if warehouse.latest().mark(marker_key) is not None and not has_checkpoint:
        raise RuntimeError(
            f"The saved progress of {name} is missing from {warehouse.root}."
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            if transaction.mark(marker_key) != batch_id:
                apply_batch(transaction, batch)
                transaction.set_mark(marker_key, batch_id)

    return start(stream, warehouse, name, process_batch, every)
