"""Helpers for Python code in Spark tasks: size-bounded batches and per-worker model caching."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use roughly 50 times as much memory as the input text.
SLICE_BYTES = 2**20


def slice_by_weight(
    weights: np.ndarray, max_weight: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield contiguous row slices with a total weight of at most ``max_weight``.

    A row that exceeds the limit gets its own slice.
    """
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        cutoff = cumulative_weights[start] - weights[start] + max_weight
        stop = max(start + 1, int(np.searchsorted(cumulative_weights, cutoff, "right")))
        yield slice(start, stop)
        start = stop


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def release_memory() -> None:
    """Return freed memory to the OS so that reused workers do not hold it between tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of strings or lists."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slice_by_weight(value_lengths(values)):
                yield func(values[chunk])
            del values
        release_memory()

    return arrow_udf(run, return_type)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to record batch slices containing at most ``max_bytes`` of ``text``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(value_lengths(batch["text"]), max_bytes):
                yield func(batch[chunk])
            del batch
        release_memory()

    return df.mapInArrow(run, schema)


def broadcast_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *data: object
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter that caches ``factory(*data)`` per worker process.

    The caller must ensure that ``data`` is small enough to broadcast.
    """
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create
