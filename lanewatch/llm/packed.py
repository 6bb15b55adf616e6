"""Shuffle large numbers of small records in packed blocks to avoid Spark's per-row overhead.

Records are the columns of an integer matrix. The first row is a key whose low 32 bits are random;
all other values should have small deltas between consecutive records. The records for each bucket
are packed into a block and shuffled as a single row, at about five bytes per record.

The bucket count grows with the corpus but the data per map task does not, so blocks would shrink to
single records. Each map task is therefore limited to ``MAX_ADDRESSES`` shuffle keys. Above that
limit, buckets share a key, and an intermediate shuffle stage merges the blocks from many map tasks
and repacks them by destination bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lanewatch.llm.arrays import find_equal_runs

PACKED_BLOCK_SCHEMA = "bucket int, count long, packed binary"

MAX_ADDRESSES = 2**13

# Cap the task count because Spark tracks a shuffle block for every pair of map and reduce tasks.
MAX_TASKS = 2**15

_MAX_BUFFERED_RECORDS = 2**20

BucketReducer = Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]]


def _pack(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Store the random key bits raw and compress the rest as byte-shuffled zigzag deltas."""
    compressible = records.copy()
    compressible[0] >>= 32
    deltas = np.diff(compressible, prepend=0)
    zigzag = np.ascontiguousarray((deltas << 1) ^ (deltas >> 63))
    byte_planes = zigzag.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return records[0].astype(np.uint32).tobytes() + compressor.compress(
        byte_planes.tobytes()
    )


def _unpack(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[4 * count :]), np.uint8)
    zigzag = (
        byte_planes.reshape(-1, 8, count)
        .transpose(0, 2, 1)
        .copy()
        .view(np.uint64)[:, :, 0]
    )
    records = np.cumsum(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64), axis=1
    )
    records[0] = records[0] << 32 | np.frombuffer(packed, np.uint32, count)
    return records


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_BLOCK_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    records, buckets = records.take(order, axis=1), buckets[order].astype(np.int32)
    starts, counts = find_equal_runs(buckets)
    compressor = zstandard.ZstdCompressor(level=1)
    packed = [
        _pack(records[:, start : start + count], compressor)
        for start, count in zip(starts, counts)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "count": counts,
            "packed": pa.array(packed, pa.binary()),
        }
    )


def relay(
    parts: Iterator[np.ndarray], room: int = _MAX_BUFFERED_RECORDS
) -> Iterator[pa.RecordBatch]:
    """Repack records by the bucket ID in the last row, flushing once ``room`` are buffered."""

    def pack_buffer() -> pa.RecordBatch:
        records = np.hstack(buffer)
        return pack_by_bucket(records[:-1], records[-1])

    buffer, n_buffered = [], 0
    for records in parts:
        buffer.append(records)
        n_buffered += records.shape[1]
        if n_buffered >= room:
            yield pack_buffer()
            buffer, n_buffered = [], 0
    if buffer:
        yield pack_buffer()


def _shuffle_and_reduce(
    blocks: DataFrame, n_keys: int, reducer: BucketReducer, output_schema: str
) -> DataFrame:
    def unpack_and_reduce(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from reducer(
            _unpack(packed.as_py(), count.as_py())
            for batch in batches
            for packed, count in zip(batch["packed"], batch["count"])
        )

    partitioned = blocks.repartitionById(min(n_keys, MAX_TASKS), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(unpack_and_reduce, output_schema)


@dataclass(frozen=True)
class BucketRouter:
    """Route records to ``buckets`` buckets, with ``span`` adjacent buckets per shuffle key."""

    buckets: int
    span: int

    @classmethod
    def to(cls, buckets: int) -> BucketRouter:
        return cls(buckets, math.ceil(buckets / MAX_ADDRESSES))

    def send(self, records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
        """Build the ``PACKED_BLOCK_SCHEMA`` rows that route each record to its ``bucket``."""
        if self.span > 1:
            records = np.vstack([records, bucket.astype(np.int64)])
        return pack_by_bucket(records, bucket // self.span)

    def deliver(
        self, blocks: DataFrame, reducer: BucketReducer, output_schema: str
    ) -> DataFrame:
        """Call ``reducer`` once per bucket with an iterator over that bucket's unpacked blocks."""
        if self.span > 1:
            blocks = _shuffle_and_reduce(
                blocks, math.ceil(self.buckets / self.span), relay, PACKED_BLOCK_SCHEMA
            )
        return _shuffle_and_reduce(blocks, self.buckets, reducer, output_schema)
