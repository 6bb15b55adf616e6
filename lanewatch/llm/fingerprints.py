"""Group matching fingerprints across a corpus with roughly one fingerprint per word.

The fingerprints of each text slice are packed and shuffled to buckets, whose count scales with
the corpus size.

A fingerprint seen at least ``LARGE_GROUP_THRESHOLD`` times in one slice or bucket is a hot key,
flagged as ``crowded``. To limit skew, all but one of its records in a slice go to a salted bucket,
and a bucket that still overflows flushes its hot keys while reading. A hot key is therefore split
across several groups, each flagged as ``crowded``, and no task holds all of its records.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from lanewatch.llm.arrays import find_equal_runs, search_sorted_keys, splitmix64
from lanewatch.llm.packed import PACKED_BLOCK_SCHEMA, BucketRouter
from lanewatch.llm.tasks import map_slices

LARGE_GROUP_THRESHOLD = 32
FINGERPRINT_BITS = 57

_TEXT_BYTES_PER_SLICE = 2 * 2**20
_TEXT_BYTES_PER_BUCKET = 6 * 2**20
_MAX_BUFFERED_RECORDS = 3 * 2**19

# Row indices into the records matrix, which stores one record per column.
_FINGERPRINT, _DOC_ID, _VALUE, _CROWDED = range(4)


class FingerprintGroups:
    """Records with duplicate fingerprints, sorted by fingerprint, ``doc_ids`` and ``values``.

    For each record, ``first`` is the index of its group's first record, ``size`` is the group size,
    and ``crowded`` flags fingerprints with at least ``LARGE_GROUP_THRESHOLD`` records, in this
    group or elsewhere. Fingerprints are truncated hashes, so distinct hashes occasionally collide.
    """

    def __init__(self, records: np.ndarray) -> None:
        order = np.argsort(records[_FINGERPRINT])
        _, sizes = find_equal_runs(records[_FINGERPRINT, order])
        records = records[
            :, order[np.repeat(sizes > 1, sizes) | (records[_CROWDED, order] > 0)]
        ]
        records = records[:, np.lexsort(records[[_VALUE, _DOC_ID, _FINGERPRINT]])]
        self.fingerprints, self.doc_ids, self.values, hot_flags = np.ascontiguousarray(
            records
        )
        starts, sizes = find_equal_runs(self.fingerprints)
        self.first = np.repeat(starts, sizes)
        self.size = np.repeat(sizes, sizes)
        self.crowded = self.any(hot_flags > 0) | (self.size >= LARGE_GROUP_THRESHOLD)

    def any(self, marks: np.ndarray) -> np.ndarray:
        """Return, for each record, whether ``marks`` is true for any record in its group."""
        return np.bincount(self.first[marks], minlength=len(marks))[self.first] > 0


def _mark_large_groups(records: np.ndarray) -> np.ndarray:
    """Flag hot-key records in place and return a mask selecting all but the first for each key."""
    sorted_keys = np.sort(records[_FINGERPRINT])
    shifted_keys = sorted_keys[LARGE_GROUP_THRESHOLD - 1 :]
    hot_keys = np.unique(shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]])
    if not len(hot_keys):
        return np.zeros(len(sorted_keys), bool)
    key_indices, hot_mask = search_sorted_keys(hot_keys, records[_FINGERPRINT])
    hot_indices = np.flatnonzero(hot_mask)
    records[_CROWDED, hot_indices] = 1
    hot_mask[hot_indices[np.unique(key_indices[hot_indices], return_index=True)[1]]] = (
        False
    )
    return hot_mask


def _partition_fingerprints(
    hashes: np.ndarray, doc_ids: np.ndarray, values: np.ndarray, router: BucketRouter
) -> pa.RecordBatch:
    bucket_ids = ((hashes >> 32) * router.buckets >> 32).astype(np.int64)
    fingerprints = bucket_ids << 32 | hashes.astype(np.uint32)
    records = np.stack([fingerprints, doc_ids, values, np.zeros_like(bucket_ids)])
    salt = int(splitmix64(doc_ids[:1].astype(np.uint64)).sum()) % router.buckets
    salt_mask = _mark_large_groups(records)
    bucket_ids[salt_mask] = (bucket_ids[salt_mask] + salt) % router.buckets
    return router.send(records, bucket_ids)


def group_by_fingerprint(
    blocks: Iterator[np.ndarray], room: int = _MAX_BUFFERED_RECORDS
) -> Iterator[FingerprintGroups]:
    """Group one bucket's records, flushing hot keys whenever over ``room`` new records are read."""
    buffer, n_since_flush = [], 0
    for records in blocks:
        buffer.append(records)
        n_since_flush += records.shape[1]
        if n_since_flush > room:
            records = np.hstack(buffer)
            flush_mask = _mark_large_groups(records)
            buffer = [records[:, ~flush_mask]]
            n_since_flush = 0
            yield FingerprintGroups(records[:, flush_mask])
    buffer = np.hstack(buffer)
    yield FingerprintGroups(buffer)


def build_router(texts: DataFrame) -> BucketRouter:
    """Build a router with about a million words per bucket and at least one bucket per core."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET), n_cores)
    return BucketRouter.to(min(n_buckets, 2 ** (FINGERPRINT_BITS - 32)))


def match_fingerprints(
    texts: DataFrame,
    router: BucketRouter,
    fingerprint_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
    reduce_fn: Callable[[FingerprintGroups], pa.RecordBatch],
    output_schema: str,
) -> DataFrame:
    """Group the matching fingerprints in ``texts`` and apply ``reduce_fn`` to produce output rows.

    ``fingerprint_fn`` takes an array of texts and returns 64-bit hashes, the index of each hash's
    source text, and an integer payload for each hash.
    """

    def partition_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, text_indices, values = fingerprint_fn(batch["text"])
        return _partition_fingerprints(
            hashes, batch["doc_id"].to_numpy()[text_indices], values, router
        )

    # Hot-key detection depends on slice boundaries, so sort to keep them stable across task retries.
    packed_blocks = map_slices(
        texts.sortWithinPartitions("doc_id"),
        partition_batch,
        PACKED_BLOCK_SCHEMA,
        _TEXT_BYTES_PER_SLICE,
    )
    return router.deliver(
        packed_blocks,
        lambda blocks: map(reduce_fn, group_by_fingerprint(blocks)),
        output_schema,
    )
