"""Exact top-k inner-product search by distributed histogram selection.

Each pass scores every vector against a block of queries and aggregates a per-query histogram of the
scores in the current search range. The range narrows to the bin containing the kth score until one
value remains. If more rows tie on that score than there are remaining slots, the same selection
runs on their ids. A final pass emits exactly the top k rows. The full set of scores is never
materialized or shuffled, regardless of the number of ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from lanewatch.jobs import job
from lanewatch.llm.arrays import find_equal_runs
from lanewatch.llm.corpus import collect_in_blocks, deduplicate_by_key
from lanewatch.llm.tasks import broadcast_per_worker, value_lengths, slice_by_weight
from lanewatch.runtime import (
    new_scratch_path,
    repartition_if_small,
    materialize_to_parquet,
)
from lanewatch.sources.tables import read_table

_BIN_BITS = 10
_MAX_SCORES_PER_TILE = 2**19
_INT64_INFO = np.iinfo(np.int64)
_TOP_K_SCHEMA = "query_id long, vec_id long, score long"


def _to_ordered_uint64(values: np.ndarray) -> np.ndarray:
    """Map int64 values to uint64, preserving order, so their differences cannot overflow."""
    return values.astype(np.int64, copy=False).view(np.uint64) ^ np.uint64(2**63)


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector or ``min_width`` if larger."""
    lengths = value_lengths(vectors)
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, falling back to integers where floats could exceed 2**53."""
    left = queries.astype(float)
    right = vectors.astype(float)
    scores = (left @ right.T).clip(-(2**53), 2**53).astype(np.int64)
    score_bounds = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    for query_idx, vector_idx in zip(*np.nonzero(score_bounds > 2**52)):
        exact_score = queries[query_idx].astype(object) @ vectors[vector_idx].astype(
            object
        )
        scores[query_idx, vector_idx] = min(
            max(exact_score, _INT64_INFO.min), _INT64_INFO.max
        )
    return scores


@dataclass(frozen=True)
class _ScoreTile:
    """Score matrix for a block of queries (rows) against a slice of vectors (columns)."""

    ids: np.ndarray
    scores: np.ndarray
    is_candidate: np.ndarray

    @property
    def id_keys(self) -> np.ndarray:
        """Tie-breaking keys that rank smaller ids higher."""
        return np.broadcast_to(~_to_ordered_uint64(self.ids), self.scores.shape)


class _QueryBlock:
    def __init__(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        self.ids, self.matrix = ids, matrix

    def tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_ScoreTile]:
        width = self.matrix.shape[1]
        for batch in batches:
            for chunk in slice_by_weight(
                value_lengths(batch["vector"]) + width + len(self.ids),
                _MAX_SCORES_PER_TILE,
            ):
                ids = batch["vec_id"][chunk].to_numpy()
                scores = _exact_inner_products(
                    self.matrix,
                    _to_padded_matrix(batch["vector"][chunk], width)[:, :width],
                )
                yield _ScoreTile(ids, scores, self.ids[:, None] != ids)


KeyExtractor = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


def _compute_histograms(
    vectors: DataFrame,
    extract_keys: KeyExtractor,
    low: np.ndarray,
    high: np.ndarray,
    shift: np.ndarray,
    k: int,
) -> pa.Table:
    """Count keys per query and bin, highest bin first, pruning bins outside a partition's top k."""

    def count_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(low), 2**_BIN_BITS), np.int64)
        for keys, is_eligible in extract_keys(batches):
            in_range = is_eligible & (keys >= low[:, None]) & (keys <= high[:, None])
            query_idx = np.repeat(np.arange(len(low)), in_range.sum(axis=1))
            bins = ((keys[in_range] - low[query_idx]) >> shift[query_idx]).astype(
                np.int64
            )
            np.add.at(counts.reshape(-1), (query_idx << _BIN_BITS) + bins, 1)
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (counts_above < k))
        yield pa.record_batch(
            {
                "query": query_idx.copy(),
                "bin": bins.copy(),
                "n": counts[query_idx, bins],
            }
        )

    partial_counts = vectors.mapInArrow(count_bins, "query long, bin long, n long")
    histograms = (
        partial_counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).toArrow()
    )
    return histograms.sort_by([("query", "ascending"), ("bin", "descending")])


def _select_kth_key(
    vectors: DataFrame,
    extract_keys: KeyExtractor,
    low: np.ndarray,
    high: np.ndarray,
    slots: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's kth largest key in ``[low, high]``, where ``slots`` gives k per query.

    Return that key, the number of slots remaining for rows tied on it, and the number of such rows.
    """
    low, high, slots, tie_counts = (
        low.copy(),
        high.copy(),
        slots.copy(),
        np.zeros_like(slots),
    )
    while True:
        span_bits = (int(span).bit_length() for span in high - low)
        shift = np.array([max(bits - _BIN_BITS, 0) for bits in span_bits], np.uint64)
        histograms = _compute_histograms(
            vectors, extract_keys, low, high, shift, slots.max()
        )
        query_indices, bins, counts = (
            column.to_numpy() for column in histograms.columns
        )
        for start, length in zip(*find_equal_runs(query_indices)):
            query_idx = query_indices[start]
            cumulative_counts = np.cumsum(counts[start : start + length])
            offset = min(
                np.searchsorted(cumulative_counts, slots[query_idx]), length - 1
            )
            tie_counts[query_idx] = counts[start + offset]
            slots[query_idx] -= cumulative_counts[offset] - tie_counts[query_idx]
            low[query_idx] += np.uint64(bins[start + offset]) << shift[query_idx]
        high = low + np.minimum(high - low, (np.uint64(1) << shift) - np.uint64(1))
        if not shift.any():
            return low, slots, tie_counts


def _top_k_for_block(
    vectors: DataFrame, block: list[Row], vector_stats: Row, k: int
) -> DataFrame:
    ids = np.array([row.vec_id for row in block], np.int64)
    matrix = _to_padded_matrix(
        pa.array([row.vector for row in block], pa.list_(pa.int64()))
    )
    get_query_block = broadcast_per_worker(
        vectors.sparkSession, _QueryBlock, ids, matrix
    )

    def extract_score_keys(batches: Iterable[pa.RecordBatch]):
        return (
            (_to_ordered_uint64(tile.scores), tile.is_candidate)
            for tile in get_query_block().tiles(batches)
        )

    def extract_tiebreak_keys(batches: Iterable[pa.RecordBatch]):
        for tile in get_query_block().tiles(batches):
            yield tile.id_keys, tile.is_candidate & (
                _to_ordered_uint64(tile.scores) == kth_key[:, None]
            )

    def filter_top_k(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in get_query_block().tiles(batches):
            keys = _to_ordered_uint64(tile.scores)
            wins_tie = (keys == kth_key[:, None]) & (
                tile.id_keys >= min_id_key[:, None]
            )
            query_idx, vector_idx = np.nonzero(
                tile.is_candidate & ((keys > kth_key[:, None]) | wins_tie)
            )
            columns = [
                ids[query_idx],
                tile.ids[vector_idx],
                tile.scores[query_idx, vector_idx],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    # Scores are bounded by the product of the two norms. The margin covers rounding error.
    norm_products = (
        np.linalg.norm(matrix.astype(float), axis=1) * vector_stats.norm * 1.001
    )
    score_bounds = np.array(
        [min(int(product) + 1, _INT64_INFO.max) for product in norm_products], np.int64
    )
    kth_key, slots, tie_counts = _select_kth_key(
        vectors,
        extract_score_keys,
        _to_ordered_uint64(-score_bounds - 1),
        _to_ordered_uint64(score_bounds),
        np.full(len(ids), k),
    )
    min_id_key, max_id_key = (
        ~_to_ordered_uint64(np.full(len(ids), vec_id))
        for vec_id in (vector_stats.last, vector_stats.first)
    )
    if (tie_counts > slots).any():
        min_id_key, _, _ = _select_kth_key(
            vectors, extract_tiebreak_keys, min_id_key, max_id_key, slots
        )
    return vectors.mapInArrow(filter_top_k, _TOP_K_SCHEMA)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(forall("vector", lambda value: value.isNotNull()))
    return deduplicate_by_key(valid_df, "vec_id", "vector")


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, block_cells: int = 2**21
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Self-matches (same id) are excluded, and
    all candidates are returned if there are fewer than ``k``. Ties go to the smaller id. Queries
    are broadcast in blocks of ``block_cells`` vector components and histogram bins, and each block
    runs its own passes.

    Rows with a null id, vector or vector component are dropped, and rows are deduplicated by id.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range. Other columns are
    ignored, and an empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vectors = materialize_to_parquet(_clean_vectors(vectors))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    vector_stats = vectors.agg(
        sqrt(F.max(squared_norm)).alias("norm"),
        F.min("vec_id").alias("first"),
        F.max("vec_id").alias("last"),
    ).first()

    block_paths = []
    if vector_stats.norm is not None:
        for block in collect_in_blocks(
            _clean_vectors(queries), size("vector") + 2**_BIN_BITS, block_cells
        ):
            block_paths.append(new_scratch_path(spark))
            _top_k_for_block(vectors, block, vector_stats, k).write.parquet(
                block_paths[-1]
            )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    matches = spark.read.schema(_TOP_K_SCHEMA).parquet(*block_paths)
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score")


def quantize_embedding(embedding: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, mapping non-finite values to null."""

    def quantize(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(value.cast("double") * scale))

    return transform(embedding, quantize)


@job
def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Find the top ``k`` matches for each embedding whose id is divisible by ``every``."""
    embeddings = repartition_if_small(read_table(spark, data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", quantize_embedding("embedding").alias("vector")
    )
    return top_k(vectors, vectors.filter(col("vec_id") % every == 0), k)
