"""Find benchmark passages in documents using word-level Wu-Manber search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The alphabet is the
benchmark vocabulary plus one out-of-vocabulary token ID, so comparing token IDs is exact. The
documents are scanned once per benchmark block and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    col,
    concat_ws,
    octet_length,
    size,
    sort_array,
    struct,
)

from lanewatch.jobs import job
from lanewatch.llm.arrays import (
    range_coverage_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    to_struct_array,
)
from lanewatch.llm.columns import array_sha256
from lanewatch.llm.corpus import collect_in_blocks, read_documents, with_struct_fields
from lanewatch.llm.tasks import broadcast_per_worker, sliced_udf
from lanewatch.llm.words import ALPHANUMERIC, TokenizedTexts
from lanewatch.runtime import materialize_to_parquet
from lanewatch.sources.tables import read_table

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 256
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for token_ids in rows.T:
        hashes = splitmix64(hashes + token_ids.astype(np.uint64) + 1)
    return hashes


class WuManber:
    """Shift table and suffix buckets for distinct, equal-length patterns (one per row).

    Templated benchmark items produce many patterns with the same suffix, so each bucket is sorted
    by the hash of the words before the suffix and probed with binary search.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        n_patterns, self.length = patterns.shape
        self.block = min(_BLOCK_WORDS, self.length)
        max_shift = self.length - self.block + 1
        self.slots = 1 << max(12, (4 * n_patterns).bit_length())
        self.shifts = np.full(self.slots, max_shift, np.int32)
        for start in range(max_shift):
            slot = self._slot(patterns[:, start : start + self.block])
            self.shifts[slot] = max_shift - 1 - start
        keys = self._key(patterns)
        self.by_suffix = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_suffix]

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (_hash_rows(blocks) % self.slots).astype(np.int64)

    def _key(self, windows: np.ndarray) -> np.ndarray:
        """Return sort keys with the suffix bucket in the high bits and prefix hash in the low."""
        prefix_hashes = _hash_rows(windows[:, : -self.block]).astype(np.uint32)
        return self._slot(windows[:, -self.block :]) << 32 | prefix_hashes

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of zero-shift windows, using a vectorized scan with a cursor per chunk."""
        cursors = np.arange(0, len(windows), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(windows))
        candidates = []
        while len(cursors):
            shifts = self.shifts[self._slot(windows[cursors, -self.block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def search(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        if len(token_ids) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        windows = sliding_window_view(token_ids, self.length)
        starts = self._stops(windows)
        keys = self._key(windows[starts])
        lo, hi = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        starts = np.repeat(starts, hi - lo)
        pattern_ids = self.by_suffix[concat_ranges(lo, hi - lo)]
        is_match = (self.patterns[pattern_ids] == windows[starts]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]


class BenchmarkIndex:
    """Benchmark n-gram index, with tables per pattern length so short items don't limit shifts."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int) -> None:
        self.item_ids = np.array([item_id for item_id, _ in items], object)
        words = TokenizedTexts(
            pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True
        )
        self.vocabulary = pc.unique(words.spelled())
        token_ids = self._symbols(words)
        lengths = np.minimum(words.counts, window)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_indices] - length + 1
            windows = sliding_window_view(token_ids, length)[
                concat_ranges(words.bounds[item_indices], window_counts)
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            postings = np.repeat(item_indices, window_counts)[np.argsort(pattern_ids)]
            self.tables.append(
                (
                    WuManber(patterns),
                    postings,
                    lengths_to_offsets(np.bincount(pattern_ids)),
                )
            )

    def _symbols(self, words: TokenizedTexts) -> np.ndarray:
        token_ids = pc.index_in(words.spelled(), self.vocabulary)
        return token_ids.fill_null(len(self.vocabulary)).to_numpy()

    def hits(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
        token_ids = self._symbols(words)
        match_lengths = np.zeros(len(words), np.int64)
        matched_item_ids = [set() for _ in range(len(texts))]
        for matcher, postings, offsets in self.tables:
            starts, pattern_ids = matcher.search(token_ids)
            text_indices = words.owners(starts)
            in_bounds = starts + matcher.length <= words.bounds[text_indices + 1]
            match_lengths[starts[in_bounds]] = matcher.length
            for text_idx, pattern_id in set(
                zip(text_indices[in_bounds].tolist(), pattern_ids[in_bounds].tolist())
            ):
                matched_item_ids[text_idx].update(
                    self.item_ids[
                        postings[offsets[pattern_id] : offsets[pattern_id + 1]]
                    ]
                )
        starts = np.flatnonzero(match_lengths)
        hit_indices = np.flatnonzero(
            range_coverage_mask(starts, starts + match_lengths[starts], len(words))
        )
        positions = (hit_indices - words.bounds[words.owners(hit_indices)]).astype(
            np.int32
        )
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(
                np.searchsorted(hit_indices, words.bounds), positions
            ),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in matched_item_ids],
                pa.list_(pa.string()),
            ),
        )


def _build_scan_udf(spark: SparkSession, items: Sequence[tuple], window: int):
    get_index = broadcast_per_worker(
        spark, BenchmarkIndex, [tuple(item) for item in items], window
    )
    return sliced_udf(lambda texts: get_index().hits(texts), _HITS_SCHEMA)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Annotate ``docs`` with their matches against ``benchmark`` items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every
    ``window``-word n-gram of an item is searched for; a shorter item must match in full.
    Adds ``n_words``, ``hit_words`` (zero-based positions of the words covered by any match),
    ``item_ids`` (distinct, sorted lexicographically) and ``contaminated``, which is true when
    matches cover at least ``min_percent`` of the words.

    At most ``block_bytes`` of the benchmark are broadcast at a time, so a larger benchmark takes
    multiple passes. Null and empty texts in either input have no words, and an empty benchmark
    flags nothing. An item with a null ID contributes to ``hit_words`` but not to ``item_ids``.
    Duplicate documents are each annotated, and there is no limit on document length.
    """
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    blocks = collect_in_blocks(items, item_bytes, block_bytes)

    scan_first_block = _build_scan_udf(spark, next(blocks, []), window)
    annotated = docs.select(
        struct("*").alias("doc"), scan_first_block("text").alias("hits")
    )
    for block in blocks:
        annotated = materialize_to_parquet(annotated).withColumn(
            "more", _build_scan_udf(spark, block, window)("doc.text")
        )
        merged_cols = (
            sort_array(array_union(f"hits.{name}", f"more.{name}")).alias(name)
            for name in ("hit_words", "item_ids")
        )
        annotated = annotated.select(
            "doc", struct("hits.n_words", *merged_cols).alias("hits")
        )

    n_hit = size("hits.hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("hits.n_words"))
    annotated = annotated.withColumn(
        "hits", col("hits").withField("contaminated", is_contaminated)
    )
    return with_struct_fields(annotated, col("hits"), of="doc")


@job
def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and whether it is contaminated."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        array_sha256("item_ids").alias("items_sha256"),
        "contaminated",
    )
