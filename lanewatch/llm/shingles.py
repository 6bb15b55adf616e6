"""Executor-side helpers for shingle sets, bitmap signatures, and pair filtering and verification.

A signature toggles one bit per shingle, so the Hamming distance between two signatures is at most
the size of the sets' symmetric difference. This gives an upper bound on their overlap (Sandes,
Teodoro and Melo, "Bitmap Filter", 2020). The signature width is a power of two that scales with the
set size, and a signature can be XOR-folded to any smaller power of two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lanewatch.llm.arrays import (
    find_equal_runs,
    search_sorted_keys,
    lengths_to_offsets,
    concat_ranges,
)
from lanewatch.llm.words import TokenizedTexts, hash_ngrams

_BITS_PER_SHINGLE = 4


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and their counts.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = TokenizedTexts(texts, lower=True)
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, shingle_size))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = hash_ngrams(word_hashes, shingle_size)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    for doc_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        doc_hashes.sort()
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    unique_indices, _ = find_equal_runs(doc_indices, hashes)
    return hashes[unique_indices], np.bincount(
        doc_indices[unique_indices], minlength=len(texts)
    )


def signature(shingles: np.ndarray) -> bytes:
    num_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    toggle_counts = np.bincount(
        (shingles & (num_bits - 1)).astype(np.int64), minlength=num_bits
    )
    return np.packbits((toggle_counts & 1).astype(bool)).tobytes()


def fold_to_min_width(signatures: list[bytes]) -> np.ndarray:
    """XOR-fold signatures to the smallest width among them, returning one uint64 row for each."""
    width = min(map(len, signatures)) // 8
    chunked_signatures = (
        np.frombuffer(sig, np.uint64).reshape(-1, width) for sig in signatures
    )
    return np.array([np.bitwise_xor.reduce(chunks) for chunks in chunked_signatures])


def overlap_upper_bound(
    size: int, bitmap: np.ndarray, other_sizes: np.ndarray, other_bitmaps: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of one set with each of the other sets."""
    hamming_distances = np.bitwise_count(other_bitmaps ^ bitmap).sum(
        axis=-1, dtype=np.int64
    )
    return np.minimum(
        (size + other_sizes - hamming_distances) // 2, np.minimum(size, other_sizes)
    )


def intersection_size(left: bytes, right: bytes) -> int:
    """Count the values common to two sorted hash arrays."""
    return int(
        search_sorted_keys(
            np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
        )[1].sum()
    )


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold_pct: int
):
    """Check whether the Jaccard similarity of two sets is at least ``threshold_pct`` percent."""
    return 100 * overlap >= threshold_pct * (size_sum - overlap)
