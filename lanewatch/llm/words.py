"""Tokenize a batch of texts without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from lanewatch.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from lanewatch.llm.tasks import value_lengths

# Lookup tables marking the byte values that are part of a word, including all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 32
_PADDING = b" " * 8


def concat_padded_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with eight spaces around each, returning the bytes and start offsets."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    starts = lengths_to_offsets(value_lengths(texts) + len(_PADDING))[:-1] + len(
        _PADDING
    )
    return _PADDING.join([b"", *parts, b""]), starts


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch. Null texts are empty.

    ``bounds`` holds the index of each text's first word, and ``counts`` holds its word count.
    """

    def __init__(
        self, texts: pa.Array, word_byte_table: bytes = NOT_SPACE, lower: bool = False
    ) -> None:
        data, self.text_starts = concat_padded_texts(texts)
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.append(
            np.searchsorted(self.starts, self.text_starts), len(self.starts)
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelled(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the given words, or of all words by default."""
        offsets = np.append(self._edges, len(self.data)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.binary(), len(self._edges), buffers
        )
        return words_and_separators.take(
            2 * (np.arange(len(self)) if word_indices is None else word_indices)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        lengths = self.ends - self.starts
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        state = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        active_indices = np.arange(len(self))
        for offset in range(0, _MAX_VECTORIZED_HASH_BYTES, 8):
            remaining = lengths[active_indices] - offset
            chunk = (
                uint64_windows[self.starts[active_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            state[active_indices] = splitmix64(state[active_indices] ^ chunk)
            active_indices = active_indices[remaining > 8]
        for word_idx in active_indices:
            state[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return state

    def gram_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every n-gram. N-grams never span texts."""
        ngram_counts = np.maximum(self.counts - n + 1, 0)
        return concat_ranges(self.bounds[:-1], ngram_counts), np.repeat(
            np.arange(len(ngram_counts)), ngram_counts
        )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``n`` words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    weights = splitmix64(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    weighted_sums = np.zeros(num_ngrams, np.uint64)
    for offset, weight in enumerate(weights):
        weighted_sums += word_hashes[offset : offset + num_ngrams] * weight
    return splitmix64(weighted_sums)
