"""Deduplicate passages across a corpus using seed-and-extend matching on fixed-block anchors.

1. Split each text into blocks of half a window, so every window contains a full block. Index these
   blocks and probe the index with every n-gram of the same length.
2. Extend each hit in both directions by comparing words with the block's first occurrence. Source
   text is shuffled in small pages to avoid copying a long document in full for each hit.
3. If a block occurs more than twice, two later occurrences may share a longer match with each other
   than with the first. Group the windows that step 2 left unresolved there by content.

No step enumerates all pairs in a group, so the cost per copy is the same for thousands as for two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    greatest,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
)

from lanewatch.jobs import job
from lanewatch.llm.arrays import (
    range_coverage_mask,
    find_equal_runs,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from lanewatch.llm.corpus import (
    checkpoint_and_release,
    read_documents,
    select_document_texts,
)
from lanewatch.llm.fingerprints import (
    FingerprintGroups,
    match_fingerprints,
    build_router,
)
from lanewatch.llm.tasks import map_slices, value_lengths, slice_by_weight
from lanewatch.llm.words import TokenizedTexts, hash_ngrams

_PAGE_WORDS = 128
_COMPARISON_BATCH_WORDS = 2**18
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def _parent_indices(list_array: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(list_array)), value_lengths(list_array))


def _find_marked_spans(
    mask: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of contiguous runs of marked words within each text."""
    indices = np.flatnonzero(mask)
    run_starts, run_lengths = find_equal_runs(
        indices - np.arange(len(indices)), words.owners(indices)
    )
    return indices[run_starts], indices[run_starts] + run_lengths


@dataclass(frozen=True)
class _AnchorKernels:
    """Executor-side kernels for seed-and-extend matching."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        starts, doc_indices = words.gram_starts(self.block)
        hashes = hash_ngrams(words.hashes(), self.block)
        return hashes[starts], doc_indices, starts - words.bounds[doc_indices]

    def hits(self, groups: FingerprintGroups) -> pa.RecordBatch:
        """Return the probes that match an indexed block.

        A task sees only part of a hot key's group, so hot keys are assumed to be indexed.
        """
        is_later = groups.first < np.arange(len(groups.first))
        is_hit = groups.crowded | is_later & groups.any(groups.values % self.block == 0)
        return pa.record_batch(
            {
                "doc_id": groups.doc_ids[is_hit],
                "place": groups.values[is_hit],
                "source_id": groups.doc_ids[groups.first[is_hit]],
                "source_place": groups.values[groups.first[is_hit]],
                "has_rivals": (groups.crowded | (groups.size > 2))[is_hit],
            }
        )

    def excerpts(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Extract the requested source pages, padded for windows that cross a page boundary."""
        words = TokenizedTexts(batch["text"])
        doc_indices = _parent_indices(batch["pages"])
        pages = batch["pages"].flatten().to_numpy()
        page_starts = np.maximum(pages * _PAGE_WORDS - (self.block - 1), 0)
        page_ends = np.minimum(
            (pages + 1) * _PAGE_WORDS + self.window - 1, words.counts[doc_indices]
        )
        doc_offsets = words.bounds[doc_indices]
        byte_ranges = zip(
            words.starts[doc_offsets + page_starts],
            words.ends[doc_offsets + page_ends - 1],
        )
        excerpts = pa.array(
            [words.data[start:stop] for start, stop in byte_ranges], pa.binary()
        )
        return pa.record_batch(
            {
                "source_id": batch["doc_id"].take(doc_indices),
                "page": pages,
                "excerpt": excerpts,
            }
        )

    def extend(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Extend seed matches by comparing them with their source excerpts.

        Return confirmed duplicate spans, followed by unresolved windows with a hash of each half.
        """
        words = TokenizedTexts(batch["text"])
        pages = batch["pages"].flatten()
        source_words = TokenizedTexts(pages.field("excerpt"))
        seeds = pages.field("seeds").flatten()
        origin, first_hit, last_hit, is_later, has_other_matches = (
            field.to_numpy(zero_copy_only=False) for field in seeds.flatten()
        )
        page_indices = _parent_indices(pages.field("seeds"))
        seed_doc_indices = _parent_indices(batch["pages"])[page_indices]
        doc_offsets = words.bounds[seed_doc_indices]
        lower_bounds = doc_offsets + np.maximum(first_hit - (self.block - 1), 0)
        upper_bounds = doc_offsets + np.minimum(
            last_hit + self.window, words.counts[seed_doc_indices]
        )

        starts = np.maximum(lower_bounds, doc_offsets + origin)
        lengths = (
            np.minimum(
                upper_bounds, doc_offsets + origin + source_words.counts[page_indices]
            )
            - starts
        ) * is_later
        alignment_offsets = doc_offsets + origin - source_words.bounds[page_indices]
        is_duplicate_start = np.zeros(len(words), bool)
        for chunk in slice_by_weight(lengths, _COMPARISON_BATCH_WORDS):
            word_indices = concat_ranges(starts[chunk], lengths[chunk])
            seed_indices = np.repeat(np.arange(chunk.start, chunk.stop), lengths[chunk])
            is_equal = pc.equal(
                words.spelled(word_indices),
                source_words.spelled(word_indices - alignment_offsets[seed_indices]),
            )
            is_equal = is_equal.to_numpy(zero_copy_only=False)
            run_starts, run_lengths = find_equal_runs(seed_indices, is_equal)
            window_counts = (
                np.maximum(run_lengths - self.window + 1, 0) * is_equal[run_starts]
            )
            is_duplicate_start[
                concat_ranges(word_indices[run_starts], window_counts)
            ] = True

        start_limits = np.maximum(upper_bounds - self.window + 1, lower_bounds)
        is_candidate_start = range_coverage_mask(
            lower_bounds[has_other_matches], start_limits[has_other_matches], len(words)
        )
        unresolved_starts = np.flatnonzero(is_candidate_start & ~is_duplicate_start)
        confirmed_starts, confirmed_ends = _find_marked_spans(is_duplicate_start, words)
        starts = np.append(confirmed_starts, unresolved_starts)
        ends = np.append(confirmed_ends - 1, unresolved_starts) + self.window
        block_hashes = hash_ngrams(words.hashes(), self.block).view(np.int64)
        doc_indices = words.owners(starts)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts - words.bounds[doc_indices],
                "end": ends - words.bounds[doc_indices],
                "is_open": np.arange(len(starts)) >= len(confirmed_starts),
                "head": block_hashes[starts],
                "tail": block_hashes[ends - self.block],
            }
        )


def _find_seed_matches(texts: DataFrame, kernels: _AnchorKernels) -> DataFrame:
    """Group hits by document and source page, with one seed per diagonal (alignment offset)."""
    schema = (
        "doc_id long, place long, source_id long, source_place long, has_rivals boolean"
    )
    hits = match_fingerprints(
        texts, build_router(texts), kernels.probes, kernels.hits, schema
    )
    source_position = col("source_place")
    alignment_cols = {
        "page": floor(source_position / _PAGE_WORDS),
        "shift": col("place") - source_position,
    }
    excerpt_start = greatest(col("page") * _PAGE_WORDS - (kernels.block - 1), lit(0))
    seed = struct(
        (excerpt_start + col("shift")).alias("origin"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        ((col("doc_id") != col("source_id")) | (col("shift") != 0)).alias("is_later"),
        F.max("has_rivals").alias("has_rivals"),
    )
    # For hot keys, a retried task may emit a different source_id, but doc_id is deterministic.
    return (
        hits.repartition("doc_id")
        .withColumns(alignment_cols)
        .groupBy("doc_id", "source_id", "page", "shift")
        .agg(seed.alias("seed"))
        .groupBy("doc_id", "source_id", "page")
        .agg(collect_list("seed").alias("seeds"))
    )


def _find_repeated_ranges(texts: DataFrame, kernels: _AnchorKernels) -> DataFrame:
    """Return word ranges that together cover every duplicate window. Ranges may overlap."""
    seeds = checkpoint_and_release(_find_seed_matches(texts, kernels))
    requested_pages = (
        seeds.groupBy("source_id").agg(collect_set("page")).toDF("doc_id", "pages")
    )
    excerpts = map_slices(
        texts.join(requested_pages, "doc_id"),
        kernels.excerpts,
        "source_id long, page long, excerpt binary",
    )
    pages = (
        seeds.join(excerpts, ["source_id", "page"])
        .groupBy("doc_id")
        .agg(collect_list(struct("excerpt", "seeds")).alias("pages"))
    )
    schema = "doc_id long, start long, end long, is_open boolean, head long, tail long"
    candidates = checkpoint_and_release(
        map_slices(texts.join(pages, "doc_id"), kernels.extend, schema)
    )

    unresolved = candidates.filter("is_open")
    position = struct("doc_id", "start")
    hash_cols = ["head", "tail"]
    hash_groups = unresolved.groupBy(hash_cols).agg(
        F.min(position).alias("earliest"), count("*").alias("n")
    )
    duplicates = unresolved.join(hash_groups.filter("n > 1"), hash_cols).filter(
        position > col("earliest")
    )
    span_cols = ["doc_id", "start", "end"]
    return (
        candidates.filter(~col("is_open"))
        .select(span_cols)
        .union(duplicates.select(span_cols))
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    duplicate_spans = batch["found"].flatten()
    doc_offsets = words.bounds[_parent_indices(batch["found"])]
    removal_mask = range_coverage_mask(
        *(doc_offsets + field.to_numpy() for field in duplicate_spans.flatten()),
        len(words),
    )
    starts, ends = _find_marked_spans(removal_mask, words)
    doc_indices = words.owners(starts)
    span_offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))

    texts = batch["text"].cast(pa.binary()).to_pylist()
    byte_starts = words.starts[starts] - words.text_starts[doc_indices]
    byte_ends = (
        np.append(words.starts, len(words.data))[ends] - words.text_starts[doc_indices]
    )
    for row in np.flatnonzero(np.diff(span_offsets)):
        span_slice = slice(span_offsets[row], span_offsets[row + 1])
        retained_ranges = zip(
            [0, *byte_ends[span_slice]], [*byte_starts[span_slice], None]
        )
        texts[row] = b"".join(texts[row][start:stop] for start, stop in retained_ranges)
    spans = to_struct_array(
        start=starts - words.bounds[doc_indices], end=ends - words.bounds[doc_indices]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "removed": to_list_array(span_offsets, spans),
        }
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the input.

    Occurrences are ordered by ``doc_id``, then by start position. Words are split on ASCII
    whitespace and compared without normalization. The result has ``doc_id``, the deduplicated
    ``text``, the original word count ``n_words``, and ``removed``, the merged ranges as zero-based
    word offsets with exclusive ends. Whitespace following a removed range is also removed.

    Null and empty texts are returned unchanged and have no words. Long texts are not truncated.
    Rows are deduplicated by ``doc_id``, rows with a null ID are dropped, and other columns are
    ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_document_texts(docs)
    duplicate_spans = (
        _find_repeated_ranges(texts, _AnchorKernels(window))
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("found"))
    )
    schema = f"doc_id long, text string, n_words long, removed {_SPANS_SCHEMA}"
    return map_slices(
        texts.join(duplicate_spans, "doc_id", "left"), _remove_spans, schema
    )


@job
def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many duplicate words were removed per document, with a hash of those remaining."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    normalized_text = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )
