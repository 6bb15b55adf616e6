"""Identify a text's language by selecting the model that would compress it best.

Each language has a byte context tree, scored using prediction by partial matching (PPM) with escape
method C and full exclusion (Cleary and Witten, 1984; Moffat, 1990). The counts are static, so a
byte's code length depends only on the few preceding bytes and is computed once per distinct
n-gram in a slice. An n-gram is packed into an integer whose lowest byte is the predicted byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    when,
)

from lanewatch.jobs import job
from lanewatch.llm.arrays import (
    find_equal_runs,
    search_sorted_keys,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from lanewatch.llm.corpus import (
    compute_frequency_cutoff,
    in_fold,
    read_documents,
    with_struct_fields,
)
from lanewatch.llm.tasks import (
    SLICE_BYTES,
    broadcast_per_worker,
    release_memory,
    value_lengths,
    sliced_udf,
    slice_by_weight,
)
from lanewatch.llm.words import concat_padded_texts
from lanewatch.runtime import materialize_to_parquet

UNDETERMINED = "und"

_MAX_CHUNK_BYTES = 2 * SLICE_BYTES
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"

# Sorted n-grams of a single length, their counts, and the escape count of each n-gram's context.
NgramTable = tuple[np.ndarray, np.ndarray, np.ndarray]


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams of each byte and its ``order`` preceding bytes, left-padding texts with spaces.

    Chunks are bounded in size regardless of text length and include the n-gram count per text.
    """
    data, starts = concat_padded_texts(texts)
    ends = starts + value_lengths(texts)
    uint64_view = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    for offset in range(0, len(data), _MAX_CHUNK_BYTES):
        chunk_starts, chunk_ends = (
            bounds.clip(offset, offset + _MAX_CHUNK_BYTES) for bounds in (starts, ends)
        )
        windows = uint64_view[
            concat_ranges(chunk_starts - 7, chunk_ends - chunk_starts)
        ].astype(np.uint64)
        yield windows & np.uint64(256 ** (order + 1) - 1), chunk_ends - chunk_starts


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts, len(unique_ngrams)).astype(
        np.int64
    )


class _ContextLevel:
    """Contexts of a single length and their next-byte counts."""

    def __init__(
        self, table: NgramTable, length: int, lower_level: _ContextLevel | None
    ) -> None:
        self.mask = np.uint64(256 ** (length + 1) - 1)
        self.grams, self.counts, escapes = table
        context_starts, _ = find_equal_runs(self.grams >> 8)
        self.contexts = self.grams[context_starts] >> 8
        self.escapes = escapes[context_starts]
        self.totals = np.add.reduceat(self.counts, context_starts)
        # Total count of each context's bytes in the next shorter context, excluded after an escape.
        self.ruled_out = np.zeros(len(context_starts), np.int64)
        if lower_level:
            suffix_indices, _ = search_sorted_keys(
                lower_level.grams, self.grams & lower_level.mask
            )
            self.ruled_out = np.add.reduceat(
                lower_level.counts[suffix_indices], context_starts
            )


class ContextTree:
    """PPM context tree for one language, built from one table per length, shortest first."""

    def __init__(self, tables: list[NgramTable]) -> None:
        self.levels = [_ContextLevel(tables[0], 0, None)]
        for length, table in enumerate(tables[1:], 1):
            self.levels.append(_ContextLevel(table, length, self.levels[-1]))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte, including escapes."""
        bits = np.zeros(len(ngrams))
        excluded_counts = np.zeros(len(ngrams), np.int64)
        pending = np.arange(len(ngrams))
        for level in reversed(self.levels):
            suffixes = ngrams[pending] & level.mask
            context_indices, has_context = search_sorted_keys(
                level.contexts, suffixes >> 8
            )
            ngram_indices, has_ngram = search_sorted_keys(level.grams, suffixes)
            total_counts = (
                level.totals[context_indices]
                - excluded_counts
                + level.escapes[context_indices]
            )
            symbol_counts = np.where(
                has_ngram, level.counts[ngram_indices], level.escapes[context_indices]
            )
            bits[pending] += np.log2(
                np.where(has_context, total_counts / symbol_counts, 1)
            )
            excluded_counts = (level.ruled_out[context_indices] * has_context)[
                ~has_ngram
            ]
            pending = pending[~has_ngram]
        bits[pending] += np.log2(max(256 - len(self.levels[0].grams), 1))
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram tables, one for each length from 1 to ``order + 1`` bytes."""

    order: int
    counts: dict[str, list[NgramTable]]


class _Classifier:
    def __init__(self, order: int, counts: dict[str, list[NgramTable]]) -> None:
        self.order = order
        self.trees = {lang: ContextTree(counts[lang]) for lang in sorted(counts)}

    def _bits(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths with one row per language and one column per text."""
        bits = np.zeros((len(self.trees), len(texts)))
        for ngrams, ngrams_per_text in iter_byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy()
            sort_order = np.argsort(unique_ngrams)
            unique_ngrams = unique_ngrams[sort_order]
            inverse = np.argsort(sort_order)[inverse]
            text_indices = np.flatnonzero(ngrams_per_text)
            for lang_bits, tree in zip(bits, self.trees.values()):
                code_lengths = tree.code_lengths(unique_ngrams)[inverse]
                lang_bits[text_indices] += np.add.reduceat(
                    code_lengths, lengths_to_offsets(ngrams_per_text)[text_indices]
                )
        return bits

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        valid_indices = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.trees and len(valid_indices):
            bits = self._bits(texts.take(valid_indices))
            labels[valid_indices] = np.array(list(self.trees), object)[
                bits.argmin(axis=0)
            ]
            scores[valid_indices] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            bits_per_byte[valid_indices] = (
                bits.min(axis=0) / value_lengths(texts)[valid_indices]
            )
        return to_struct_array(
            lang_pred=pa.array(labels, pa.string()),
            score=scores,
            bits_per_byte=pa.array(bits_per_byte, from_pandas=True),
        )


def _count_ngrams(labelled_docs: DataFrame, order: int) -> DataFrame:
    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams = np.zeros(0, np.uint64)
                counts = np.zeros(0, np.int64)
                chunk_iters = (
                    iter_byte_ngrams(texts[text_slice], order)
                    for text_slice in slice_by_weight(value_lengths(texts))
                )
                for chunk, _ in chain.from_iterable(chunk_iters):
                    chunk_ngrams, chunk_counts = np.unique(chunk, return_counts=True)
                    ngrams, counts = _sum_ngram_counts(
                        np.append(ngrams, chunk_ngrams), np.append(counts, chunk_counts)
                    )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams.view(np.int64),
                        "n": counts,
                    }
                )
        release_memory()

    partial_counts = labelled_docs.mapInArrow(
        count_per_batch, "lang string, gram long, n long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _prune_ngrams(counts: DataFrame, order: int, max_per_lang: int) -> DataFrame:
    """Keep the frequent n-grams per context ``length``, with their full and ``escape`` counts."""
    level = counts.withColumn("kept", lit(False))
    levels = []
    for length in range(order, 0, -1):
        lang_cutoffs = broadcast(compute_frequency_cutoff(level, max_per_lang, "lang"))
        is_kept = col("kept") | coalesce(col("n") >= col("least"), lit(False))
        flagged = level.join(lang_cutoffs, "lang", "left").withColumn("kept", is_kept)
        levels.append(flagged.drop("least").withColumn("length", lit(length)))
        # Exclusion looks up each retained n-gram in the next shorter context, so keep its suffix too.
        suffix = col("gram").bitwiseAND(256**length - 1).alias("gram")
        agg_exprs = F.sum("n").alias("n"), F.max("kept").alias("kept")
        level = materialize_to_parquet(flagged.groupBy("lang", suffix).agg(*agg_exprs))
    levels.append(level.withColumns({"kept": lit(True), "length": lit(0)}))

    context_window = Window.partitionBy("lang", "length", shiftrightunsigned("gram", 8))
    escape_count = F.sum(when(col("kept"), 1).otherwise(col("n") + 1)).over(
        context_window
    )
    return (
        reduce(DataFrame.unionByName, levels)
        .withColumn("escape", escape_count)
        .where("kept")
    )


def train_language_models(
    docs: DataFrame, order: int = 4, max_ngrams: int = 2**20
) -> LanguageModels:
    """Train byte n-gram models on all rows with a ``lang`` and a ``text``, including duplicates.

    Every n-gram length is counted in full, then pruned because the models are broadcast. For each
    length, a language keeps its most frequent n-grams, up to an equal share of ``max_ngrams``, plus
    their suffixes and all unigrams. Pruned counts are added to their context's escape count.
    """
    if not 0 <= order <= 7:
        raise ValueError("order must be from 0 to 7")
    labelled_docs = (
        docs.select(col("lang").cast("string"), "text")
        .dropna()
        .where(col("text") != "")
    )
    counts = materialize_to_parquet(_count_ngrams(labelled_docs, order))
    max_per_lang = max_ngrams // max(counts.select("lang").distinct().count(), 1)
    table = _prune_ngrams(counts, order, max_per_lang).drop("kept").toArrow()
    models = {}
    for lang in pc.unique(table["lang"]):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        lengths, ngrams = lang_table["length"].to_numpy(), lang_table[
            "gram"
        ].to_numpy().view(np.uint64)
        ngram_counts, escapes = (
            lang_table["n"].to_numpy(),
            lang_table["escape"].to_numpy(),
        )
        rows_by_length = np.split(
            np.lexsort((ngrams, lengths)),
            lengths_to_offsets(np.bincount(lengths))[1:-1],
        )
        models[lang.as_py()] = [
            (ngrams[rows], ngram_counts[rows], escapes[rows]) for rows in rows_by_length
        ]
    return LanguageModels(order, models)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to each row, based only on its full text.

    The score is the posterior probability of the best language under a uniform prior; ties are
    broken lexicographically. Texts that are null or have no letters get ``und``, a score of 0 and
    null ``bits_per_byte``, as do all texts if ``models`` contains no languages.
    """
    get_classifier = broadcast_per_worker(
        docs.sparkSession, _Classifier, models.order, models.counts
    )
    predict_udf = sliced_udf(
        lambda texts: get_classifier().verdicts(texts), _PREDICTION_SCHEMA
    )
    return with_struct_fields(docs, predict_udf("text"))


def is_confident_prediction(min_score: float = 0.65) -> Column:
    """Check that the score reaches ``min_score`` and the model compresses below 8 bits per byte."""
    return (col("score") >= min_score) & coalesce(col("bits_per_byte") < 8, lit(False))


@job
def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, holding out a third of the corpus from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(1, 3)
    predictions = identify_languages(
        docs, train_language_models(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
