"""Train a log-bilinear language model on a corpus and score texts against a unigram baseline.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
Training token counts are exact. Only the most frequent tokens are broadcast; rare tokens are looked
up by joining to a table of the remaining counts. Training uses every token, with iterative
parameter mixing (McDonald, Hall and Mann, 2010): each bounded-size shard runs one epoch from the
same initial weights, and the results are averaged. Shards are assigned by document ID, so the model
does not depend on the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    pmod,
    posexplode,
    rint,
    when,
    xxhash64,
)

from lanewatch.jobs import job
from lanewatch.llm.arrays import to_list_array, lengths_to_offsets
from lanewatch.llm.corpus import (
    compute_frequency_cutoff,
    in_fold,
    checkpoint_and_release,
    read_documents,
    select_document_texts,
)
from lanewatch.llm.log_bilinear import OTHER, Hyperparameters, LogBilinear
from lanewatch.llm.tasks import (
    map_slices,
    broadcast_per_worker,
    value_lengths,
    slice_by_weight,
)
from lanewatch.llm.words import TokenizedTexts
from lanewatch.operators.joins import join_lookup
from lanewatch.runtime import materialize_to_parquet

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = b""

# Cap token length in bytes so that limiting the token count also limits the broadcast size.
_MAX_VOCAB_TOKEN_LENGTH = 64


def _fixed_point_sum(values: Column, fractional_bits: int) -> Column:
    """Sum ``values`` in fixed point so that the result does not depend on row order."""
    return (
        F.sum(rint(values * 2.0**fractional_bits).cast("long")) / 2.0**fractional_bits
    )


@dataclass(frozen=True)
class Vocabulary:
    """The end token, then the most frequent tokens by descending count, with corpus-wide totals."""

    tokens: pa.Array
    counts: np.ndarray
    total: int
    distinct: int

    @property
    def smoothed_total(self) -> int:
        """The total token count after add-one smoothing, plus one for unseen tokens."""
        return self.total + self.distinct + 1

    def masses(self, vocab_size: int) -> np.ndarray:
        """Return the smoothed count for each model ID. ID 0 covers all out-of-vocabulary tokens."""
        smoothed_counts = self.counts[: vocab_size - 1] + 1
        return np.append(
            max(self.smoothed_total - smoothed_counts.sum(), 1), smoothed_counts
        )

    def entries(self, words: TokenizedTexts) -> np.ndarray:
        """Map each word and end token to its index in ``tokens``, or ``len(tokens)`` if missing."""
        indices = (
            pc.index_in(words.spelled(), self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        return np.insert(indices, words.bounds[1:], 0)

    def model_ids(self, indices: np.ndarray, vocab_size: int) -> np.ndarray:
        return np.where(
            indices < min(vocab_size - 1, len(self.tokens)), indices + 1, OTHER
        )

    def network(
        self, hyperparams: Hyperparameters, weights: np.ndarray | None
    ) -> LogBilinear:
        smoothed_counts = self.masses(hyperparams.vocabulary)
        return LogBilinear(
            smoothed_counts / smoothed_counts.sum(), hyperparams, weights
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_counts`` has the count ``n`` of each ``token`` not in ``lexicon``."""

    design: Hyperparameters
    lexicon: Vocabulary
    weights: np.ndarray
    rare_counts: DataFrame


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        tokens = [
            TokenizedTexts(texts[chunk], lower=True).spelled()
            for chunk in slice_by_weight(value_lengths(texts))
        ]
        token_counts = pc.value_counts(
            pa.chunked_array([*tokens, pa.repeat(_END_TOKEN, len(texts))])
        )
        yield pa.record_batch(token_counts.flatten(), ["token", "n"])


def _split_counts(counts: DataFrame, max_tokens: int) -> tuple[Vocabulary, DataFrame]:
    is_end = col("token") == _END_TOKEN
    totals = counts.agg(F.sum("n"), count("*"), F.sum(when(is_end, col("n")))).first()
    total, distinct, end_count = (value or 0 for value in totals)
    has_valid_length = length("token").between(1, _MAX_VOCAB_TOKEN_LENGTH)
    min_count = (
        compute_frequency_cutoff(counts.filter(has_valid_length), max_tokens).first()[0]
        or total + 1
    )
    in_vocab = has_valid_length & (col("n") >= min_count)
    top_tokens = counts.filter(in_vocab).toArrow()
    top_tokens = top_tokens.sort_by([("n", "descending"), ("token", "ascending")])
    tokens = pa.concat_arrays([pa.array([_END_TOKEN]), *top_tokens["token"].chunks])
    vocab = Vocabulary(
        tokens, np.append(end_count, top_tokens["n"].to_numpy()), total, distinct
    )
    return vocab, counts.filter(~in_vocab & ~is_end)


def _train_averaged_epoch(
    shards: DataFrame, initial_network: LogBilinear, epoch: int
) -> np.ndarray:
    """Train a copy of ``initial_network`` for one epoch per shard and return the mean weights."""
    hyperparams = initial_network.design
    broadcast_state = shards.sparkSession.sparkContext.broadcast(
        (initial_network.frequencies, initial_network.weights)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        frequencies, weights = broadcast_state.value
        network = LogBilinear(frequencies, hyperparams, weights)
        token_ids = pc.list_flatten(shard.sort_by("doc_id")["ids"]).to_numpy()
        network.fit(
            token_ids, np.random.default_rng([epoch, shard["shard"][0].as_py()])
        )
        return pa.table(
            {"weights": to_list_array(np.array([0, len(weights)]), network.weights)}
        )

    shard_weights = shards.groupBy("shard").applyInArrow(
        train_shard, "weights array<float>"
    )
    mean = _fixed_point_sum(col("col"), 24) / count("*")
    mean_weights = (
        shard_weights.select(posexplode("weights"))
        .groupBy("pos")
        .agg(mean.alias("mean"))
    )
    return mean_weights.toArrow().sort_by("pos")["mean"].to_numpy()


def train(
    docs: DataFrame,
    hyperparams: Hyperparameters = Hyperparameters(),
    epochs: int = 1,
    shard_tokens: int = 2**21,
    listed_tokens: int = 2**17,
) -> LanguageModel:
    """Train a language model on every token in ``docs`` for the given number of ``epochs``.

    Null text is treated as empty and contributes only an end token. Rows are deduplicated by ID,
    and rows with a null ID are dropped. Empty input leaves the initial weights unchanged.
    ``listed_tokens`` limits the number of broadcast tokens and does not affect scores as long as it
    is well above the model's vocabulary size.
    """
    if not 2 <= hyperparams.vocabulary <= 2**15:
        raise ValueError("the vocabulary must have from 2 to 32768 ids")
    texts = select_document_texts(docs)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token binary, n long"
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    )
    vocab, rare_counts = _split_counts(counts, listed_tokens)

    model_slice = slice(hyperparams.vocabulary - 1)
    tokens = pa.array(vocab.tokens[model_slice].to_pylist())
    get_model_vocab = broadcast_per_worker(
        docs.sparkSession, Vocabulary, tokens, vocab.counts[model_slice], 0, 0
    )

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"], lower=True)
        token_ids = (
            get_model_vocab()
            .model_ids(get_model_vocab().entries(words), hyperparams.vocabulary)
            .astype(np.int16)
        )
        ids_per_doc = to_list_array(lengths_to_offsets(words.counts + 1), token_ids)
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_per_doc})

    network = vocab.network(hyperparams, None)
    if vocab.total:
        shard_id = pmod(xxhash64("doc_id"), lit(math.ceil(vocab.total / shard_tokens)))
        encoded = map_slices(texts, encode, "doc_id long, ids array<short>")
        for epoch in range(epochs):
            weights = _train_averaged_epoch(
                encoded.withColumn("shard", shard_id), network, epoch
            )
            network = vocab.network(hyperparams, weights)
    return LanguageModel(hyperparams, vocab, network.weights, rare_counts)


class _Scorer:
    def __init__(
        self, vocab_fields: dict, hyperparam_fields: dict, weights: np.ndarray
    ) -> None:
        self.lexicon = Vocabulary(**vocab_fields)
        self.design = Hyperparameters(**hyperparam_fields)
        self.network = self.lexicon.network(self.design, weights)
        self.log_counts = np.log10(np.append(self.lexicon.counts, 0) + 1)
        self.log_other_mass = math.log10(
            self.lexicon.masses(self.design.vocabulary)[OTHER]
        )

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each text's partial scores and its non-broadcast tokens, scored here as unseen."""
        words = TokenizedTexts(batch["text"], lower=True)
        vocab_indices = self.lexicon.entries(words)
        doc_offsets = lengths_to_offsets(words.counts + 1)[:-1]
        token_ids = self.lexicon.model_ids(vocab_indices, self.design.vocabulary)
        log_counts = self.log_counts[vocab_indices]
        log_probs = self.network.log_probabilities(token_ids) / math.log(10)
        log_probs += (token_ids == OTHER) * (log_counts - self.log_other_mass)
        is_rare = np.delete(vocab_indices, doc_offsets + words.counts) == len(
            self.lexicon.tokens
        )
        rare_positions = np.flatnonzero(is_rare)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": words.counts + 1,
                "n_listed": np.add.reduceat(
                    log_counts > 0, doc_offsets, dtype=np.int64
                ),
                "counted": np.add.reduceat(log_counts, doc_offsets),
                "modelled": np.add.reduceat(log_probs, doc_offsets),
                "unlisted": to_list_array(
                    np.searchsorted(rare_positions, words.bounds),
                    words.spelled(rare_positions),
                ),
            }
        )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` and two log10 probabilities for each ``doc_id``.

    ``n_known`` counts tokens seen in training. ``base_score`` uses unigram counts with add-one
    smoothing. ``score`` uses the log-bilinear model, distributing its out-of-vocabulary probability
    mass in proportion to the same counts. Null text is scored as empty, and texts are never
    truncated. Rows are deduplicated by ID, rows with a null ID are dropped, and other columns are
    not read.
    """
    scorer_args = vars(model.lexicon), vars(model.design), model.weights
    get_scorer = broadcast_per_worker(docs.sparkSession, _Scorer, *scorer_args)
    schema = (
        "doc_id long, n_tokens long, n_listed long, counted double, modelled double, "
        "unlisted array<binary>"
    )
    partial_scores = checkpoint_and_release(
        map_slices(
            select_document_texts(docs), lambda batch: get_scorer()(batch), schema
        )
    )

    rare_tokens = partial_scores.select("doc_id", explode("unlisted").alias("token"))
    correction = _fixed_point_sum(log10(col("n") + 1), 32)
    rare_corrections = (
        join_lookup(rare_tokens, model.rare_counts, ["token"], "inner")
        .groupBy("doc_id")
        .agg(count("*").alias("n_rare"), correction.alias("gain"))
    )
    log_total = math.log10(model.lexicon.smoothed_total)
    return (
        partial_scores.join(rare_corrections, "doc_id", "left")
        .fillna(0, ["n_rare", "gain"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_listed") + col("n_rare")).alias("n_known"),
            (col("counted") + col("gain") - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (col("modelled") + col("gain")).alias("score"),
        )
    )


@job
def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log-likelihoods for all documents, holding one of seven folds out of training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 7)
    model = train(docs.filter(~is_held_out))
    return score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
