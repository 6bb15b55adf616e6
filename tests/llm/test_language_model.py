import math
import zlib
from collections import Counter

import numpy as np
import pytest

from lanewatch.llm.language_model import likelihood_report, score, train
from lanewatch.llm.log_bilinear import END, Hyperparameters, LogBilinear
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    split_on_whitespace,
    table,
)
from tests.support.rows import read_parquet_rows


def reference_tokens(text):
    return [*split_on_whitespace(text, lower=True), None]


def assert_base_scores(rows, train_texts, texts):
    counts = Counter(token for text in train_texts for token in reference_tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in reference_tokens(text)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        expected = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        assert row["base_score"] == pytest.approx(expected, rel=1e-10, abs=1e-9)
        assert -math.inf < row["score"] <= 0


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    network = LogBilinear(rng.dirichlet(np.ones(23)), Hyperparameters())
    network.weights += rng.normal(0, 0.5, len(network.weights))
    log_probs = [
        network.log_probabilities(np.array([5, 9, token, END]))[2]
        for token in range(23)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_estimation_learns_next_token():
    token_ids = np.tile([*range(2, 30), END], 1000)
    network = LogBilinear(np.full(30, 1 / 30), Hyperparameters(batch=256))
    initial_log_prob = network.log_probabilities(token_ids).mean()
    network.fit(token_ids, np.random.default_rng(0))
    assert initial_log_prob == pytest.approx(-math.log(30), abs=0.1)
    assert network.log_probabilities(token_ids).mean() > -0.3


def test_scores_are_independent_of_broadcast_limit_and_partitioning(spark):
    frequent_words = " ".join(f"w{rank} " * (300 - rank) for rank in range(40))
    train_texts = [
        frequent_words,
        *(" ".join(generate_text(seed, 300, 900)) for seed in range(10)),
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *train_texts,
        "W1 never seen w2",
        " ".join(generate_text(99, 300_000, 2000)),
    ]
    docs = documents(spark, train_texts)
    hyperparameters = Hyperparameters(vocabulary=16)
    small_model = train(docs, hyperparameters, shard_tokens=5000, listed_tokens=30)
    large_model = train(docs.repartition(5), hyperparameters, shard_tokens=5000)
    assert len(small_model.lexicon.tokens) <= 31 < len(large_model.lexicon.tokens)
    join_rows, broadcast_rows = (
        collect_sorted_by_id(score(documents(spark, texts), model))
        for model in (small_model, large_model)
    )
    assert_base_scores(join_rows, train_texts, texts)
    assert [row["score"] for row in join_rows] == pytest.approx(
        [row["score"] for row in broadcast_rows]
    )


def test_handles_edge_case_and_empty_tables(spark):
    rows = [(1, "a b", "old"), (1, "a b", "old"), (None, "c", None)]
    docs = table(spark, rows, "doc_id long, text string, score string")
    model = train(docs)
    empty_docs = documents(spark, [])
    assert_base_scores(collect_sorted_by_id(score(docs, model)), ["a b"], ["a b"])
    assert_base_scores(
        collect_sorted_by_id(score(docs, train(empty_docs))), [], ["a b"]
    )
    assert score(empty_docs, model).isEmpty()


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = collect_sorted_by_id(likelihood_report(spark, data_dir))
    docs = collect_sorted_by_id(read_parquet_rows(data_dir, "documents"))
    train_texts = [
        doc["text"] for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 7 != 2
    ]
    assert_base_scores(rows, train_texts, [doc["text"] for doc in docs])
    assert {row["train_tokens"] for row in rows} == {
        sum(len(reference_tokens(text)) for text in train_texts)
    }
    held_out = [row for row in rows if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain / sum(row["n_tokens"] for row in held_out) > 0.1
