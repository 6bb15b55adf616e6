import math
import random

import pytest

from lanewatch.llm.top_k import quantize_embedding, top_k
from tests.llm.made_up import table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        )
        dot_products = (
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        )
        scored = [
            (max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for score, vec_id in dot_products
        ]
        neighbors = sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        )


def assert_equals_brute_force(spark, vectors, queries, k, **options):
    result = top_k(
        table(spark, vectors, VECTOR_SCHEMA),
        table(spark, queries, VECTOR_SCHEMA),
        k,
        **options,
    )
    assert sorted(result.collect()) == sorted(brute_force_top_k(vectors, queries, k))


@pytest.mark.parametrize("spread", [1, 1000])
def test_top_k_handles_duplicate_vectors_across_blocks(spark, spread):
    rng = random.Random(spread)
    hot_vector = [spread] * 4
    ids = rng.sample(range(-(10**6), 10**6), 900)
    vectors = [
        (i, [rng.randint(-spread, spread) for _ in hot_vector] if i % 3 else hot_vector)
        for i in ids
    ]
    assert_equals_brute_force(spark, vectors, vectors[:30], 10, block_cells=20_000)


def test_top_k_handles_edge_case_vectors_and_fewer_than_k_rows(spark):
    vectors = [(1, []), (2, [0, 0]), (3, [-5]), (4, [1, 2, 3])]
    vectors += [(5, [2**30 + 1, 1]), (6, [2**62, 7])]
    assert_equals_brute_force(spark, vectors, vectors, 10)


def test_top_k_handles_nulls_duplicates_and_empty_inputs(spark):
    rows = [
        (1, [1], 0),
        (2, [2], 0),
        (2, [2], 0),
        (3, None, 0),
        (4, [None], 0),
        (None, [9], None),
    ]
    vectors_df = table(spark, rows, f"{VECTOR_SCHEMA}, score int")
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert sorted(top_k(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, 2),
        (2, 1, 1, 2),
    ]
    single_row_df = vectors_df.filter("vec_id = 1")
    for inputs in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k(*inputs).isEmpty()


def test_quantize_embedding_rounds_down_and_nulls_non_finite_values(spark):
    rows = [([0.5, -0.0001, math.nan, -math.inf, None],)]
    quantized = (
        table(spark, rows, "embedding array<float>")
        .select(quantize_embedding("embedding"))
        .first()[0]
    )
    assert quantized == [512, -1, None, None, None]
