import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewatch.llm import jaccard_join
from lanewatch.llm.arrays import splitmix64
from lanewatch.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from lanewatch.llm.shingles import fold_to_min_width, overlap_upper_bound, signature
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    split_on_whitespace,
    table,
)


def make_shingles(text, width):
    words = split_on_whitespace(text, lower=True)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def assert_equals_brute_force(spark, texts, width=5, threshold_percent=75):
    shingle_sets = [make_shingles(text, width) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    edges, components = {}, list(canonical_ids)
    for a, b in itertools.combinations(sorted(set(canonical_ids)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            edges[a, b] = intersection_size / union_size
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]

    join = JaccardJoin(documents(spark, texts), width, threshold_percent)
    actual = [
        tuple(row.values())[1:] for row in collect_sorted_by_id(join.components())
    ]
    assert actual == list(zip(map(len, shingle_sets), canonical_ids, components))
    assert {(a, b): similarity for a, b, similarity in join.pairs().collect()} == edges
    return edges


@given(*[st.sets(st.integers(0, 300), min_size=1)] * 2)
def test_bitmaps_never_underestimate_overlap(left, right):
    hashed = (splitmix64(np.array([*values], np.uint64)) for values in (left, right))
    bitmaps = fold_to_min_width(list(map(signature, hashed)))
    assert overlap_upper_bound(len(left), bitmaps[0], len(right), bitmaps[1]) >= len(
        left & right
    )


@pytest.mark.parametrize(
    "width, percent, vocabulary", [(1, 75, 14), (2, 50, 5), (1, 100, 4)]
)
def test_dense_small_sets_match_brute_force(
    spark, monkeypatch, width, percent, vocabulary
):
    monkeypatch.setattr(jaccard_join, "_CELL_SIDE", 16)
    texts = [
        " ".join(generate_text(seed, seed % 17, vocabulary)) for seed in range(250)
    ]
    assert_equals_brute_force(spark, texts, width, percent)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    base = generate_text(1, 104)
    chain = generate_text(2, 400)
    very_long = generate_text(3, 150_000)
    texts = [
        base,
        base[:79],
        base[26:],
        *(chain[start : start + 100] for start in range(0, 300, 10)),
    ]
    texts += [
        very_long,
        very_long[5000:],
        ["A", "b"],
        ["a", "B"],
        ["a", "b", "c"],
        ["É"],
        ["é"],
    ]
    edges = assert_equals_brute_force(
        spark, [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    assert edges[0, 1] == 0.75 and (0, 2) not in edges


def test_handles_large_groups_with_common_prefix(spark):
    rng = random.Random(0)
    common_prefix = generate_text(4, 25)
    texts = []
    for group, edit_rate in enumerate([0.0, 0.01, 0.03]):
        base = common_prefix + generate_text(10 + group, 80)
        for _ in range(150):
            texts.append(
                [
                    f"e{rng.random()}" if rng.random() < edit_rate else word
                    for word in base
                ]
            )
    texts += [
        common_prefix + generate_text(100 + seed, seed % 12) for seed in range(100)
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(spark, list(map(" ".join, texts)))


def test_relay_routing_does_not_change_results(spark, relayed):
    texts = [
        generate_text(0, 10)
        + generate_text(1 + seed % 9, 60)
        + generate_text(20 + seed, 3)
        for seed in range(120)
    ]
    assert assert_equals_brute_force(spark, list(map(" ".join, texts)))


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    rows = [
        ("x", 3, "a b"),
        ("x", 3, "a b"),
        ("y", 9, "A  B"),
        (None, 4, None),
        ("z", None, "c"),
    ]
    docs = table(spark, rows, "component_id string, doc_id long, text string")
    assert set(drop_near_duplicates(docs).collect()) == {
        ("x", 3, "a b"),
        (None, 4, None),
    }
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
