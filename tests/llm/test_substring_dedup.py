import random

import pytest

from lanewatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    split_on_whitespace,
    table,
)


def assert_equals_brute_force(spark, texts, window):
    rows = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), window)
    )
    seen = set()
    for row, text in zip(rows, texts, strict=True):
        words, duplicate_positions = split_on_whitespace(text), set()
        for pos in range(len(words) - window + 1):
            passage = tuple(words[pos : pos + window])
            if passage in seen:
                duplicate_positions.update(range(pos, pos + window))
            seen.add(passage)
        spans = [(span["start"], span["end"]) for span in row["removed"]]
        assert [pos for span in spans for pos in range(*span)] == sorted(
            duplicate_positions
        )
        assert all(end < start for (_, end), (start, _) in zip(spans, spans[1:]))
        assert split_on_whitespace(row["text"]) == [
            w for pos, w in enumerate(words) if pos not in duplicate_positions
        ]
        assert row["n_words"] == len(words) and (
            duplicate_positions or row["text"] == text
        )


@pytest.mark.parametrize("window, vocabulary", [(1, 900), (5, 6), (8, 3), (20, 2)])
def test_random_duplicates_match_brute_force(spark, window, vocabulary):
    texts = [" ".join(generate_text(seed, 7 * seed, vocabulary)) for seed in range(60)]
    assert_equals_brute_force(spark, texts, window)


def test_removes_injected_duplicates_at_every_offset(spark):
    texts = []
    for offset in range(24):
        for length in (19, 20, 21, 300):
            passage = generate_text(f"{offset} {length}", length)
            texts += [
                generate_text(len(texts), 110 + offset) + passage,
                passage + generate_text(len(texts) + 1, 5),
            ]
    assert_equals_brute_force(spark, list(map(" ".join, texts)), 20)


def test_removes_duplicates_when_first_document_matches_only_partially(spark):
    passage = generate_text(1, 20)
    fragments = [
        word
        for start in range(11)
        for word in [*passage[start : start + 10], f"break{start}"]
    ]
    texts = [fragments, ["x"] * 3 + passage, ["y"] * 7 + passage]
    assert_equals_brute_force(spark, list(map(" ".join, texts)), 20)


def test_handles_frequent_passages_and_edge_case_texts(spark):
    rng = random.Random(0)
    frequent_passage = generate_text(2, 90)
    edited = [
        [f"edit{n % 7}" if rng.random() < 0.03 else w for w in frequent_passage]
        for n in range(400)
    ]
    texts = [
        *edited,
        *[frequent_passage] * 200,
        ["la"] * 30_000,
        generate_text(3, 350_000) + frequent_passage,
    ]
    assert_equals_brute_force(spark, [*map(" ".join, texts), *EDGE_CASE_TEXTS], 20)


def test_relay_routing_does_not_change_results(spark, relayed):
    texts = [generate_text(seed, 7 * seed, 6) for seed in range(40)] + [["la"] * 500]
    assert_equals_brute_force(spark, list(map(" ".join, texts)), 5)


def test_preserves_formatting_around_removed_span(spark):
    docs = documents(spark, ["a b c", "é\n\na  b\tc\nz \n"])
    rows = collect_sorted_by_id(remove_repeated_passages(docs, 3))
    assert [row["text"] for row in rows] == ["a b c", "é\n\nz \n"]


def test_handles_edge_case_and_empty_tables(spark):
    rows = [(-5, "a b", 1), (-5, "a b", 1), (2**62, "a b c", None), (None, "a b", 2)]
    result = remove_repeated_passages(
        table(spark, rows, "doc_id long, text string, pages int"), 2
    )
    assert sorted(result.select("doc_id", "text").collect()) == [
        (-5, "a b"),
        (2**62, "c"),
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    assert remove_repeated_passages(documents(spark, [None])).first().n_words == 0
