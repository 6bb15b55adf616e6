import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewatch.llm.decontamination import WuManber, mark_contamination
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    split_alphanumeric,
    documents,
    collect_sorted_by_id,
    generate_text,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, ngram_size):
    words = split_alphanumeric(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_alphanumeric(item)
        width = min(ngram_size, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words) - width + 1):
            if width and tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        sorted(matched_positions),
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def marks(result):
    columns = ("n_words", "hit_words", "item_ids", "contaminated")
    return [
        tuple(row[column] for column in columns) for row in collect_sorted_by_id(result)
    ]


@given(st.integers(1, 6), st.lists(st.integers(0, 2), max_size=700), st.randoms())
def test_search_finds_every_occurrence(length, symbols, rng):
    patterns = sorted(
        {tuple(rng.randrange(3) for _ in range(length)) for _ in range(6)}
    )
    occurrences = WuManber(np.array(patterns)).search(np.array(symbols))
    matches = sorted(
        (start, patterns[pattern_id]) for start, pattern_id in zip(*occurrences)
    )
    windows = (
        (start, tuple(symbols[start : start + length])) for start in range(len(symbols))
    )
    assert matches == [
        (start, window) for start, window in windows if window in patterns
    ]


def test_patterns_with_shared_suffix_have_distinct_keys():
    patterns = np.array([[number, 0, 0, 0] for number in range(1, 5001)])
    matcher = WuManber(patterns)
    assert len(set(matcher.keys >> 32)) == 1 and len(set(matcher.keys)) == len(patterns)
    starts, pattern_ids = matcher.search(
        np.array([7, 0, 0, 0, 6000, 0, 0, 0, 5000, 0, 0, 0])
    )
    assert (starts.tolist(), pattern_ids.tolist()) == ([0, 8], [6, 4999])


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    long_item = generate_text(1, 30)
    short_item = generate_text(2, 13)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:20])),
        (2, ", ".join(short_item)),
    ]
    items += [(3, "Two WORDS"), (3, "Two WORDS"), (None, "nameless")]
    items += [(4, None), (5, "?!"), (6, "É")]
    texts = [
        " ".join(generate_text(3, 50) + long_item[3:22] + generate_text(4, 50)),
        "-".join(short_item).upper(),
        " ".join(short_item[:7]),
        " ".join(short_item[7:]),
        " ".join(long_item[:12]),
        " ".join(generate_text(5, 247) + short_item),
        " ".join(generate_text(5, 248) + short_item),
        "two words, two words; nameless é É",
        " ".join(generate_text(6, 200_000) + long_item),
        *EDGE_CASE_TEXTS,
    ]
    result = mark_contamination(
        documents(spark, texts),
        table(spark, items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    expected = [brute_force_contamination(text, items, 13) for text in texts]
    assert marks(result) == expected
    assert [row[3] for row in expected[:7]] == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_preserves_rows_and_replaces_conflicting_columns(spark):
    rows = [(1, "a b", "old", 7), (1, "a b", "old", 7), (None, "c", None, 8)]
    docs = table(spark, rows, "doc_id long, text string, N_WORDS string, `hits.x` int")
    result = mark_contamination(docs, table(spark, [(1, "A B")], ITEM_SCHEMA))
    assert result.columns[:4] == ["doc_id", "text", "hits.x", "n_words"]
    assert marks(result) == [(2, [0, 1], ["1"], True)] * 2 + [(1, [], [], False)]


def test_handles_empty_tables(spark):
    empty_benchmark = table(spark, [], ITEM_SCHEMA)
    assert marks(mark_contamination(documents(spark, ["a"]), empty_benchmark)) == [
        (1, [], [], False)
    ]
    assert mark_contamination(
        documents(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
