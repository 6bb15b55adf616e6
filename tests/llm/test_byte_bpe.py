import base64
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewatch.functions.text import WHITE_SPACE
from lanewatch.llm import byte_bpe
from lanewatch.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeTokenizer,
    decode,
    encode,
    read_ranks,
    token_report,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    sha256,
    table,
)
from tests.support.rows import read_parquet_rows


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def codec(ranks):
    return BpeTokenizer(ranks)


@pytest.fixture(scope="module")
def by_merging(ranks):
    return make_reference_encoder(ranks)


@settings(max_examples=500, deadline=None)
@given(
    st.text(st.characters(exclude_categories=["Cn", "Cs"]))
    | st.text("aeinst '.0\n\x1c\x85éß日")
)
def test_token_ids_match_reference_encoder(codec, by_merging, text):
    assert codec.encode(pa.array([text], pa.string())).to_pylist() == [by_merging(text)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | st.text(WHITE_SPACE + "aà.") | st.text(" \n\xa0\x1c's1é")))
def test_encodes_whitespace_in_adjacent_texts(codec, by_merging, texts):
    ids = codec.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    assert ids.to_pylist() == [by_merging(text or "") for text in texts]


def test_custom_pattern_can_match_across_spaces():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a ": 256}
    ids = BpeTokenizer(ranks, r"\w+ ?").encode(pa.array(["a a b"]))
    assert (
        ids.to_pylist()
        == [make_reference_encoder(ranks, r"\w+ ?")("a a b")]
        == [[256, 256, ord("b")]]
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=30),
)
def test_respects_arbitrary_merge_ranks(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    ids = BpeTokenizer(ranks).encode(pa.array([text], pa.string()))
    assert ids.to_pylist() == [make_reference_encoder(ranks)(text)]


def test_round_trips_edge_case_and_very_long_texts(spark, ranks, by_merging):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", " " * 5000 + "a", "ab" * 10**6]
    rows = collect_sorted_by_id(decode(encode(documents(spark, texts), ranks), ranks))
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    for row, text in zip(rows, texts[:-1]):
        assert row["token_ids"] == by_merging(text or "")


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = enumerate([None, [], [10**6], [-1], [None], [ranks[b"\xff"]]])
    result = decode(table(spark, rows, "doc_id long, token_ids array<int>"), ranks)
    assert [row["decoded"] for row in collect_sorted_by_id(result)] == [
        b"",
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


def test_handles_edge_case_and_empty_tables(spark, ranks):
    rows = [(1, "a", "old"), (1, "a", "old"), (None, "a", None)]
    result = encode(
        table(spark, rows, "doc_id long, text string, token_ids string"), ranks
    )
    assert [row["token_ids"] for row in collect_sorted_by_id(result)] == [
        [ranks[b"a"]]
    ] * 3
    assert encode(documents(spark, []), ranks).isEmpty()


def test_vocabulary_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="single byte"):
        read_ranks(str(tmp_path / "ranks"))


def test_report_matches_reference_on_sample(spark, samples, by_merging):
    data_dir = str(samples / "sf0.01")
    docs = collect_sorted_by_id(read_parquet_rows(data_dir, "documents"))
    for row, doc in zip(
        collect_sorted_by_id(token_report(spark, data_dir)), docs, strict=True
    ):
        ids = by_merging(doc["text"])
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            sha256(",".join(map(str, ids))),
        )
        assert row["decoded_sha256"] == sha256(doc["text"])


def test_piece_cache_memory_is_bounded():
    cache, peak_bytes = byte_bpe._PieceCache(list), 0
    for number in range(400_000):
        assert len(cache[f"{number:020}"]) == 80
        if number % 20_000 == 0:
            peak_bytes = max(
                peak_bytes, sum(map(sys.getsizeof, (cache, *cache, *cache.values())))
            )
    assert peak_bytes < 48 * 2**20


def test_cache_eviction_does_not_change_token_ids(ranks, by_merging, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 2000)
    monkeypatch.setattr(byte_bpe, "_PAIR_SLOTS", 7)
    # Generate synthetic words long enough to need several tokens each.
    digits_to_letters = str.maketrans("01234567", "aeinstré")
    text = " ".join(
        f"{number**7:o}".translate(digits_to_letters) for number in range(900)
    )
    assert (
        BpeTokenizer(ranks).encode(pa.array([text] * 2)).to_pylist()
        == [by_merging(text)] * 2
    )
