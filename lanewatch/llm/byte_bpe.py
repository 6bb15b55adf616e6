"""Linear-time byte-level BPE, using backtracking over the longest vocabulary matches.

A token sequence is the BPE encoding if and only if re-encoding each adjacent pair on its own gives
the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
takes the longest match at each position, tries shorter ones until one is compatible with the
previous token, and backtracks if none is. Failed positions are never revisited.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from lanewatch.jobs import job
from lanewatch.llm.arrays import to_list_array, lengths_to_offsets, to_struct_array
from lanewatch.llm.columns import array_sha256
from lanewatch.llm.corpus import read_documents, with_struct_fields
from lanewatch.llm.tasks import broadcast_per_worker, value_lengths, sliced_udf

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for this vocabulary. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK_FILE_BYTES = 64 * 2**20

# Each Python worker has its own caches, so they are bounded by bytes rather than entry count.
_MEMO_BYTES = 40 * 2**20
_CACHE_BYTES_PER_ENTRY = 140
# A prime size distributes token pairs across all hash slots. Each slot takes eight bytes.
_PAIR_SLOTS = 1_048_573
_MAX_CACHED_PIECE_LENGTH = 64


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read Base64 tokens and their ranks, by default from ``RANK_FILE`` in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    if file.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{file} is too large to broadcast")
    entries = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{file} lacks a token for some single byte")
    return ranks


class _PieceCache(dict):
    """Cache of packed token ids for short pieces.

    Frequent pieces tend to be cached early, so the newer half is evicted when the cache is full.
    """

    def __init__(self, encode) -> None:
        self.encode = encode
        self.load = 0

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self.encode(piece.encode())).tobytes()
        if self.load >= _MEMO_BYTES:
            while self.load > _MEMO_BYTES // 2:
                evicted_piece, ids = self.popitem()
                self.load -= _CACHE_BYTES_PER_ENTRY + len(evicted_piece) + len(ids)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
            self.load += _CACHE_BYTES_PER_ENTRY + len(piece) + len(packed)
        return packed


class BpeTokenizer:
    """Encoder and decoder for a vocabulary. Tokens are Latin-1 strings, one character per byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self.automaton = ahocorasick.Automaton()
        self.next_shorter = {}
        reachable = {token for token in self.ranks if self._merged(token) == [token]}
        for token in reachable:
            self.automaton.add_word(token, token)
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self.next_shorter[token] = next(
                filter(reachable.__contains__, prefixes), ""
            )
        self.automaton.make_automaton()
        by_rank = {rank: token for token, rank in ranks.items()}
        self.spellings = pa.array(
            [*map(by_rank.get, range(max(by_rank) + 1)), None], pa.binary()
        )
        self.split = partial(regex.compile(pattern).findall, concurrent=False)
        self.numbers = {
            token: index for index, token in enumerate(self.next_shorter, 1)
        }
        self.verdicts = array("q", [0]) * _PAIR_SLOTS
        self.memo = _PieceCache(self.encode_piece)

    def compatible(self, left: str, right: str) -> bool:
        """Check whether encoding ``left + right`` gives the same two tokens.

        Each cache slot stores the key of its most recent pair, negated if incompatible.
        """
        pair_key = self.numbers[left] << 32 | self.numbers[right]
        signed_key = self.verdicts[pair_key % _PAIR_SLOTS]
        if signed_key != pair_key and signed_key != -pair_key:
            signed_key = (
                pair_key if self._merged(left + right) == [left, right] else -pair_key
            )
            self.verdicts[pair_key % _PAIR_SLOTS] = signed_key
        return signed_key > 0

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges, lowest rank first, to the bytes of one or two tokens."""
        parts, get_rank = list(text), self.ranks.get
        ranks = [get_rank(a + b, math.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) < math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts

    def encode_piece(self, data: bytes) -> list[int]:
        piece = data.decode("latin-1")
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest_matches = [""] * (len(piece) + 1)
        for last_index, token in self.automaton.iter(piece):
            longest_matches[last_index + 1 - len(token)] = token
        failed_positions, tokens = set(), []
        pos, token = 0, longest_matches[0]
        while pos < len(piece):
            end = pos + len(token)
            if not token:
                failed_positions.add(pos)
                previous_token = tokens.pop()
                pos, token = (
                    pos - len(previous_token),
                    self.next_shorter[previous_token],
                )
            elif end not in failed_positions and (
                not tokens or self.compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_matches[end]
            else:
                token = self.next_shorter[token]
        return [self.ranks[token] for token in tokens]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encode_cached = self.memo.__getitem__
        packed = [
            b"".join(map(encode_cached, self.split(text or "")))
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets(
            np.array([len(ids) // 4 for ids in packed], np.int64)
        )
        return to_list_array(offsets, np.frombuffer(b"".join(packed), np.int32))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        tokens = self.spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return pc.binary_join(
            to_list_array(lengths_to_offsets(value_lengths(token_ids)), tokens), b""
        )


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids`` to every row and, if ``verify`` is set, the round-trip ``decoded`` bytes.

    Each match of ``pattern`` is encoded independently, and tied merges are applied leftmost first.
    There are no special tokens. Null and empty texts produce no ids. Runs in linear time.
    """
    get_tokenizer = broadcast_per_worker(
        docs.sparkSession, BpeTokenizer, ranks, pattern
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = get_tokenizer().encode(texts)
        return to_struct_array(
            token_ids=ids,
            **({"decoded": get_tokenizer().decode(ids)} if verify else {}),
        )

    schema = "token_ids array<int>" + (", decoded binary" if verify else "")
    return with_struct_fields(docs, sliced_udf(encode_batch, schema)("text"))


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded`` bytes from ``token_ids``: empty for null input, null if an id is unknown."""
    get_tokenizer = broadcast_per_worker(df.sparkSession, BpeTokenizer, ranks)
    decode_udf = sliced_udf(lambda ids: get_tokenizer().decode(ids), "binary")
    return df.withColumn("decoded", decode_udf("token_ids"))


@job
def token_report(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Report each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return encode(
        read_documents(spark, data_dir), read_ranks(rank_file), verify=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        array_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
