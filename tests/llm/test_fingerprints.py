from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lanewatch.llm.fingerprints import LARGE_GROUP_THRESHOLD, group_by_fingerprint
from lanewatch.llm.words import TokenizedTexts
from tests.llm.made_up import split_on_whitespace


@given(
    st.lists(
        st.none() | st.text("aB \n\x00é", max_size=60) | st.text("ab", min_size=30)
    )
)
def test_tokenizes_and_hashes_words(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word.encode() for text in texts for word in split_on_whitespace(text)]
    assert tokenized.spelled().to_pylist() == expected
    assert tokenized.counts.tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_hot_fingerprint_is_split_into_bounded_batches():
    hot_key, pair_key = 7, 8

    def make_block(index):
        fingerprints = [hot_key] * 10 + [pair_key if index in (0, 99) else 100 + index]
        return np.array([fingerprints, [index] * 11, range(11), [0] * 11])

    batches = list(group_by_fingerprint(map(make_block, range(100)), room=100))
    counts = Counter(
        (fingerprint, is_large_group)
        for groups in batches
        for fingerprint, is_large_group in zip(
            groups.fingerprints.tolist(), groups.crowded.tolist()
        )
    )
    assert counts == {(hot_key, True): 1000, (pair_key, False): 2}
    assert (
        max(len(groups.fingerprints) for groups in batches)
        <= 100 + LARGE_GROUP_THRESHOLD
    )
