"""Word tokenization and hashing."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    Words,
    window_hashes,
)
from tests.llm import brute_force

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aB9_ \n\v\x00é", "z" * 7, "y" * 30])).map("".join)
)


@pytest.mark.parametrize(
    "spelling", [WHITESPACE_TABLE, ALPHANUMERIC_TABLE], ids=["written", "alphanumeric"]
)
@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_are_equal_iff_words_are_equal(spelling, texts, window_size):
    if spelling == WHITESPACE_TABLE:
        expected = [brute_force.words(text) for text in texts]
    else:
        expected = [re.findall("[0-9a-zé]+", text.lower()) for text in texts]
    words = Words.of([text.encode() for text in texts], spelling)
    assert words.counts.tolist() == list(map(len, expected))
    windows = [
        window
        for tokens in expected
        for window in brute_force.windows(tokens, window_size)
    ]
    hashes = window_hashes(words.hashes(), window_size)[
        words.window_starts(window_size)
    ].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_spans_merge_within_a_text_but_not_across_texts():
    words = Words.of([b"a b c d e", b"", b"f g h"])
    spans, covered_counts = words.merge_spans(
        np.array([5, 3, 0, 4, 3]), np.array([7, 4, 2, 5, 4])
    )
    assert [
        [tuple(span.values()) for span in text_spans]
        for text_spans in spans.to_pylist()
    ] == [
        [(0, 2), (3, 5)],
        [],
        [(0, 2)],
    ]
    assert covered_counts.tolist() == [4, 0, 2]
