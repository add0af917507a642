import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.llm.suffix_array import (
    build_lcp_array,
    find_matching_ranges,
    build_suffix_array,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 20]), max_size=40
).map(b"".join)
hypothesis_settings = settings(max_examples=150, deadline=None, derandomize=True)


@hypothesis_settings
@given(REPETITIVE_BYTES | st.binary(max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    adjacent_pairs = zip([len(text), *expected], expected, strict=False)
    expected_lcp = [
        len(os.path.commonprefix([text[previous:], text[current:]]))
        for previous, current in adjacent_pairs
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


def test_sorts_symbols_too_wide_to_bit_pack():
    symbols = np.random.default_rng(0).choice([0, 5, 2**60], 200)
    assert build_suffix_array(symbols).tolist() == sorted(
        range(200), key=lambda start: symbols[start:].tolist()
    )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(-1, 3), max_size=15)
)
def test_search_finds_all_occurrences_of_every_pattern_substring(text, pattern):
    symbols = np.array([*text, 9])
    suffix_array = build_suffix_array(symbols)
    actual = set()
    for length, *matches in find_matching_ranges(
        symbols, suffix_array, np.array([*pattern, -1])
    ):
        for start, low, high in zip(*matches, strict=True):
            actual |= {(start, length, offset) for offset in suffix_array[low:high]}
    assert actual == {
        (start, length, offset)
        for start in range(len(pattern))
        for length in range(1, len(pattern) - start + 1)
        for offset in range(len(text))
        if text[offset : offset + length] == pattern[start : start + length]
    }
