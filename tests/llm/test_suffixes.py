"""Test suffix arrays and their derived arrays against brute-force definitions."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.suffixes import (
    lcp_array,
    longest_previous_factors,
    nearest_smaller_indices,
    suffix_array,
)

thorough_settings = settings(max_examples=300, deadline=None, database=None)


@thorough_settings
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffix_order = suffix_array(np.array(symbols))
    assert suffix_order.tolist() == expected
    expected_lcp = [
        len(commonprefix([symbols[left:], symbols[right:]]))
        for left, right in zip(expected, expected[1:])
    ]
    assert lcp_array(np.array(symbols), suffix_order).tolist() == [0, *expected_lcp]


@thorough_settings
@given(st.lists(st.integers(0, 9), min_size=1, max_size=70))
def test_nearest_smaller_indices_match_brute_force(values):
    previous_smaller, next_smaller = nearest_smaller_indices(
        np.array(values), np.arange(len(values))
    )
    for position, value in enumerate(values):
        smaller_indices = [index for index, other in enumerate(values) if other < value]
        assert previous_smaller[position] == max(
            (index for index in smaller_indices if index < position), default=-1
        )
        assert next_smaller[position] == min(
            (index for index in smaller_indices if index > position),
            default=len(values),
        )


@thorough_settings
@given(
    st.lists(
        st.tuples(st.tuples(*[st.sampled_from([0, 1, 255])] * 4), st.integers(-2, 5)),
        min_size=1,
        max_size=40,
    )
)
def test_longest_previous_factors_match_brute_force(suffixes):
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other, other_position in suffixes
                if other_position < position
            ),
            default=0,
        )
        for suffix, position in suffixes
    ]
    rows, positions = zip(*suffixes)
    assert (
        longest_previous_factors(np.array(rows, np.uint8), np.array(positions)).tolist()
        == expected
    )
