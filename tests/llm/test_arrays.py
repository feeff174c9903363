"""Test the executor-side NumPy helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm.compact_windows import compact_windows
from reelsift.llm.ragged import RaggedArray, covered_intervals
from reelsift.llm.words import (
    Words,
    hash_char_ngrams,
    mix64,
    odd_multipliers,
    hash_shingles,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words

TEXTS = st.lists(
    st.none()
    | st.text("abAB é\n\t \x00", max_size=40)
    | st.sampled_from(EDGE_CASE_TEXTS),
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None)


def assert_same_partition(hashes, items):
    assert (
        len(set(zip(hashes, items, strict=True))) == len(set(hashes)) == len(set(items))
    )


@hypothesis_settings
@given(TEXTS)
def test_word_and_shingle_hashes_match_iff_inputs_are_equal(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = list(map(split_words, texts))
    vocabulary, codes = words.distinct()
    assert [vocabulary.take(row).to_pylist() for row in codes] == expected
    shingles = [
        tuple(row[start : start + 3])
        for row in expected
        for start in range(len(row) - 2)
    ]
    assert_same_partition(words.hashes().values.tolist(), sum(expected, []))
    assert_same_partition(hash_shingles(words.hashes(), 3).values.tolist(), shingles)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_char_ngrams_are_taken_from_space_padded_words(size):
    words = ["a", "größe", "größer", "日本語日本語日本", "a"]
    expected = [
        f" {word} "[start : start + size]
        for word in words
        for start in range(len(word) + 3 - size)
    ]
    assert_same_partition(
        hash_char_ngrams(pa.array(words), size).values.tolist(), expected
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 9))),
    st.integers(1, 3),
)
def test_covered_intervals_match_points_with_minimum_coverage(intervals, min_coverage):
    groups, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    points = [
        (group, point)
        for group, start, length in intervals
        for point in range(start, start + length)
    ]
    actual = list(
        zip(*covered_intervals(groups, starts, starts + lengths, min_coverage))
    )
    expected = {point for point in points if points.count(point) >= min_coverage}
    assert {
        (group, point) for group, start, stop in actual for point in range(start, stop)
    } == expected
    assert not any((group, stop) in expected for group, _, stop in actual)


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=30), max_size=4), st.integers(1, 8)
)
def test_each_long_subsequence_maps_to_one_window_with_matching_min_hash(rows, width):
    tokens = RaggedArray.from_lengths(
        mix64(np.array(sum(rows, []), np.uint64)), [len(row) for row in rows]
    )
    windows = compact_windows(tokens, width, odd_multipliers(1))
    for row, hashes in enumerate(
        tokens.with_values(tokens.values * odd_multipliers(1))
    ):
        for start in range(len(hashes)):
            for stop in range(start + width, len(hashes) + 1):
                is_candidate = (
                    (windows.left <= start)
                    & (start <= windows.centre)
                    & (windows.centre < stop)
                )
                window_hashes = windows.min_hash[
                    (windows.row == row) & is_candidate & (stop <= windows.right)
                ]
                assert window_hashes.tolist() == [hashes[start:stop].min()]


@pytest.mark.parametrize("n_distinct", [1, 100_000])
def test_window_count_is_bounded_even_for_repetitive_text(n_distinct):
    tokens = RaggedArray.from_lengths(
        mix64(np.arange(100_000, dtype=np.uint64) % n_distinct + 1), [100_000]
    )
    assert (
        len(compact_windows(tokens, 46, odd_multipliers(1)).row)
        < 1.1 * 2 * 100_000 / 47
    )
