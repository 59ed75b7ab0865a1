"""Tests for executor-side kernels against pure-Python reference implementations."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailmart.llm.arrays import as_byte_arrays, slice_batches_by_group
from retailmart.llm.hashing import (
    character_shingles,
    minhashes,
    required_matches,
    word_shingles,
)
from retailmart.llm.packing_plan import non_negative_least_squares, plan_patterns
from retailmart.llm.suffixes import longest_previous_factors, minimiser_runs
from retailmart.llm.union_find import find_component_roots
from tests.llm.corpora import reference_components, random_text

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
texts = st.lists(st.text("aA é\n\x00\xa0😀", max_size=40), max_size=6)


def assert_hashed_one_to_one(hashes, expected):
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    items = [item for row in expected for item in row]
    assert (
        len(set(zip(items, hashes.values)))
        == len(set(items))
        == len(set(hashes.values))
    )


@hypothesis_settings
@given(texts)
def test_word_shingle_hashes_match_iff_words_match(texts):
    word_lists = [
        re.findall(r"[^\x20\x09-\x0d]+", text.replace("A", "a")) for text in texts
    ]
    expected = [
        [
            tuple(words[pos : pos + 3])
            for pos in range(max(len(words) - 2, min(len(words), 1)))
        ]
        for words in word_lists
    ]
    assert_hashed_one_to_one(
        word_shingles(pa.array(["skipped", *texts])[1:], 3), expected
    )


@hypothesis_settings
@given(texts)
def test_character_shingles_count_code_points(texts):
    expected = [
        [text[pos : pos + 4] for pos in range(max(len(text) - 3, min(len(text), 1)))]
        for text in texts
    ]
    assert_hashed_one_to_one(
        character_shingles(pa.array(["skipped", *texts])[1:], 4), expected
    )


@pytest.mark.parametrize("dtype", [np.uint32, np.uint64])
def test_minhash_match_counts_follow_binomial_distribution(dtype):
    rng = random.Random(1)
    prefixes = [random_text(rng, 84) for _ in range(1500)]
    text_arrays = [
        pa.array([f"{prefix} {random_text(rng, 10)}" for prefix in prefixes])
        for _ in range(2)
    ]
    left, right = (
        minhashes(word_shingles(text_array, 5), 64, dtype) for text_array in text_arrays
    )
    matches = (left == right).sum(axis=1)
    assert matches.mean() == pytest.approx(64 * 0.8, abs=0.4)
    assert matches.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.15)
    assert matches.min() >= required_matches(64, 0.8, 1e-6)


@hypothesis_settings
@given(st.lists(st.text("ab", max_size=90), max_size=5), st.sampled_from([8, 13, 50]))
def test_minimiser_runs_cover_each_window_once_with_consistent_keys(texts, window):
    runs = minimiser_runs(as_byte_arrays(pa.array(texts * 2, pa.string())), window)
    actual = [
        (row, start + n, key)
        for key, row, start, count in zip(*runs)
        for n in range(count)
    ]
    expected_positions = [
        (n, pos)
        for n, text in enumerate(texts * 2)
        for pos in range(len(text) - window + 1)
    ]
    assert [entry[:2] for entry in actual] == expected_positions
    window_keys = {
        ((texts * 2)[row][pos : pos + window], key) for row, pos, key in actual
    }
    assert len(window_keys) == len(dict(window_keys))


@hypothesis_settings
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 200]), st.integers(-2, 3)), min_size=6)
)
def test_longest_previous_factors(pairs):
    content = bytes(byte for byte, _ in pairs)
    order_keys = [order_key for _, order_key in pairs][:-5]
    expected = [
        max(
            (
                len(
                    commonprefix(
                        [content[pos : pos + 6], content[other_pos : other_pos + 6]]
                    )
                )
                for other_pos in range(len(order_keys))
                if order_keys[other_pos] < order_key
            ),
            default=0,
        )
        for pos, order_key in enumerate(order_keys)
    ]
    arrays = (
        np.frombuffer(content, np.uint8),
        np.arange(len(order_keys)),
        np.array(order_keys),
    )
    assert longest_previous_factors(*arrays, 6).tolist() == expected


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_union_find(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(find_component_roots(src, dst, 30))) == reference_components(
        range(30), edges
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9))
def test_groups_are_not_split_across_batches(keys, batch_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in slice_batches_by_group(
            table.to_batches(batch_rows), ["key"], limit=100
        )
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


@pytest.mark.parametrize("seed", range(5))
def test_non_negative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 40))
    target = rng.normal(2, 3, 12)
    solution = non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0
    assert negative_gradient.max() < 1e-6
    assert np.abs(negative_gradient[solution > 0]).max() < 1e-6


@hypothesis_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**11), min_size=1, max_size=24))
def test_patterns_pack_each_piece_exactly_once(counts):
    packed_counts = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts]), depth=3):
        assert 0 < sum(size * count for size, count in pattern.items()) <= len(counts)
        packed_counts.update({size: count * repeats for size, count in pattern.items()})
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_fitted_patterns_beat_greedy_packing():
    # Greedy longest-first packing would pair the length-4 pieces and need 1167 sequences.
    histogram = np.zeros(11, np.int64)
    histogram[[3, 4]] = 2000, 1000
    assert plan_patterns(histogram, depth=3) == [({4: 1, 3: 2}, 1000)]
