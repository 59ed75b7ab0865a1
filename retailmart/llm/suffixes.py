"""Vectorised suffix arrays, longest previous factors (LPF) and minimisers for byte strings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from retailmart.llm.arrays import RaggedArray, run_start_mask
from retailmart.llm.hashing import hash_multipliers, sliding_uint64

_MAX_RUN = 1024


class MinimiserRuns(NamedTuple):
    """Runs of ``count`` windows sharing a minimiser, beginning at offset ``start`` of text ``row``."""

    minimiser: np.ndarray
    row: np.ndarray
    start: np.ndarray
    count: np.ndarray


def gram_bytes(window: int) -> int:
    """Return the n-gram length in bytes used for minimisers: about half the window length."""
    return 8 * max(window // 16, 1)


def minimiser_runs(texts: RaggedArray, window: int) -> MinimiserRuns:
    """Group all sliding windows of ``texts`` into consecutive runs that share a minimiser.

    A window's minimiser is the minimum hash of its n-grams, so identical windows share it.
    """
    gram_length = gram_bytes(window)
    multipliers = hash_multipliers(gram_length // 8 + 1)
    block_hashes = (
        sliding_uint64(np.append(texts.values, np.zeros(window, np.uint8)))
        * multipliers[-1]
    )
    block_hashes ^= block_hashes >> 32
    num_grams = len(block_hashes) - gram_length
    min_hashes = block_hashes[:num_grams] * multipliers[0]
    for block in range(1, gram_length // 8):
        min_hashes += (
            block_hashes[8 * block : 8 * block + num_grams] * multipliers[block]
        )
    covered = 1
    grams_per_window = window - gram_length + 1
    while step := min(covered, grams_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    is_run_start = run_start_mask(min_hashes)
    is_run_start[::_MAX_RUN] = is_run_start[texts.offsets[:-1][texts.lengths > 0]] = (
        True
    )
    starts = np.flatnonzero(is_run_start)
    row = np.repeat(
        np.arange(len(texts.lengths)), np.diff(np.searchsorted(starts, texts.offsets))
    )
    stops = np.minimum(
        np.append(starts[1:], len(min_hashes)), texts.offsets[row + 1] - window + 1
    )
    has_full_window = stops > starts
    starts = starts[has_full_window]
    stops = stops[has_full_window]
    row = row[has_full_window]
    return MinimiserRuns(
        min_hashes[starts].view(np.int64),
        row,
        starts - texts.offsets[row],
        stops - starts,
    )


def longest_previous_factors(
    content: np.ndarray, starts: np.ndarray, order_keys: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with any suffix of a smaller order key.

    Suffixes begin at ``starts``. They are sorted and compared on their first ``max_length`` bytes,
    and each must be at least that long. In suffix order, common prefix length never increases with
    distance, so the best earlier match is the nearest suffix with a smaller key on either side. See
    Crochemore and Ilie (2008).
    """
    # Randomise the order of equal suffixes to keep the search for a smaller key short.
    permutation = np.random.default_rng(0).permutation(len(starts))
    prefixes = sliding_window_view(content, max_length)[starts[permutation]]
    order = np.argsort(prefixes.view(f"S{max_length}").ravel())
    suffix_array = permutation[order]
    prefixes = prefixes.take(order, axis=0)

    keys_by_rank = order_keys[suffix_array]
    last_rank = len(starts) - 1
    left = previous_smaller(keys_by_rank)
    right = last_rank - previous_smaller(keys_by_rank[::-1])[::-1]
    lpf = np.zeros(len(starts), np.int64)
    for neighbour in (left, right):
        ranks = np.flatnonzero((neighbour >= 0) & (neighbour <= last_rank))
        mismatches = np.ones((len(ranks), max_length + 1), bool)
        current_prefixes = prefixes.take(ranks, axis=0)
        neighbour_prefixes = prefixes.take(neighbour[ranks], axis=0)
        np.not_equal(
            current_prefixes, neighbour_prefixes, out=mismatches[:, :max_length]
        )
        suffixes = suffix_array[ranks]
        lpf[suffixes] = np.maximum(lpf[suffixes], mismatches.argmax(axis=1))
    return lpf


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1, using pointer jumping."""
    nearest = np.arange(len(values)) - 1
    unresolved = np.arange(1, len(values))
    while len(unresolved):
        candidates = nearest[unresolved]
        unresolved = unresolved[
            (candidates >= 0) & (values[candidates] >= values[unresolved])
        ]
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
