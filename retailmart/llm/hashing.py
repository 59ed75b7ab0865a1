"""Vectorised word hashing, shingling and MinHash signatures for batches of texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from retailmart.llm.arrays import RaggedArray, as_byte_arrays, ragged_ranges

# Entry n keeps the first n bytes of a little-endian word.
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` deterministic pseudorandom odd multipliers."""
    return splitmix64(np.arange(count)) | 1


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset of ``content``, zero-padding the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), "<u8", padded, strides=(1,))


def word_hashes(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the word hashes of each text and the byte length of each word.

    Texts are split on ASCII whitespace, and only ASCII letters are lower-cased.
    """
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    content = as_byte_arrays(
        pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    )
    is_word_byte = (content.values != 0x20) & (
        (content.values < 0x09) | (content.values > 0x0D)
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = _span_hashes(content.values, starts, lengths)
    return RaggedArray(hashes, np.searchsorted(starts, content.offsets)), lengths


def shingles(tokens: RaggedArray, size: int) -> RaggedArray:
    """Hash each window of ``size`` tokens per row. A shorter non-empty row yields one shingle."""
    pad_lengths = np.where(tokens.lengths > 0, np.maximum(size - tokens.lengths, 0), 0)
    pad_offsets = np.append(
        np.repeat(tokens.offsets[1:], pad_lengths),
        np.full(size - 1, tokens.offsets[-1]),
    )
    padded = RaggedArray.of_lengths(
        np.insert(tokens.values, pad_offsets, 0), tokens.lengths + pad_lengths
    )
    n_windows = padded.offsets[-1]
    hashes = np.zeros(n_windows, np.uint64)
    for offset, multiplier in enumerate(hash_multipliers(size)):
        hashes += padded.values[offset : offset + n_windows] * multiplier
    n_partial = np.minimum(padded.lengths, size - 1)
    is_complete = np.ones(n_windows, bool)
    is_complete[ragged_ranges(padded.offsets[1:] - n_partial, n_partial).values] = False
    return RaggedArray.of_lengths(
        splitmix64(hashes[is_complete]), padded.lengths - n_partial
    )


def word_shingles(texts: pa.Array, size: int) -> RaggedArray:
    """Hash each shingle of ``size`` words, or all words together if the text has fewer."""
    return shingles(word_hashes(texts)[0], size)


def character_shingles(texts: pa.Array, size: int) -> RaggedArray:
    """Hash each shingle of ``size`` code points, or the whole text if it is shorter."""
    code_points = np.frombuffer(
        as_byte_arrays(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(texts).to_numpy()
    return shingles(RaggedArray.of_lengths(code_points + np.uint64(1), lengths), size)


def minhashes(
    hash_sets: RaggedArray, n_permutations: int, dtype: type[np.unsignedinteger]
) -> np.ndarray:
    """Return a MinHash signature of length ``n_permutations`` per set. Empty sets get all zeros."""
    values = hash_sets.values.astype(dtype)
    non_empty = hash_sets.lengths > 0
    starts = hash_sets.offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    minima = np.empty((n_permutations, len(starts)), dtype)
    for multiplier, output_row in zip(
        hash_multipliers(n_permutations).astype(dtype), minima
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=output_row
        )
    signatures = np.zeros((len(non_empty), n_permutations), dtype)
    signatures[non_empty] = minima.T
    return signatures


def required_matches(n_permutations: int, similarity: float, miss_rate: float) -> int:
    """Return the MinHash match count pairs at ``similarity`` reach, allowing for ``miss_rate``."""
    cdf = 0.0
    for matches in range(n_permutations):
        n_combinations = math.comb(n_permutations, matches)
        cdf += (
            n_combinations
            * similarity**matches
            * (1 - similarity) ** (n_permutations - matches)
        )
        if cdf > miss_rate:
            return max(matches, 1)
    return n_permutations


def _span_hashes(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans. Most fit in one uint64; longer spans add a hash per extra 8-byte chunk."""
    chunks = sliding_uint64(content)
    hashes = splitmix64(
        chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_indices = ragged_ranges(
        np.ones_like(long_spans), (lengths[long_spans] - 1) // 8
    )
    span_ids = np.repeat(long_spans, tail_indices.lengths)
    offsets = 8 * tail_indices.values
    tail_chunks = (
        chunks[starts[span_ids] + offsets]
        & _BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += tail_indices.reduce(
        np.add, splitmix64(tail_chunks ^ splitmix64(offsets))
    )
    return splitmix64(hashes)
