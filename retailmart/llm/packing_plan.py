"""Plan how many sequences to pack with each combination of piece lengths.

The plan depends only on the histogram of lengths, so its cost does not grow with the corpus. See
Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``pieces[size]`` pieces of each size."""

    pieces: Counter[int]
    repeats: int


def plan_patterns(histogram: np.ndarray, depth: int) -> list[PackingPattern]:
    """Return patterns that cover exactly ``histogram[size]`` pieces of each size >= 1.

    The histogram's last index is the capacity. Repeat counts for all combinations of at most
    ``depth`` pieces that fill it are fitted to the histogram and rounded. Any remaining pieces are
    packed greedily.
    """
    capacity = len(histogram) - 1
    candidates = [
        Counter(sizes) for sizes in _integer_partitions(capacity, depth, capacity)
    ]
    # Measure residuals in tokens, not pieces: a long leftover piece wastes more than a short one.
    token_matrix = np.zeros((capacity + 1, len(candidates)))
    for column, piece_counts in enumerate(candidates):
        for size, count in piece_counts.items():
            token_matrix[size, column] = size * count
    fitted_repeats = non_negative_least_squares(
        token_matrix, histogram * np.arange(capacity + 1.0)
    )

    remaining = Counter(dict(enumerate(histogram.tolist())))
    patterns = [
        _allocate_pieces(
            remaining,
            Counter({s: n for s, n in candidates[column].items() if remaining[s]}),
            repeats,
        )
        for column in np.argsort(-fitted_repeats, kind="stable")
        if (repeats := round(fitted_repeats[column]))
    ]
    while piece_counts := _pack_greedily(remaining, capacity):
        patterns.append(_allocate_pieces(remaining, piece_counts, remaining.total()))
    return [pattern for pattern in patterns if pattern.pieces and pattern.repeats]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimises ``||matrix @ x - target||`` (Lawson-Hanson algorithm)."""
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, np.int64)
    tolerance = 1e-9 * np.abs(target @ matrix).max()
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        while (unconstrained := _least_squares(matrix[:, active], target)).min(
            initial=1
        ) <= 0:
            # Step towards the unconstrained solution until a coefficient hits zero, then drop it.
            current = solution[active]
            step_sizes = np.where(
                unconstrained <= 0,
                current / np.maximum(current - unconstrained, 1e-200),
                np.inf,
            )
            solution[active] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[active[step_sizes.argmin()]] = 0
            active = np.delete(active, step_sizes.argmin())
        solution[active] = unconstrained
    return solution


def _least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrix.T @ matrix, target @ matrix)


def _integer_partitions(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into at most ``depth`` descending parts <= ``max_size``."""
    if total == 0:
        yield ()
    elif depth > 0:
        for size in range(min(total, max_size), (total - 1) // depth, -1):
            yield from (
                (size, *rest)
                for rest in _integer_partitions(total - size, depth - 1, size)
            )


def _pack_greedily(remaining: Counter[int], free_space: int) -> Counter[int]:
    """Fill one sequence by repeatedly choosing the longest remaining piece that fits."""
    piece_counts: Counter[int] = Counter()
    for size in range(free_space, 0, -1):
        if count := min(remaining[size], free_space // size):
            piece_counts[size] = count
            free_space -= size * count
    return piece_counts


def _allocate_pieces(
    remaining: Counter[int], piece_counts: Counter[int], max_repeats: int
) -> PackingPattern:
    """Allocate up to ``max_repeats`` sequences, subtracting their pieces from ``remaining``."""
    repeats = min(
        [
            max_repeats,
            *(remaining[size] // count for size, count in piece_counts.items()),
        ]
    )
    remaining.subtract({size: count * repeats for size, count in piece_counts.items()})
    return PackingPattern(piece_counts, repeats)
