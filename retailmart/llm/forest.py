"""A forest of random-projection spill trees."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from retailmart.llm.hashing import splitmix64

_PLANES_PER_LEVEL = 16
_PATH_BITS = 48
_LEAF_BATCH_SIZE = 1024


@dataclass(frozen=True)
class RandomProjectionForest:
    """Trees with hyperplanes derived from ``seed``, so any task can route vectors through any tree.

    A vector within ``spill`` standard deviations of a hyperplane goes to both children. Hyperplanes
    pass through the origin, so the probability of splitting a pair depends only on its cosine
    similarity.
    """

    trees: int
    depth: int
    spill: float
    seed: int

    @classmethod
    def sized(
        cls,
        n_leaves: float,
        threshold: float,
        miss_rate: float,
        spill: float,
        seed: int,
    ) -> RandomProjectionForest:
        """Size a forest for ``n_leaves`` and a target ``miss_rate`` at the cosine ``threshold``."""
        normal = NormalDist()
        residual_std = math.sqrt(max(1 - threshold**2, 1e-12))
        depth = max(
            math.ceil(math.log(max(n_leaves, 1)) / -math.log(normal.cdf(spill))), 1
        )
        # A hyperplane splits a pair if the vectors fall outside the spill margin on opposite sides.
        projections = np.arange(spill, 6, 0.001)
        split_probability = 0.002 * sum(
            normal.pdf(projection)
            * normal.cdf((-spill - threshold * projection) / residual_std)
            for projection in projections
        )
        tree_miss_rate = max(1 - (1 - split_probability) ** depth, miss_rate)
        return cls(
            math.ceil(math.log(miss_rate) / math.log(tree_miss_rate)),
            depth,
            spill,
            seed,
        )

    def leaves(
        self, unit_vectors: np.ndarray, tree_ids: Iterable[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return leaf assignments as aligned row indices and leaf ids. Leaf ids encode the tree."""
        rows, leaf_ids = zip(
            *(self._descend(unit_vectors, tree_id) for tree_id in tree_ids)
        )
        return np.concatenate(rows), np.concatenate(leaf_ids)

    def met_before(self, unit_vectors: np.ndarray, leaf_id: int) -> np.ndarray:
        """Return a boolean matrix of the pairs that share a leaf with an id below ``leaf_id``."""
        rows, leaf_ids = self.leaves(unit_vectors, range((leaf_id >> _PATH_BITS) + 1))
        prior_leaves, columns = np.unique(
            leaf_ids[leaf_ids < leaf_id], return_inverse=True
        )
        rows = rows[leaf_ids < leaf_id]
        shares_leaf = np.zeros((len(unit_vectors), len(unit_vectors)), bool)
        for start in range(0, len(prior_leaves), _LEAF_BATCH_SIZE):
            membership = np.zeros(
                (len(unit_vectors), min(len(prior_leaves) - start, _LEAF_BATCH_SIZE)),
                np.float32,
            )
            in_batch = (columns >= start) & (columns < start + _LEAF_BATCH_SIZE)
            membership[rows[in_batch], columns[in_batch] - start] = 1
            shares_leaf |= membership @ membership.T > 0
        return shares_leaf

    def _descend(
        self, unit_vectors: np.ndarray, tree_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([self.seed, tree_id])
        rows = np.arange(len(unit_vectors))
        nodes = np.ones(len(unit_vectors), np.int64)
        for _ in range(self.depth):
            planes = rng.standard_normal((_PLANES_PER_LEVEL, unit_vectors.shape[1]))
            projections = (
                unit_vectors[rows] * planes[splitmix64(nodes) % _PLANES_PER_LEVEL]
            ).sum(axis=1)
            left_mask = projections <= self.spill
            right_mask = projections > -self.spill
            rows = np.append(rows[left_mask], rows[right_mask])
            nodes = np.append(2 * nodes[left_mask], 2 * nodes[right_mask] + 1)
        return rows, nodes + (tree_id << _PATH_BITS)
