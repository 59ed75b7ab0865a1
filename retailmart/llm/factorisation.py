"""A second-order factorisation machine for binary classification. See Rendle (2010).

Each feature has a linear weight and a latent factor vector, and each pairwise interaction is the
dot product of two such vectors. The interaction term is computed as half the difference between the
squared sum and the sum of squares, so scoring is linear in the number of non-zero features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from retailmart.llm.arrays import RaggedArray


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse rows of feature ``indices`` and aligned ``values``. Rows must be non-empty."""

    indices: RaggedArray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseFeatures:
        values = RaggedArray(self.values, self.indices.offsets).take(row_indices).values
        return SparseFeatures(self.indices.take(row_indices), values)

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, self.indices.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch training with Adam and logistic loss."""

    rank: int = 4
    steps: int = 400
    batch_rows: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a ``bias``, linear ``weights`` and latent ``factors`` (a column per feature)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        labels: np.ndarray,
        l2_penalties: np.ndarray,
        config: TrainingConfig,
    ) -> FactorisationMachine:
        """Fit a model to 0/1 labels. ``l2_penalties`` are per-feature Gaussian prior precisions.

        If either class is missing, training is skipped and the model predicts the smoothed mean.
        """
        n_rows = len(labels)
        n_positives = int(labels.sum())
        model = cls(
            np.log([(n_positives + 1) / (n_rows - n_positives + 1)], dtype=np.float32),
            np.zeros(len(l2_penalties), np.float32),
            np.zeros((config.rank, len(l2_penalties)), np.float32),
        )
        if 0 < n_positives < n_rows:
            model._descend(
                features, labels, (l2_penalties / n_rows).astype(np.float32), config
            )
        return model

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return self._forward(features)[0]

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(features.indices.values, axis=1) * features.values
        factor_sums = features.row_sums(terms)
        linear = self.weights[features.indices.values] * features.values
        unary_sums = features.row_sums(linear - np.einsum("ij,ij->j", terms, terms) / 2)
        logits = (
            self.bias + unary_sums + np.square(factor_sums).sum(axis=0) / 2
        ).astype(np.float64)
        return (1 + np.tanh(logits / 2)) / 2, terms, factor_sums

    def _gradients(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> list[np.ndarray]:
        probabilities, terms, factor_sums = self._forward(features)
        errors = (probabilities - labels) / len(labels)
        lengths = features.indices.lengths
        linear_grads = np.repeat(errors, lengths) * features.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(features.indices.values, values, len(self.weights))

        cross_terms = np.repeat(factor_sums, lengths, axis=1) - terms
        factor_grads = np.array(
            [sum_by_feature(linear_grads * term) for term in cross_terms], np.float32
        )
        return [errors.sum(keepdims=True), sum_by_feature(linear_grads), factor_grads]

    def _descend(
        self,
        features: SparseFeatures,
        labels: np.ndarray,
        weight_decay: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        rng = np.random.default_rng(config.seed)
        self.factors[:] = rng.normal(0, 0.01, self.factors.shape)
        parameters = [self.bias, self.weights, self.factors]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        for step in range(1, config.steps + 1):
            batch_indices = rng.integers(len(labels), size=config.batch_rows)
            gradients = self._gradients(
                features.take(batch_indices), labels[batch_indices]
            )
            gradients[1] += weight_decay * self.weights
            gradients[2] += weight_decay * self.factors
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                config.learning_rate * bias_correction * (1 - (step - 1) / config.steps)
            )
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                # The large epsilon damps updates for rarely seen features.
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
