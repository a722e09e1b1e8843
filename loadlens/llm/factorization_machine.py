"""A factorisation machine for binary classification on sparse features.

Each feature has a linear weight and a latent vector, and each pair of features contributes the dot
product of their vectors. The sum over all pairs equals half the difference between the squared sum
and the sum of squares, so the cost per row is linear in its number of features.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from loadlens.llm.batches import enumerate_runs

_BATCH_SIZE = 64
_RATE, _SHRINKAGE = 0.1, 0.003


class SparseRows(NamedTuple):
    """Feature indices and values in compressed sparse row (CSR) format. Rows must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = np.diff(self.offsets)[row_indices]
        output_rows, positions = enumerate_runs(lengths)
        entry_indices = self.offsets[row_indices][output_rows] + positions
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return SparseRows(
            self.features[entry_indices], self.values[entry_indices], offsets
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Column ``f`` of ``weights`` holds feature ``f``'s linear weight, then its latent vector."""

    weights: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._evaluate(rows)[0]

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        steps: int,
    ) -> FactorizationMachine:
        """Minimise the log loss with AdaGrad. With no training rows, every prediction is 0.5."""
        rng = np.random.default_rng(0)
        model = cls(np.zeros((1 + rank, n_features), np.float32))
        seen_features = np.flatnonzero(np.bincount(rows.features))
        model.weights[1:, seen_features] = 0.01 * rng.standard_normal(
            (rank, len(seen_features))
        )
        squared_gradient_sums = np.ones_like(model.weights)
        for _ in range(steps if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            active_features, gradients = model.slopes(
                rows.take(batch_indices), labels[batch_indices]
            )
            gradients += _SHRINKAGE * _BATCH_SIZE * model.weights[:, active_features]
            squared_gradient_sums[:, active_features] += gradients**2
            model.weights[:, active_features] -= (
                _RATE * gradients / np.sqrt(squared_gradient_sums[:, active_features])
            )
        return model

    def slopes(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features in ``rows`` and the summed log loss gradient for their weights."""
        probabilities, terms, sums = self._evaluate(rows)
        lengths = np.diff(rows.offsets)
        entry_gradients = np.repeat(sums, lengths, axis=1) - terms
        entry_gradients[0] = 1
        entry_gradients *= np.repeat(probabilities - labels, lengths) * rows.values
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        return active_features, np.stack(
            [np.bincount(inverse, gradient) for gradient in entry_gradients]
        )

    def _evaluate(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = rows.offsets[:-1]
        terms = self.weights.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, starts, axis=1)
        sums_of_squares = np.add.reduceat(terms[1:] ** 2, starts, axis=1)
        logits = (
            sums[0]
            + (sums[1:].astype(np.float64) ** 2 - sums_of_squares).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
