"""A linear support vector machine on features stored as a sparse matrix times a dense basis."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import RaggedArray

_NEWTON_STEPS = 30
_DENSE_ROWS = 512


@dataclass(frozen=True)
class Features:
    """A feature matrix factored as sparse rows (``columns`` and ``values``) times ``basis``."""

    columns: RaggedArray
    values: np.ndarray
    basis: np.ndarray

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        products = self.values * (self.basis @ weights)[self.columns.values]
        return self.columns.reduce(np.add, products)

    def coordinates(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Project rows onto the basis in batches, yielding row indices and dense coordinates."""
        value_indices = RaggedArray(np.arange(len(self.values)), self.columns.bounds)
        for batch in np.array_split(rows, len(rows) // _DENSE_ROWS + 1):
            indices = value_indices.take(batch)
            dense = np.zeros((len(batch), len(self.basis)), self.basis.dtype)
            dense[indices.owners, self.columns.values[indices.values]] = self.values[
                indices.values
            ]
            yield batch, dense @ self.basis


def solve_svm(
    features: Features, signed_labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimise the L2-regularized squared hinge loss with Newton's method."""

    def compute_hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signed_labels * (features @ weights), 0)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.square(compute_hinge_losses(weights)).sum()
            + l2_penalty * weights @ weights
        )

    weights = np.zeros(features.basis.shape[1])
    for _ in range(_NEWTON_STEPS):
        hessian = l2_penalty * np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for rows, support_vectors in features.coordinates(
            np.flatnonzero(compute_hinge_losses(weights))
        ):
            hessian += support_vectors.T @ support_vectors
            rhs += signed_labels[rows] @ support_vectors
        # Avoid ``np.linalg.solve``: OpenBLAS's threaded LU can hang in a process that has forked.
        eigvals, eigvecs = np.linalg.eigh(hessian)
        step = eigvecs @ (rhs @ eigvecs / eigvals) - weights
        if np.abs(step).max() < 1e-3:
            break
        weights = min(
            (weights + step / 2**halvings for halvings in range(5)), key=compute_loss
        )
    return weights
