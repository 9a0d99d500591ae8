"""Sparse multinomial logistic regression, trained by follow-the-regularized-leader with an elastic net penalty.

Implements FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
Weights are stored only for indexed (feature, label) pairs, called *cells*, so memory and compute scale
with the number of cells rather than features times labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallymill.llm.batches import lengths_to_offsets


class SparseWeightIndex(NamedTuple):
    """CSR index in which feature `f` has weights for `labels[offsets[f]:offsets[f + 1]]`, out of `n_labels` labels."""

    offsets: np.ndarray
    labels: np.ndarray
    n_labels: int

    @classmethod
    def numbered(
        cls, flat_indices: np.ndarray, n_features: int, n_labels: int
    ) -> SparseWeightIndex:
        """Build an index from distinct `flat_indices`, each encoded as `feature * n_labels + label`."""
        features, labels = np.divmod(np.sort(flat_indices), max(n_labels, 1))
        return cls(
            lengths_to_offsets(np.bincount(features, minlength=n_features)),
            labels.astype(np.int32),
            n_labels,
        )

    def only(self, mask: np.ndarray) -> SparseWeightIndex:
        """Return an index of only the cells where `mask` is true."""
        return SparseWeightIndex(
            lengths_to_offsets(mask)[self.offsets], self.labels[mask], self.n_labels
        )

    def touched_by(
        self, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell indices for one example's distinct `features`, and the feature value for each cell."""
        starts = self.offsets[features]
        counts = self.offsets[features + 1] - starts
        feature_pos = np.repeat(np.arange(len(features)), counts)
        return (starts - lengths_to_offsets(counts)[:-1])[feature_pos] + np.arange(
            len(feature_pos)
        ), values[feature_pos]

    def by_label(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum `values` by the label of the corresponding cell in `indices`."""
        return np.bincount(self.labels[indices], values, self.n_labels)


@dataclass(frozen=True)
class LearningRateSchedule:
    """FTRL hyperparameters. The per-coordinate step size is `learning_rate` / (`smoothing` + norm of past gradients)."""

    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.005
    l2: float = 0.01


@dataclass(frozen=True)
class FtrlState:
    """Optimizer state per cell: the adjusted gradient sum (`gradients`) and the sum of squared gradients (`squares`)."""

    rates: LearningRateSchedule
    cells: SparseWeightIndex
    gradients: np.ndarray
    squares: np.ndarray

    @classmethod
    def untaught(
        cls, rates: LearningRateSchedule, cells: SparseWeightIndex
    ) -> FtrlState:
        """Create a zero-initialized state."""
        return cls(rates, cells, *np.zeros((2, len(cells.labels)), np.float32))

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute the weights minimizing the cumulative linearized loss plus elastic net penalty; many are exactly 0."""
        rates = self.rates
        gradients = self.gradients[indices]
        denominator = (
            rates.smoothing + np.sqrt(self.squares[indices])
        ) / rates.learning_rate + rates.l2
        return (np.clip(gradients, -rates.l1, rates.l1) - gradients) / denominator

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the state in place with one example's cross-entropy gradient."""
        indices, values = self.cells.touched_by(features, values)
        weights = self.weights(indices)
        old_squares = self.squares[indices]
        errors = np.exp(
            log_softmax(self.cells.by_label(indices, values * weights)),
            dtype=np.float32,
        )
        errors[label] -= 1
        gradient = values * errors[self.cells.labels[indices]]
        new_squares = old_squares + gradient * gradient
        sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.rates.learning_rate
        self.gradients[indices] += gradient - sigma * weights
        self.squares[indices] = new_squares


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert `logits` to log probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
