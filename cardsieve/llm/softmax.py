"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL)."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cardsieve.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_TEMPERATURES = np.geomspace(0.02, 50, 401)


class SparseRows(NamedTuple):
    """A sparse matrix stored as per-row entry counts and flattened feature indices and values."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at ``row_indices``."""
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[:-1][row_indices],
            self.lengths[row_indices],
        )
        return SparseRows(
            self.lengths[row_indices], self.features[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each row of ``weights``."""
        row_indices = parent_indices(self.lengths)
        n_rows = len(self.lengths)
        products = [
            np.bincount(row_indices, self.values * w[self.features], n_rows)
            for w in weights
        ]
        return np.array(products, float).reshape(len(weights), n_rows).T

    def tf_idf(self, idf: np.ndarray) -> SparseRows:
        """Convert counts to ``(1 + ln count) * idf`` and L2-normalise each row."""
        row_indices = parent_indices(self.lengths)
        values = (1 + np.log(self.values, dtype=idf.dtype)) * idf[self.features]
        norms = np.sqrt(np.bincount(row_indices, values**2)).astype(idf.dtype)
        return self._replace(values=values / norms[row_indices])


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser (McMahan et al., 2013) with an elastic-net penalty.

    Small datasets are trained for more than ``epochs`` epochs to reach ``min_steps`` updates.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    batch_size: int = 16
    epochs: int = 2
    min_steps: int = 300

    def fit(
        self,
        get_batch: Callable[[np.ndarray], SparseRows],
        labels: np.ndarray,
        n_classes: int,
        n_features: int,
    ) -> np.ndarray:
        """Train the model and return one row of weights per class.

        ``get_batch`` returns the feature vectors for a mini-batch of indices into ``labels``.
        The L1 penalty leaves most weights at exactly 0.
        """
        z, grad_sq_sum = np.zeros((2, n_classes, n_features), np.float32)
        n_batches = math.ceil(len(labels) / self.batch_size)
        rng = np.random.default_rng(0)
        for _ in range(max(self.epochs, math.ceil(self.min_steps / n_batches))):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), n_batches
            ):
                self._update(
                    z, grad_sq_sum, get_batch(batch_indices), labels[batch_indices]
                )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )

    def _update(
        self,
        z: np.ndarray,
        grad_sq_sum: np.ndarray,
        batch: SparseRows,
        labels: np.ndarray,
    ) -> None:
        active_features, local_indices = np.unique(batch.features, return_inverse=True)
        old_sq_sum = grad_sq_sum[:, active_features]
        weights = self._weights(z[:, active_features], old_sq_sum)
        errors = np.exp(
            log_softmax(batch._replace(features=local_indices).times(weights))
        )
        errors[np.arange(len(labels)), labels] -= 1
        row_indices = parent_indices(batch.lengths)
        gradient = np.array(
            [
                np.bincount(local_indices, batch.values * error[row_indices])
                for error in errors.T
            ]
        )
        new_sq_sum = old_sq_sum + gradient**2
        z[:, active_features] += (
            gradient - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.rate * weights
        )
        grad_sq_sum[:, active_features] = new_sq_sum


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature minimising weighted log loss on held-out ``logits``, or 1 if empty.

    Labels are smoothed as if one extra example had been misclassified, since an error-free holdout
    set would otherwise push the probabilities to 0 and 1.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    smoothing = 1 / (n_examples + 1)
    targets = (
        np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
    ) * weights[:, None]
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
