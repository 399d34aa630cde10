"""Multinomial logistic regression on sparse rows, for a training sample that fits in memory."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import counts_to_parent_indices

# One example's distinct feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

_TEMPERATURES = np.geomspace(0.02, 20, 301)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties (McMahan et al., 2013).

    Uses per-coordinate learning rates. A weight is exactly zero until the magnitude of its
    accumulated gradient exceeds ``l1``.
    """

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3
    batch_size: int = 16

    def fit(
        self,
        rows: Sequence[SparseRow],
        labels: np.ndarray,
        num_features: int,
        num_classes: int,
    ) -> np.ndarray:
        """Fit and return the weights, with one row per feature and one column per class."""
        linear_accum, squared_accum = np.zeros(
            (2, num_features, num_classes), np.float32
        )
        rng = np.random.default_rng(0)
        order = np.concatenate([rng.permutation(len(rows)) for _ in range(self.epochs)])
        for start in range(0, len(order), self.batch_size):
            batch = order[start : start + self.batch_size]
            feature_ids, inputs = _to_dense([rows[index] for index in batch])
            batch_linear = linear_accum[feature_ids]
            batch_squared = squared_accum[feature_ids]
            weights = self._weights(batch_linear, batch_squared)
            errors = softmax(inputs @ weights)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            gradient = inputs.T @ errors
            squared_accum[feature_ids] = new_squared = batch_squared + gradient**2
            sigma = (np.sqrt(new_squared) - np.sqrt(batch_squared)) / self.rate
            linear_accum[feature_ids] = batch_linear + gradient - sigma * weights
        return self._weights(linear_accum, squared_accum)

    def _weights(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        denominator = (self.smoothing + np.sqrt(squared_accum)) / self.rate + self.l2
        return (linear_accum.clip(-self.l1, self.l1) - linear_accum) / denominator


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Label smoothing, equivalent to one extra example, prevents overconfidence at perfect accuracy.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature).clip(1e-300))).sum()

    return float(min(_TEMPERATURES, key=loss))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _to_dense(rows: Sequence[SparseRow]) -> tuple[np.ndarray, np.ndarray]:
    """Return the features present in ``rows`` and a dense matrix restricted to those features."""
    features, values = zip(*rows)
    feature_ids, columns = np.unique(np.concatenate(features), return_inverse=True)
    matrix = np.zeros((len(rows), len(feature_ids)), np.float32)
    matrix[counts_to_parent_indices([len(ids) for ids in features]), columns] = (
        np.concatenate(values)
    )
    return feature_ids, matrix
