"""Sparse logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal update rule. The state has two rows: adjusted gradient sums (z) and squared gradient sums (n).

    The per-coordinate learning rate is `rate` / (`damping` + sqrt(n)), so rare features keep a large step size. A
    weight is exactly zero unless |z| exceeds `l1`.
    """

    rate: float = 2.0
    damping: float = 1.0
    l1: float = 0.5
    l2: float = 0.0

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the model weights from the optimizer state or a subset of its columns."""
        grad_sums, squared_grad_sums = state
        soft_thresholded = np.sign(grad_sums) * np.maximum(
            np.abs(grad_sums) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.damping + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, rows: Iterable[tuple[np.ndarray, np.ndarray, float]]
    ) -> None:
        """Update `state` in place, one row at a time. Each row is (distinct feature indices, feature values, label)."""
        grad_sums, squared_grad_sums = state
        for indices, values, label in rows:
            active_state = state.take(indices, axis=1)
            weights = self.weights(active_state)
            gradients = (sigmoid(weights @ values) - label) * values
            new_squared_sums = active_state[1] + gradients**2
            grad_sums[indices] = (
                active_state[0]
                + gradients
                - (np.sqrt(new_squared_sums) - np.sqrt(active_state[1]))
                / self.rate
                * weights
            )
            squared_grad_sums[indices] = new_squared_sums
