"""Online logistic regression using FTRL-Proximal.

Each coordinate has its own learning rate, which decays as its gradients accumulate, and its weight
stays exactly zero until their sum exceeds the L1 penalty (McMahan et al., "Ad click
prediction: a view from the trenches", 2013).
"""

from __future__ import annotations

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class FtrlProximal:
    """An online learner with the per-coordinate learning rate ``alpha / (beta + |gradients|)``."""

    def __init__(
        self, num_features: int, alpha: float, beta: float, l1: float, l2: float = 0.0
    ):
        self._alpha = alpha
        self._beta = beta
        self._l1 = l1
        self._l2 = l2
        self._adjusted_gradients = np.zeros(num_features, np.float32)
        self._gradient_norms = np.zeros(num_features, np.float32)

    def learn(
        self, indices: np.ndarray, values: np.ndarray, label: int, sample_weight: float
    ) -> None:
        """Update the model with one sparse example. Its feature ``indices`` must be distinct."""
        adjusted_gradients = self._adjusted_gradients[indices]
        norms = self._gradient_norms[indices]
        weights = self._solve(adjusted_gradients, norms)
        gradients = values * float(sample_weight * (sigmoid(weights @ values) - label))
        new_norms = np.sqrt(norms**2 + gradients**2)
        adjusted_gradients += gradients - (new_norms - norms) / self._alpha * weights
        self._adjusted_gradients[indices] = adjusted_gradients
        self._gradient_norms[indices] = new_norms

    def sparse_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices, in ascending order, and the values of the non-zero weights."""
        indices = np.flatnonzero(np.abs(self._adjusted_gradients) > self._l1)
        return indices, self._solve(
            self._adjusted_gradients[indices], self._gradient_norms[indices]
        )

    def _solve(self, adjusted_gradients: np.ndarray, norms: np.ndarray) -> np.ndarray:
        soft_thresholded = (
            np.clip(adjusted_gradients, -self._l1, self._l1) - adjusted_gradients
        )
        return soft_thresholded / ((self._beta + norms) / self._alpha + self._l2)
