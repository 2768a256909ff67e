"""Sparse multinomial logistic regression trained with FTRL-Proximal, and temperature scaling.

Based on McMahan et al., "Ad click prediction: a view from the trenches" (2013), and Guo et al.,
"On calibration of modern neural networks" (2017).
"""

import numpy as np


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


class FollowTheRegularisedLeader:
    """Online learner with per-coordinate learning rates. ``l1`` induces sparsity and ``l2`` shrinks nonzero weights."""

    def __init__(
        self,
        num_features: int,
        classes: int,
        l1: float,
        l2: float,
        alpha: float = 2.0,
        beta: float = 0.1,
    ):
        self._l1 = l1
        self._l2 = l2
        self._alpha = alpha
        self._beta = beta
        self._pull = np.zeros((num_features, classes), np.float32)
        self._squared_gradients = np.zeros((num_features, classes), np.float32)

    def weights(self) -> np.ndarray:
        return self._leader(self._pull, np.sqrt(self._squared_gradients))

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one sparse example, given as unique feature ``indices`` and their ``values``."""
        z = self._pull.take(indices, axis=0)
        squared_grads = self._squared_gradients.take(indices, axis=0)
        grad_norms = np.sqrt(squared_grads)
        weights = self._leader(z, grad_norms)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        squared_grads += gradient**2
        self._pull[indices] = (
            z + gradient - (np.sqrt(squared_grads) - grad_norms) / self._alpha * weights
        )
        self._squared_gradients[indices] = squared_grads

    def _leader(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (z.clip(-self._l1, self._l1) - z) / (
            (self._beta + grad_norms) / self._alpha + self._l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out ``logits``.

    Labels are smoothed with one pseudo-example; otherwise an error-free sample would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    low, high = 0.02, 50.0
    while high / low > 1.001:
        mid = (low * high) ** 0.5
        overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if overconfident else (low, mid)
    return high
