"""Gradient descent utilities for small classifiers trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def shuffled_batches(
    num_examples: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Return ``steps`` mini-batches of example indices, sampled without replacement within each epoch."""
    epochs = -(-steps * batch_size // num_examples)
    indices = np.concatenate([rng.permutation(num_examples) for _ in range(epochs)])
    return iter(indices[: steps * batch_size].reshape(steps, batch_size))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates one parameter array in place."""

    def __init__(self, parameters: np.ndarray, rate: float) -> None:
        self._parameters, self._rate = parameters, rate
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        m_hat = self._mean / (1 - 0.9**self._steps)
        v_hat = self._square / (1 - 0.999**self._steps)
        self._parameters -= self._rate * m_hat / (np.sqrt(v_hat) + 1e-6)
