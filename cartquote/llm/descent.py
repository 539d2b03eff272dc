"""Gradient descent optimizer for models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    l1: np.ndarray | float,
    num_steps: int,
    rate: float = 0.5,
) -> np.ndarray:
    """Minimize a smooth loss with an L1 penalty of strength ``l1`` using proximal Adam.

    Each weight has its own step size, so rare features are learned as fast as common ones. The
    learning rate decays linearly to zero, and the result is deterministic.
    """
    weights = initial_weights.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        weights = weights - step_size * first_moment / (1 - 0.8**step)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step_size * l1, 0)
    return weights
