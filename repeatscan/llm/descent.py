"""Gradient descent for the small models in this package."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def optimize_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[int], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place using Adam (Kingma and Ba, 2015) with linear learning rate decay.

    ``gradient_fn`` takes the zero-based step index and returns one gradient array per weight.
    """
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(steps):
        bias_correction = np.sqrt(1 - 0.99 ** (step + 1)) / (1 - 0.9 ** (step + 1))
        step_size = rate * (1 - step / steps) * bias_correction
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, gradient_fn(step)
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
