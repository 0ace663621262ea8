"""Numerical optimisation helpers shared by the small models."""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def adam(
    initial_parameters: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
    non_negative: tuple[str, ...] = (),
) -> Parameters:
    """Minimise a loss with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    parameters = {name: value.copy() for name, value in initial_parameters.items()}
    first_moments = {
        name: np.zeros_like(value) for name, value in initial_parameters.items()
    }
    second_moments = {
        name: np.zeros_like(value) for name, value in initial_parameters.items()
    }
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(parameters).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
        for name in non_negative:
            np.maximum(parameters[name], 0, out=parameters[name])
    return parameters
