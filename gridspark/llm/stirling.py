"""Generalised Stirling numbers: the total weight of all seatings of ``n`` customers at ``t`` tables.

With ``f(z) = 1 - (1 - z) ** discount``, the number for ``n`` customers at ``t`` tables is ``n!`` times the
coefficient of ``z ** n`` in ``(f(z) / discount) ** t / t!``. Small cases are computed by recurrence. Large
cases use Cauchy's integral formula for that coefficient, which runs in constant time.
"""

import math
from collections.abc import Callable

import numpy as np

# The contour is a hyperbola through the saddle point. These nodes give about nine digits of precision.
QUADRATURE_STEP = 0.08
QUADRATURE_NODES = np.arange(QUADRATURE_STEP / 2, 7.5, QUADRATURE_STEP)
CONTOUR_SLOPE = np.tan(np.pi / 8)


def log_stirling_table(discount: float, max_customers: int) -> np.ndarray:
    """Return a lookup table of log Stirling numbers, indexed by [customers, tables] up to ``max_customers``."""
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    table[1, 1] = 0
    for n in range(1, max_customers):
        prev_row = table[n, 1 : n + 1]
        next_row = table[n + 1, 1 : n + 2]
        next_row[:-1] = prev_row + np.log(n - discount * np.arange(1, n + 1))
        next_row[1:] = np.logaddexp(next_row[1:], prev_row)
    return table


def log_scaled_stirling(
    discount: float, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Return ``log(stirling(customers, tables) / customers!)`` for counts of any size."""
    n, t = (
        values[..., None].astype(np.float64)
        for values in np.broadcast_arrays(customers, tables)
    )

    def log_f(s: np.ndarray) -> np.ndarray:
        return _log1mexp(discount * _log1mexp(-s))

    def mean_table_size(s: np.ndarray) -> np.ndarray:
        """Return the mean table size when each customer has weight ``z = exp(-s)``."""
        return discount / np.expm1(s) / np.expm1(discount * np.log1p(1 / np.expm1(s)))

    saddle = np.exp(
        _bisect(
            lambda log_s: t * mean_table_size(np.exp(log_s)) < n + 1,
            -np.log(n),
            4.0,
            steps=36,
        )
    )
    mean_size = mean_table_size(saddle)
    width = (
        t * mean_size * (1 + (1 - discount) / np.expm1(saddle) - mean_size) + saddle**-2
    ) ** -0.5
    # The imaginary part saturates at pi, where z has traversed half of its circle.
    imag_fraction = np.tanh(width * np.sinh(QUADRATURE_NODES) / np.pi)
    offset = 1j * np.pi * imag_fraction - CONTOUR_SLOPE * width * (
        np.cosh(QUADRATURE_NODES) - 1
    )
    jacobian = width * (
        1j * (1 - imag_fraction**2) * np.cosh(QUADRATURE_NODES)
        - CONTOUR_SLOPE * np.sinh(QUADRATURE_NODES)
    )

    with np.errstate(all="ignore"):
        log_peak = t * log_f(saddle + 0j).real
        log_powers = t * log_f(saddle + offset)
        # Where f ** t stays near 1, subtract that constant, since it contributes only rounding error.
        integrand = np.where(
            log_peak > -1,
            np.exp(n * offset - log_peak) * np.expm1(log_powers),
            np.exp(n * offset + log_powers - log_peak),
        )
    integral = (
        (integrand * jacobian).imag.sum(axis=-1, keepdims=True)
        * QUADRATURE_STEP
        / np.pi
    )
    log_factorial = np.vectorize(math.lgamma, otypes=[np.float64])(t + 1)
    return (
        log_peak + n * saddle + np.log(integral) - log_factorial - t * np.log(discount)
    )[..., 0]


def estimate_table_moments(
    discount: float, customers: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and standard deviation of the table count, given the log weight per table."""
    log_target = np.log(customers - 1) - log_weights

    def exceeds_target(log_odds: np.ndarray) -> np.ndarray:
        return (1 - discount) * np.logaddexp(0, log_odds) - np.logaddexp(
            0, -log_odds
        ) > log_target

    odds = np.exp(
        _bisect(exceeds_target, np.full(len(customers), -200.0), 200.0, steps=60)
    )
    extra_tables = (
        np.exp(log_weights) / discount * -np.expm1(-discount * np.log1p(odds))
    )
    return 1 + extra_tables, np.sqrt(
        np.maximum(extra_tables - (customers - 1) / (1 + (1 - discount) * odds), 0)
    )


def _bisect(
    is_above_root: Callable[[np.ndarray], np.ndarray],
    low: np.ndarray,
    high: float,
    steps: int,
) -> np.ndarray:
    for _ in range(steps):
        above_root = is_above_root(mid := (low + high) / 2)
        low = np.where(above_root, low, mid)
        high = np.where(above_root, mid, high)
    return (low + high) / 2


def _log1mexp(x: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - exp(x))`` for complex ``x``, with full precision when ``exp(x)`` is near 0 or 1."""
    exp_x = np.exp(x)
    near_zero_result = np.log1p(
        exp_x.real * (exp_x.real - 2) + exp_x.imag**2
    ) / 2 + 1j * np.arctan2(-exp_x.imag, 1 - exp_x.real)
    return np.where(x.real < -1, near_zero_result, np.log(-np.expm1(x)))
