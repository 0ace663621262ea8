import math

import numpy as np
import pytest

from gridspark.llm.draws import Draws
from gridspark.llm.seating import MAX_TABULATED_CUSTOMERS, PitmanYorProcess
from gridspark.llm.stirling import log_scaled_stirling, log_stirling_table


def make_draws(count):
    return Draws(np.arange(count, dtype=np.uint64)).fork("test")


def seating_weights(customers, discount, weight):
    """Compute the posterior over table counts using the Chinese restaurant process recurrence."""
    log_weights = np.zeros(1)
    for num_seated in range(1, customers):
        log_existing_table = np.append(
            log_weights + np.log(num_seated - discount * np.arange(1, num_seated + 1)),
            -np.inf,
        )
        log_weights = np.logaddexp(
            log_existing_table, np.append(-np.inf, log_weights + np.log(weight))
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@pytest.mark.parametrize(
    "customers, weight",
    [
        (2, 0.1),
        (5, 1.5),
        (100, 8),
        (428, 40),
        (MAX_TABULATED_CUSTOMERS, 9),
        (3000, 2),
        (3000, 1e-9),
        (3000, 250),
    ]
    + [(MAX_TABULATED_CUSTOMERS + 1, weight) for weight in (0.3, 40, 900, 2e5, 1e12)],
)
def test_sampled_table_counts_match_posterior(customers, weight):
    samples = PitmanYorProcess(0.8, 5).draw_tables(
        np.full(20_000, customers), np.float64(weight), make_draws(20_000)
    )
    expected_pmf = seating_weights(customers, 0.8, weight)
    empirical_pmf = np.bincount(samples - 1, minlength=customers) / len(samples)
    assert samples.mean() == pytest.approx(
        expected_pmf @ np.arange(1, customers + 1), rel=0.01
    )
    assert np.abs(np.cumsum(empirical_pmf - expected_pmf)).max() < 0.012


@pytest.mark.parametrize("discount", [1e-9, 0.1, 0.5, 0.8, 0.95])
def test_stirling_integral_matches_recurrence(discount):
    customers = MAX_TABULATED_CUSTOMERS + 200
    expected = log_stirling_table(discount, customers)[customers, 1:] - math.lgamma(
        customers + 1
    )
    actual = log_scaled_stirling(
        discount, np.array(customers), np.arange(1, customers + 1)
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-7)


@pytest.mark.parametrize("customers", [10**5, 10**8, 10**11])
def test_stirling_integral_is_accurate_for_large_counts(customers):
    # With a discount of 0.5, the ratio of consecutive Stirling numbers has a closed form.
    tables = np.unique(np.geomspace(1, min(customers - 1, 1e7), 40).astype(np.int64))
    lower, upper = log_scaled_stirling(
        0.5, np.array(customers), np.array([tables, tables + 1])
    )
    ratios = 4 * (customers - tables) / (tables * (2.0 * customers - tables - 1))
    np.testing.assert_allclose(upper - lower, np.log(ratios), rtol=0, atol=1e-6)
    samples = PitmanYorProcess(0.8, 5).draw_tables(
        np.full(60, customers), np.geomspace(1e-20, 1e8, 60), make_draws(60)
    )
    assert samples[0] == 1 and 0.3 * min(customers, 1e8) < samples[-1] <= customers


@pytest.mark.parametrize("shape", [0.3, 1, 7.5, 1e6])
def test_gamma_samples_match_numpy_distribution(shape):
    samples = np.sort(make_draws(100_000).gamma(np.full(100_000, shape)))
    reference_samples = np.sort(np.random.default_rng(0).gamma(shape, size=100_000))
    assert (
        np.abs(np.searchsorted(reference_samples, samples) - np.arange(100_000)).max()
        < 900
    )


@pytest.mark.parametrize("index, mass", [(0.7, 0.4), (0.7, 3.5), (0.2, 1)])
def test_tilted_stable_samples_match_laplace_transform(index, mass):
    samples = make_draws(100_000).tilted_stable(index, mass)
    for s in (0.1, 1, 5):
        assert np.exp(-s * samples).mean() == pytest.approx(
            np.exp(mass - mass * (1 + s) ** index), abs=0.004
        )
