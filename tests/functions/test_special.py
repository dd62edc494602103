import math

import numpy as np
import pytest

from tillwise.functions.special import correlation_p_value, digamma, log_gamma, trigamma


def test_polygammas_at_known_points():
    assert digamma(np.array([1.0, 0.5])) == pytest.approx(
        [-np.euler_gamma, -np.euler_gamma - math.log(4)], rel=1e-13
    )
    assert trigamma(np.array([1.0, 0.5])) == pytest.approx(
        [math.pi**2 / 6, math.pi**2 / 2], rel=1e-13
    )


def test_polygammas_match_numerical_derivatives():
    x = np.geomspace(1e-4, 1e4, 30)
    step = x * 1e-5
    assert digamma(x) == pytest.approx(
        (log_gamma(x + step) - log_gamma(x - step)) / (2 * step), rel=1e-6
    )
    assert trigamma(x) == pytest.approx(
        (digamma(x + step) - digamma(x - step)) / (2 * step), rel=1e-6
    )


@pytest.mark.parametrize("r", [1e-9, 0.01, -0.3, 0.7, 0.999])
def test_p_value_with_one_and_two_degrees_of_freedom(r):
    assert correlation_p_value(r, 3) == pytest.approx(
        math.acos(abs(r)) * 2 / math.pi, rel=1e-10
    )
    assert correlation_p_value(r, 4) == pytest.approx(1 - abs(r), rel=1e-10)


@pytest.mark.parametrize(
    ("r", "n"),
    [(0.05, 30), (0.4, 30), (0.06, 800), (0.1, 8_000), (0.35, 8_000), (0.02, 50_000)],
)
def test_p_value_matches_null_distribution_tail(r, n):
    def integrate_tail(start):
        grid = np.linspace(start, 1, 2_000_001)
        return np.trapezoid((1 - grid**2) ** ((n - 4) / 2), grid)

    assert correlation_p_value(r, n) == pytest.approx(
        integrate_tail(r) / integrate_tail(0), rel=1e-5, abs=0
    )


@pytest.mark.parametrize("t", [0.5, 1.7, 1.8, 4.0])
def test_p_value_matches_normal_approximation_for_large_samples(t):
    assert correlation_p_value(t / math.sqrt(1e9), 10**9) == pytest.approx(
        math.erfc(t / math.sqrt(2)), rel=1e-5
    )


def test_p_value_at_the_extremes():
    assert [correlation_p_value(r, 10_000) for r in (0.0, 0.9, -1.0)] == [1.0, 0.0, 0.0]
