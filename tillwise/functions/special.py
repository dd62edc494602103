"""Special functions missing from Spark and NumPy. Evaluated on parameters only, never per customer row."""

from __future__ import annotations

import math

import numpy as np

# The asymptotic series are accurate to double precision for arguments at or above this value.
_SHIFT = 16

log_gamma = np.vectorize(math.lgamma, otypes=[float])


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the first derivative of the log-gamma function for positive arguments."""
    shifted = x + _SHIFT
    u = shifted**-2.0
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - u * (1 / 12 - u * (1 / 120 - u * (1 / 252 - u * (1 / 240 - u / 132))))
    )
    return series - sum(1 / (x + step) for step in range(_SHIFT))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the second derivative of the log-gamma function for positive arguments."""
    shifted = x + _SHIFT
    u = shifted**-2.0
    series = (
        1 + 0.5 / shifted + u * (1 / 6 - u * (1 / 30 - u * (1 / 42 - u / 30)))
    ) / shifted
    return series + sum((x + step) ** -2.0 for step in range(_SHIFT))


def correlation_p_value(r: float, sample_size: int) -> float:
    """Compute the two-sided Student's t p-value of a correlation. Values below 1e-300 are returned as 0."""
    if abs(r) >= 1:
        return 0.0
    if r * r == 0:
        return 1.0
    a, b = (sample_size - 2) / 2, 0.5
    log_beta = math.lgamma(b) - _log_gamma_half_step(a)
    prefactor = math.exp(a * math.log1p(-r * r) + b * math.log(r * r) - log_beta)
    if r * r > (b + 1) / (a + b + 2):
        p_value = prefactor * _beta_continued_fraction(a, b, 1 - r * r) / a
    else:
        p_value = 1 - prefactor * _beta_continued_fraction(b, a, r * r) / b
    return p_value if p_value >= 1e-300 else 0.0


def _log_gamma_half_step(a: float) -> float:
    """Compute `lgamma(a + 0.5) - lgamma(a)`, avoiding cancellation error for large `a` (millions of customers)."""
    if a < 1e4:
        return math.lgamma(a + 0.5) - math.lgamma(a)
    return 0.5 * math.log(a) - 1 / (8 * a)


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 500) -> float:
    """Evaluate the incomplete beta function's continued fraction (DLMF 8.17.22) by backward recurrence."""
    tail = 1.0
    for m in range(depth, -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        tail = 1 + odd_term / (1 + even_term / tail)
    return 1 / tail
