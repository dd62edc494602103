"""Vectorised NumPy evaluation of the expected-purchases series for a batch of customers.

This is the only Python code that runs on executors during scoring. Spark's `aggregate` could sum
the series, but its lambda is interpreted term by term, which is about 50x slower.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Truncate the series where the tail probability falls below e^-28, about 1e-12.
_TAIL_CUTOFF = 28.0


def occasions_taken(
    shape: pd.Series, odds: pd.Series, a: pd.Series, b: pd.Series
) -> pd.Series:
    """Return the expected purchase count for each active customer, or null for null input.

    The number of purchase opportunities is negative binomial with mean `shape` * `odds`. After each
    one, the customer drops out with a probability drawn from Beta(a, b). The hypergeometric closed
    form overflows for high-frequency customers and divides by zero at a = 1. This series is
    equivalent but numerically stable, as it only adds and multiplies probabilities.
    """
    shape, odds, a, b = (values.to_numpy(float) for values in (shape, odds, a, b))
    z, mean = odds / (1 + odds), shape * odds
    required_terms = (
        mean + np.sqrt(2 * _TAIL_CUTOFF * mean * (1 + odds)) - _TAIL_CUTOFF / np.log(z)
    )
    # Bucket customers by series length so that each bucket can be summed together.
    lengths = 2 ** np.ceil(np.log2(required_terms + 1))
    expected_purchases = np.full(len(z), np.nan)
    for length in np.unique(lengths[np.isfinite(lengths)]):
        mask = lengths == length
        expected_purchases[mask] = _run_backward_recursion(
            int(length), shape[mask], z[mask], a[mask], b[mask]
        )
    return pd.Series(expected_purchases)


def _run_backward_recursion(
    length: int, shape: np.ndarray, z: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Sum the series backward. `hazard` is P(N = k | N >= k); `expected_purchases` counts those after the k-th."""
    hazard = 1 - z
    expected_purchases = np.zeros_like(z)
    for k in range(length - 1, -1, -1):
        pmf_ratio = z * (shape + k) / (k + 1)
        retention = (b + k) / (a + b + k)
        normaliser = hazard + pmf_ratio
        hazard = hazard / normaliser
        expected_purchases = (
            (1 + retention * expected_purchases) * pmf_ratio / normaliser
        )
    return expected_purchases
