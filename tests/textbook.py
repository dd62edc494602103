"""Unoptimised reference implementations of the published formulas, used to verify the models."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd

lgamma = np.vectorize(math.lgamma)


def alive_probability(
    parameters: Sequence[float], x: int, t: float, tenure: float
) -> float:
    r, alpha, a, b = parameters
    if x == 0:
        return 1.0
    log_odds = math.log(a / (b + x - 1)) + (r + x) * math.log(
        (alpha + tenure) / (alpha + t)
    )
    return 1 / (1 + math.exp(min(log_odds, 700)))


def expected_purchases(
    parameters: Sequence[float], x: int, t: float, tenure: float, days: float
) -> float:
    """Evaluate the hypergeometric formula at 60-digit precision, perturbing `a` to avoid removable singularities."""
    with localcontext(prec=60):
        r, alpha, a, b, exposure, h = (
            Decimal(str(value)) for value in (*parameters, tenure, days)
        )
        a += Decimal("1e-25")
        z, c = h / (alpha + exposure + h), a + b + x - 1
        term = series = Decimal(1)
        k = 0
        while abs(term) > abs(series) * Decimal("1e-42"):
            term *= (r + x + k) * (b + x + k) / (c + k) / (k + 1) * z
            series += term
            k += 1
        expected_if_alive = c / (a - 1) * (1 - (1 - z) ** (r + x) * series)
    return float(expected_if_alive) * alive_probability(parameters, x, t, tenure)


def purchase_forecasts(
    parameters: Sequence[float], customers: pd.DataFrame, days: float
) -> pd.Series:
    histories = customers[
        ["frequency", "recency_days", "customer_tenure_days"]
    ].itertuples(index=False)
    return pd.Series(
        [expected_purchases(parameters, *history, days) for history in histories],
        customers.index,
    )


def expected_baskets(parameters: Sequence[float], customers: pd.DataFrame) -> pd.Series:
    p, q, v = parameters
    x = customers.frequency
    m = customers.monetary_value
    is_repeat = (x > 0) & (m > 0)
    blended_estimate = 0.7 * customers.average_order_value + 0.3 * m[is_repeat].mean()
    return (
        (p * (v + x * m) / (p * x + q - 1))
        .where(is_repeat, blended_estimate)
        .clip(lower=1)
    )


def purchase_objective(
    customers: pd.DataFrame, penalizer: float
) -> Callable[[np.ndarray], float]:
    """Return the penalised BG/NBD objective as a function of (r, alpha in days, a, b)."""
    scale = 10 / customers.customer_tenure_days.max()
    x = customers.frequency.to_numpy()
    tenure = customers.customer_tenure_days.to_numpy() * scale
    t = np.where(x > 0, customers.recency_days, 0) * scale
    counts, inverse_indices = np.unique(x, return_inverse=True)

    def objective(parameters: np.ndarray) -> float:
        r, alpha, a, b = scaled = np.multiply(parameters, [1, scale, 1, 1])
        gamma_terms = lgamma(r + counts) - lgamma(r)
        gamma_terms += (
            lgamma(b + counts) - lgamma(b) + lgamma(a + b) - lgamma(a + b + counts)
        )
        dropout_term = np.log(a / (b + np.maximum(x, 1) - 1)) - (r + x) * np.log(
            alpha + t
        )
        mixture = np.logaddexp(
            -(r + x) * np.log(alpha + tenure), np.where(x > 0, dropout_term, -np.inf)
        )
        return (
            -np.mean(gamma_terms[inverse_indices] + r * np.log(alpha) + mixture)
            + penalizer * (scaled**2).sum()
        )

    return objective


def spend_objective(
    customers: pd.DataFrame, penalizer: float
) -> Callable[[np.ndarray], float]:
    """Return the penalised Gamma-Gamma objective as a function of (p, q, v)."""
    repeat_customers = customers[
        (customers.frequency > 0) & (customers.monetary_value > 0)
    ]
    x = repeat_customers.frequency.to_numpy()
    m = repeat_customers.monetary_value.to_numpy()
    counts, inverse_indices = np.unique(x, return_inverse=True)

    def objective(parameters: np.ndarray) -> float:
        p, q, v = parameters
        gamma_terms = (lgamma(p * counts + q) - lgamma(p * counts) - lgamma(q))[
            inverse_indices
        ]
        power_terms = (
            q * np.log(v)
            + (p * x - 1) * np.log(m)
            + p * x * np.log(x)
            - (p * x + q) * np.log(x * m + v)
        )
        return -np.mean(gamma_terms + power_terms) + penalizer * (p * p + q * q + v * v)

    return objective


def weibull_log_likelihood(targets: pd.DataFrame, scale: float, shape: float) -> float:
    ratio = targets.duration_days.to_numpy() / scale
    event = targets.event_observed.to_numpy()
    return float(
        (
            event * (np.log(shape / scale) + (shape - 1) * np.log(ratio)) - ratio**shape
        ).sum()
    )


def fit_purchase_model(customers: pd.DataFrame, penalizer: float = 0.05) -> np.ndarray:
    return pattern_search(purchase_objective(customers, penalizer), [1, 50, 1, 1])


def fit_spend_model(customers: pd.DataFrame, penalizer: float = 0.01) -> np.ndarray:
    return pattern_search(spend_objective(customers, penalizer), [1, 1, 1])


def best_weibull(targets: pd.DataFrame) -> np.ndarray:
    return pattern_search(
        lambda parameters: -weibull_log_likelihood(targets, *parameters), [100, 1]
    )


def pattern_search(
    objective: Callable[[np.ndarray], float], initial_point: Sequence[float]
) -> np.ndarray:
    """Minimise `objective` over positive parameters with a derivative-free search that scales one at a time."""
    point = np.array(initial_point, dtype=float)
    step = 0.5
    best_loss = objective(point)
    while step > 1e-7:
        previous_loss = best_loss
        for direction in (*np.eye(len(point)), *-np.eye(len(point))):
            loss = objective(point * np.exp(step * direction))
            if loss < best_loss:
                point = point * np.exp(step * direction)
                best_loss = loss
        if best_loss == previous_loss:
            step /= 2
    return point
