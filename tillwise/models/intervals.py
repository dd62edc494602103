"""Prediction intervals for customer value, computed numerically without sampling.

Value is a Poisson purchase count times a single Gamma basket value. Normalised by the expected basket
value, its quantiles depend only on expected purchases and a shape shared by all customers. Each
quantile is therefore precomputed on a fixed grid, and each customer's bound is interpolated in the
JVM. Results are deterministic and independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    least,
    lit,
    log,
    rint,
    sqrt,
    try_divide,
    when,
)

from tillwise.functions.literals import first_match, nested_literal
from tillwise.functions.numeric import clamp, round_half_even, sum_or_zero
from tillwise.functions.special import log_gamma
from tillwise.models.fitting import ParameterEstimate
from tillwise.models.purchase import PurchaseModel
from tillwise.models.spend import SpendModel
from tillwise.models.value import discount_factor
from tillwise.settings import ModelSettings

# Per-customer caps on the inputs to the predictive distribution.
MAX_PURCHASES = 300.0
MAX_BASKET_VALUE = 20_000.0

# The basket shape is estimated only above this customer count, and is clamped to the bounds below.
SMALL_SAMPLE_THRESHOLD = 20
DEFAULT_SHAPE = 4.0
LOWEST_SHAPE = 0.5
HIGHEST_SHAPE = 20.0

# Exclusive upper bound on relative spread for each confidence label. All other intervals are LOW.
CONFIDENCE_LEVELS = {"HIGH": 1.0, "MEDIUM": 2.5}

_NUM_KNOTS = 1024
_MIN_EXCESS = 1e-6


def estimate_basket_shape(scored: DataFrame) -> float:
    """Estimate the Gamma shape of expected basket values as mean^2 / variance, summing in integer pence."""
    pence = (
        rint(least("exp_avg_monetary", lit(MAX_BASKET_VALUE)) * 100)
        .cast("bigint")
        .cast("decimal(10,0)")
    )
    count, total, sum_squares = map(
        int,
        scored.agg(
            F.count("*"), sum_or_zero(pence), sum_or_zero(pence * pence)
        ).first(),
    )
    scaled_variance = count * sum_squares - total**2
    if count <= SMALL_SAMPLE_THRESHOLD or scaled_variance == 0:
        return DEFAULT_SHAPE
    return min(max(total**2 / scaled_variance, LOWEST_SHAPE), HIGHEST_SHAPE)


def with_intervals(
    scored: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Add the central prediction interval for decision-horizon value, its relative spread and a confidence label.

    `scored` must be materialised and contain the columns added by `with_value`.
    """
    shape = estimate_basket_shape(scored)
    bounds, uncertainty_columns = interval_columns(shape, settings)
    return scored.withColumns({"gamma_shape": lit(shape), **bounds}).withColumns(
        uncertainty_columns
    )


def interval_columns(
    shape: float, settings: ModelSettings
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the bound columns and the derived spread and confidence columns for a given basket shape."""
    lower, upper = settings.bound_columns
    purchases = col(f"exp_purchases_{settings.decision_days}d")
    basket = col("exp_avg_monetary")
    bounds = {
        name: _value_quantile(
            purchases, basket, shape, 0.5 + sign * settings.interval_level / 2, settings
        )
        for name, sign in ((lower, -1), (upper, 1))
    }
    spread = round_half_even(
        (col(upper) - col(lower)) / (col(settings.value_column) + 1), 3
    )
    confidence = first_match(
        ((spread < limit, label) for label, limit in CONFIDENCE_LEVELS.items()), "LOW"
    )
    return bounds, {"clv_uncertainty_spread": spread, "nba_confidence": confidence}


def with_parameter_uncertainty(
    intervals: DataFrame,
    purchase: ParameterEstimate,
    spend: ParameterEstimate,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Add `widened_` bounds that account for parameter uncertainty to the output of `with_intervals`.

    The parameter covariance is propagated to per-customer relative standard errors for expected
    purchases and basket value. Each bound is then recomputed with both inputs at the corresponding
    confidence limit, so the widened interval always contains the original.
    """
    with_errors = intervals.withColumns(
        {
            "purchases_relative_error": _relative_error(
                purchase,
                lambda parameters: PurchaseModel(*parameters).expected_purchases(
                    settings.decision_days
                ),
            ),
            "basket_relative_error": _relative_error(
                spend,
                lambda parameters: SpendModel(
                    *parameters, population_mean=0.0
                ).expected_basket(),
            ),
        }
    )
    shape = estimate_basket_shape(intervals)
    widened_bounds = {}
    expected_purchases = col(f"exp_purchases_{settings.decision_days}d")
    for name, sign in zip(settings.bound_columns, (-1, 1), strict=True):
        probability = 0.5 + sign * settings.interval_level / 2
        z_score = NormalDist().inv_cdf(probability)
        purchases = expected_purchases * exp(col("purchases_relative_error") * z_score)
        basket = col("exp_avg_monetary") * exp(col("basket_relative_error") * z_score)
        widened_bounds[f"widened_{name}"] = _value_quantile(
            purchases, basket, shape, probability, settings
        )
    return with_errors.withColumns(widened_bounds)


def _relative_error(
    fit: ParameterEstimate, forecast: Callable[[Sequence[float]], Column]
) -> Column:
    """Estimate the standard error of ln(forecast) by one-sigma central differences along covariance eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(fit.log_covariance)
    variance = lit(0.0)
    for perturbation in (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))).T:
        forward, backward = (
            forecast((fit.parameters * np.exp(sign * perturbation)).tolist())
            for sign in (1, -1)
        )
        variance += coalesce(F.pow(log(try_divide(forward, backward)) / 2, 2), lit(0.0))
    return sqrt(variance)


def _value_quantile(
    purchases: Column,
    basket: Column,
    shape: float,
    probability: float,
    settings: ModelSettings,
) -> Column:
    # Up to this many expected purchases, P(no purchases) >= `probability`, so the quantile is zero.
    threshold = -math.log(probability)
    # The quantile rises steeply from zero, so the grid is log-spaced in the excess over the threshold.
    grid, step = np.linspace(
        math.log(_MIN_EXCESS),
        math.log(MAX_PURCHASES - threshold),
        _NUM_KNOTS,
        retstep=True,
    )
    log_quantiles = _log_quantiles(threshold + np.exp(grid), shape, probability)
    knot_values = nested_literal(log_quantiles.tolist(), "array<double>")
    slopes = nested_literal(
        np.diff(log_quantiles, append=log_quantiles[-1]).tolist(), "array<double>"
    )
    position = clamp(
        (log(purchases - threshold) - float(grid[0])) / float(step),
        0.0,
        _NUM_KNOTS - 1.0,
    )
    knot = position.cast("int")
    quantile = when(
        purchases > threshold, exp(knot_values[knot] + slopes[knot] * (position % 1))
    ).otherwise(0.0)
    value = (
        quantile
        * least(basket, lit(MAX_BASKET_VALUE))
        * discount_factor(settings.decision_days, settings)
    )
    return round_half_even(value, 2, has_ties=False)


def _log_quantiles(means: np.ndarray, shape: float, probability: float) -> np.ndarray:
    """Return the log quantile of N * G for each mean, where N ~ Poisson(mean) and G is Gamma with mean 1."""
    log_baskets, step = np.linspace(-60.0, 5.0, 32_001, retstep=True)
    mass = np.exp(shape * (log_baskets - np.exp(log_baskets)))
    basket_cdf = np.cumsum(mass) / mass.sum()

    counts = np.arange(1.0, MAX_PURCHASES + 8 * math.sqrt(MAX_PURCHASES))
    poisson_pmf = np.exp(
        np.outer(np.log(means), counts) - means[:, None] - log_gamma(counts + 1)
    )
    log_values = np.concatenate(
        [np.arange(-30.0, -3.0, 0.1), np.arange(-3.0, 9.0, 0.01)]
    )
    conditional_cdfs = np.interp(
        log_values - np.log(counts)[:, None], log_baskets + step / 2, basket_cdf
    )
    # Subtract the point mass at zero from the target rather than adding it to these very small sums.
    positive_cdfs = np.where(poisson_pmf > 1e-30, poisson_pmf, 0) @ conditional_cdfs
    targets = probability - np.exp(-means)
    return np.array(
        [
            np.interp(target, cdf, log_values)
            for target, cdf in zip(targets, positive_cdfs, strict=True)
        ]
    )
