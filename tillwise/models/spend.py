"""The basket-value model (Gamma-Gamma; Fader and Hardie, 2013).

A customer's basket values are Gamma-distributed with shape p. The rate varies across customers as Gamma(q, v).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from tillwise.functions.literals import local_table
from tillwise.functions.numeric import correlation, exact_mean
from tillwise.functions.special import correlation_p_value, digamma, log_gamma, trigamma
from tillwise.models.fitting import PenalisedLikelihood, RowLikelihood, SampleStats
from tillwise.models.newton import Derivatives
from tillwise.operators.ordering import compute_average_ranks

# A one-time buyer's expected basket value is a weighted average of their order value and the population mean.
OWN_WEIGHT, POPULATION_WEIGHT = 0.7, 0.3
MIN_BASKET_VALUE = 1.0

# The model assumes basket value is independent of frequency; correlations at least this strong are flagged.
MAX_CORRELATION = 0.20


def is_repeat_buyer() -> Column:
    """Return whether the customer has a repeat purchase and a positive monetary value."""
    return (col("frequency") > 0) & (col("monetary_value") > 0)


def mean_repeat_basket() -> Column:
    """Return an aggregate expression for the mean `monetary_value` of repeat buyers."""
    return exact_mean(when(is_repeat_buyer(), col("monetary_value")), 2)


class SpendModel(NamedTuple):
    """Gamma-Gamma parameters and the mean repeat basket value, as scalars or per-row columns."""

    p: float | Column
    q: float | Column
    v: float | Column
    population_mean: float | Column

    def expected_basket(self) -> Column:
        """Return the expected basket value: the customer's mean, shrunk toward the population mean."""
        p, q, v, population_mean = map(lit, self)
        x = col("frequency")
        denominator = p * x + (q - 1)
        posterior_mean = when(
            F.abs(denominator) > 1e-14,
            p * (v + x * col("monetary_value")) / denominator,
        )
        order_value = coalesce("average_order_value", population_mean)
        weighted_mean = OWN_WEIGHT * order_value + POPULATION_WEIGHT * population_mean
        return greatest(
            when(is_repeat_buyer(), posterior_mean).otherwise(weighted_mean),
            lit(MIN_BASKET_VALUE),
        )


class SpendLikelihood(PenalisedLikelihood):
    """Fits the spend model to the repeat buyers among materialised customers."""

    description = "spend model"
    columns = ("frequency", "monetary_value")
    start = (3.0, 0.5, 3.0)

    row_likelihood = RowLikelihood(
        parameters=("p", "q", "v"),
        terms={
            "spent": "frequency * monetary_value",
            "u": "1 / (spent + v)",
            "own": "frequency * ln(spent * u)",
            "prior": "ln(v * u)",
            "shape": "p * frequency + q",
        },
        value="p * own + q * prior - ln(monetary_value)",
        gradient={"p": "own", "q": "prior", "v": "q / v - shape * u"},
        hessian={
            ("p", "v"): "-frequency * u",
            ("q", "v"): "1 / v - u",
            ("v", "v"): "shape * u * u - q / (v * v)",
        },
    )

    def __init__(self, customers: DataFrame, sample: Column | None = None) -> None:
        super().__init__(customers.filter(is_repeat_buyer()), sample)

    def frequency_terms(
        self, sample: SampleStats, parameters: np.ndarray
    ) -> Derivatives:
        """Return the sum of ln[Gamma(px+q) / (Gamma(px) Gamma(q))], with its gradient and Hessian."""
        p, q, _ = parameters
        x, weights = sample.frequencies, sample.weights
        psi = digamma(p * x + q)
        psi1 = trigamma(p * x + q)
        hessian = np.diag(
            [
                x * x * (psi1 - trigamma(p * x)) @ weights,
                (psi1 - trigamma(q)) @ weights,
                0,
            ]
        )
        hessian[0, 1] = hessian[1, 0] = x * psi1 @ weights
        return Derivatives(
            (log_gamma(p * x + q) - log_gamma(p * x) - log_gamma(q)) @ weights,
            np.array(
                [x * (psi - digamma(p * x)) @ weights, (psi - digamma(q)) @ weights, 0]
            ),
            hessian,
        )


def independence_check(customers: DataFrame) -> DataFrame:
    """Return one row of correlations between frequency and basket value for repeat buyers.

    `customers` must be materialised.
    """
    columns = ["frequency", "monetary_value"]
    repeat_buyers = customers.filter(is_repeat_buyer())
    count, pearson = repeat_buyers.agg(F.count("*"), correlation(*columns)).first()
    stats = [None] * 4
    is_testable = count >= 3 and pearson is not None
    if is_testable:
        (spearman,) = (
            compute_average_ranks(repeat_buyers, "customer_id", columns)
            .agg(correlation(*columns))
            .first()
        )
        stats = [
            stat
            for r in (pearson, spearman)
            for stat in (round(r, 4), correlation_p_value(r, count))
        ]
    assumption_holds = is_testable and abs(pearson) < MAX_CORRELATION
    return local_table(
        customers.sparkSession,
        [(count, *stats, assumption_holds, "PASS" if assumption_holds else "CAUTION")],
        "repeat_customers bigint, pearson_r double, pearson_p_value double, spearman_r double, "
        "spearman_p_value double, assumption_holds boolean, status string",
    )
