"""The repeat-purchase and dropout model (BG/NBD; Fader, Hardie and Lee, 2005).

While active, a customer purchases at a constant rate drawn from Gamma(r, alpha). After each repeat
purchase they drop out permanently with a probability drawn from Beta(a, b).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pandas_udf, when
from pyspark.sql.types import DoubleType

from tillwise.functions.special import digamma, log_gamma, trigamma
from tillwise.models import occasions
from tillwise.models.fitting import PenalisedLikelihood, RowLikelihood, SampleStats
from tillwise.models.newton import Derivatives

# Time is rescaled so that the maximum tenure equals this value before alpha is penalised.
SCALED_TENURE = 10.0

# Serialise the UDF module by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(occasions)


class PurchaseModel(NamedTuple):
    """BG/NBD parameters, with `alpha` in days. Each is a scalar, or a column if it varies by row."""

    r: float | Column
    alpha: float | Column
    a: float | Column
    b: float | Column

    def alive_probability(self) -> Column:
        """Return the probability that the customer is still active, which is 1 before any repeat purchase."""
        r, alpha, a, b = map(lit, self)
        x = col("frequency")
        tenure_recency_ratio = (alpha + col("customer_tenure_days")) / (
            alpha + col("recency_days")
        )
        return when(x == 0, 1.0).otherwise(
            1 / (1 + a / (b + (x - 1)) * F.pow(tenure_recency_ratio, r + x))
        )

    def expected_purchases(self, days: float) -> Column:
        """Return the expected number of purchases in the next `days`."""
        r, alpha, a, b = map(lit, self)
        x = col("frequency")
        odds = days / (alpha + col("customer_tenure_days"))
        conditional_purchases_udf = pandas_udf(occasions.occasions_taken, DoubleType())
        return self.alive_probability() * conditional_purchases_udf(
            r + x, odds, a, b + x
        )


class PurchaseLikelihood(PenalisedLikelihood):
    """Fits the purchase model to materialised customers."""

    description = "purchase model"
    columns = ("frequency", "recency_days", "customer_tenure_days")
    start = (0.5, 1.0, 0.1, 0.5)

    # The likelihood sums two cases: the customer is still active, or dropped out after the last purchase.
    # `log_odds` is the log-odds of dropout, and `gone` is its posterior probability.
    row_likelihood = RowLikelihood(
        parameters=PurchaseModel._fields,
        terms={
            "shape": "r + frequency",
            "u": "1 / (alpha + customer_tenure_days)",
            "v": "1 / (alpha + recency_days)",
            "w": "1 / (b + greatest(frequency - 1, 0))",
            "log_share": "ln(alpha * u)",
            "silence": "ln(v / u)",
            "slope": "shape * (u - v)",
            "log_odds": "if(frequency > 0, ln(a * w) + shape * silence, double('-inf'))",
            "gone": "1 / (1 + exp(-log_odds))",
            "doubt": "gone * (1 - gone)",
        },
        value="shape * log_share + greatest(log_odds, 0) + log1p(exp(-abs(log_odds)))",
        gradient={
            "r": "log_share + gone * silence",
            "alpha": "shape * (1 / alpha - u) + gone * slope",
            "a": "gone / a",
            "b": "-gone * w",
        },
        hessian={
            ("r", "r"): "doubt * silence * silence",
            ("r", "alpha"): "1 / alpha - u + gone * (u - v) + doubt * silence * slope",
            ("r", "a"): "doubt * silence / a",
            ("r", "b"): "-doubt * silence * w",
            (
                "alpha",
                "alpha",
            ): "shape * (u * u - 1 / (alpha * alpha) + gone * (v * v - u * u)) "
            "+ doubt * slope * slope",
            ("alpha", "a"): "doubt * slope / a",
            ("alpha", "b"): "-doubt * slope * w",
            ("a", "a"): "(doubt - gone) / (a * a)",
            ("a", "b"): "-doubt * w / a",
            ("b", "b"): "(doubt + gone) * w * w",
        },
    )

    def units(self, sample: SampleStats) -> np.ndarray:
        return np.array([1.0, sample.longest_tenure / SCALED_TENURE, 1.0, 1.0])

    def frequency_terms(
        self, sample: SampleStats, parameters: np.ndarray
    ) -> Derivatives:
        """Sum ln[Gamma(r+x) B(a, b+x) / (Gamma(r) B(a, b))] - x ln(alpha), with alpha in rescaled time."""
        r, alpha, a, b = parameters
        gamma_args = np.array([[r], [b], [a + b]])
        value, first_derivatives, second_derivatives = (
            (function(gamma_args + sample.frequencies) - function(gamma_args))
            @ sample.weights
            * [1, 1, -1]
            for function in (log_gamma, digamma, trigamma)
        )
        # Jacobian of the three gamma function arguments with respect to (r, alpha, a, b).
        jacobian = np.array([[1, 0, 0, 0], [0, 0, 0, 1], [0, 0, 1, 1]])
        total_purchases = sample.frequencies @ sample.weights
        return Derivatives(
            value.sum() - total_purchases * np.log(alpha / self.units(sample)[1]),
            first_derivatives @ jacobian - [0, total_purchases / alpha, 0, 0],
            jacobian.T @ np.diag(second_derivatives) @ jacobian
            + np.diag([0, total_purchases / alpha**2, 0, 0]),
        )
