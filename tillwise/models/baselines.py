"""Baseline revenue forecasts for benchmarking the probabilistic model."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tillwise.functions.literals import map_lookup
from tillwise.functions.numeric import exact_sum, round_half_even
from tillwise.settings import DECISION_DAYS


class RunRateBaseline(NamedTuple):
    """Baseline that extrapolates each customer's historical daily revenue, shrunk toward the population rate."""

    population_daily_rate: float

    @classmethod
    def fit(cls, customers: DataFrame) -> RunRateBaseline:
        """Estimate the population daily rate as total revenue divided by total tenure days."""
        revenue, days = customers.agg(
            exact_sum("total_revenue", 2), exact_sum("customer_tenure_days", 2)
        ).first()
        return cls(revenue / max(days, 1.0))

    def forecast(self, days: float = DECISION_DAYS, prior_days: float = 30.0) -> Column:
        """Forecast revenue over `days`, smoothed with a prior of `prior_days` at the population rate."""
        revenue = col("total_revenue") + prior_days * self.population_daily_rate
        return round_half_even(
            days * revenue / (greatest("customer_tenure_days", lit(1.0)) + prior_days),
            2,
        )


class RfmBaseline(NamedTuple):
    """Baseline that predicts each customer's revenue from the mean of their RFM segment."""

    segment_means: Mapping[str, float]
    overall_mean: float

    @classmethod
    def fit(cls, customers: DataFrame) -> RfmBaseline:
        """Compute the mean historical revenue for each of the eight segments."""
        totals = (
            customers.groupBy("rfm_segment")
            .agg(exact_sum("total_revenue", 2), F.count("*"))
            .collect()
        )
        overall_mean = sum(revenue for _, revenue, _ in sorted(totals)) / max(
            sum(count for *_, count in totals), 1
        )
        return cls(
            {segment: revenue / count for segment, revenue, count in sorted(totals)},
            overall_mean,
        )

    def mean_revenue(self) -> Column:
        """Return the customer's segment mean, falling back to the overall mean for segments unseen in training."""
        return map_lookup(col("rfm_segment"), self.segment_means, self.overall_mean)

    def forecast(
        self, days: float = DECISION_DAYS, history_days: float = 365.0
    ) -> Column:
        """Forecast revenue over `days`, assuming historical revenue covers `history_days`."""
        return round_half_even(self.mean_revenue() * days / history_days, 2)
