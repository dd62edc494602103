"""Customer scoring: expected purchases, basket value, discounted CLV and inactivity risk."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from tillwise.functions.literals import first_match
from tillwise.functions.numeric import round_half_even
from tillwise.models.inactivity import InactivityModel
from tillwise.models.purchase import PurchaseModel
from tillwise.models.spend import SpendModel
from tillwise.settings import DECISION_DAYS, ModelSettings

# Inclusive upper bound on the 90-day inactivity probability for each tier below HIGH.
RISK_TIERS = {"LOW": 0.35, "MEDIUM": 0.60}

PURCHASE_COLUMNS = ("purchase_r", "purchase_alpha", "purchase_a", "purchase_b")
SPEND_COLUMNS = ("spend_p", "spend_q", "spend_v", "population_avg_monetary")
INACTIVITY_COLUMNS = ("weibull_lambda", "weibull_rho")
PARAMETER_COLUMNS = (*PURCHASE_COLUMNS, *SPEND_COLUMNS, *INACTIVITY_COLUMNS)


class ValueModel(NamedTuple):
    """The purchase, spend and inactivity models of one model version."""

    purchase: PurchaseModel
    spend: SpendModel
    inactivity: InactivityModel

    @classmethod
    def from_record(cls, record: Row | Column) -> ValueModel:
        """Build a model from a row or struct column containing `PARAMETER_COLUMNS`."""
        return cls(
            PurchaseModel(*(record[name] for name in PURCHASE_COLUMNS)),
            SpendModel(*(record[name] for name in SPEND_COLUMNS)),
            InactivityModel(*(record[name] for name in INACTIVITY_COLUMNS)),
        )

    def parameters(self) -> tuple[float, ...]:
        """Return the parameter values in `PARAMETER_COLUMNS` order."""
        return (*self.purchase, *self.spend, *self.inactivity)


def discount_factor(days: float, settings: ModelSettings) -> float:
    """Return the discount factor at the midpoint of the horizon, assuming 30-day months."""
    return (1 + settings.monthly_discount_rate) ** (-days / 60)


def restrict_to_decision_horizons(
    settings: ModelSettings = ModelSettings(),
) -> ModelSettings:
    """Return a copy of the settings with only the decision horizons, to reduce scoring cost."""
    horizons = tuple(sorted({DECISION_DAYS, settings.decision_days}))
    return replace(
        settings,
        horizon_days=horizons,
        inactivity_days=(DECISION_DAYS, settings.inactive_after_days),
    )


def with_value(
    customers: DataFrame,
    purchase: PurchaseModel,
    spend: SpendModel,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Add `p_alive`, `exp_avg_monetary`, and per horizon `exp_purchases_<h>d` and `clv_expected_<h>d`.

    CLV uses the rounded purchases and basket value, so it can be reproduced from the output columns.
    """
    return reduce(
        DataFrame.withColumns, _value_columns(purchase, spend, settings), customers
    )


def with_risk(
    customers: DataFrame,
    model: InactivityModel,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Add `inactivity_prob_<d>d` for each configured horizon, and `inactivity_risk_tier`."""
    return reduce(DataFrame.withColumns, _risk_columns(model, settings), customers)


def with_scores(
    customers: DataFrame, model: ValueModel, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Add the `with_value` and `with_risk` columns without a shuffle. Supports streaming DataFrames."""
    return reduce(DataFrame.withColumns, score_columns(model, settings), customers)


def score_columns(
    model: ValueModel, settings: ModelSettings
) -> list[dict[str, Column]]:
    """Return the `with_scores` expressions as ordered steps. Later steps may depend on earlier ones."""
    return [
        *_value_columns(model.purchase, model.spend, settings),
        *_risk_columns(model.inactivity, settings),
    ]


def _value_columns(
    purchase: PurchaseModel, spend: SpendModel, settings: ModelSettings
) -> list[dict[str, Column]]:
    forecast_columns = {
        "p_alive": round_half_even(purchase.alive_probability(), 4),
        "exp_avg_monetary": round_half_even(spend.expected_basket(), 2),
    }
    clv_columns = {}
    for days in settings.horizon_days:
        purchases_col = f"exp_purchases_{days}d"
        forecast_columns[purchases_col] = round_half_even(
            purchase.expected_purchases(days), 3, has_ties=False
        )
        clv = (
            col(purchases_col)
            * col("exp_avg_monetary")
            * discount_factor(days, settings)
        )
        clv_columns[f"clv_expected_{days}d"] = round_half_even(clv, 2)
    return [forecast_columns, clv_columns]


def _risk_columns(
    model: InactivityModel, settings: ModelSettings
) -> list[dict[str, Column]]:
    probability_columns = {
        f"inactivity_prob_{days}d": round_half_even(
            model.risk(days, settings.inactive_after_days), 4, has_ties=False
        )
        for days in sorted(set(settings.inactivity_days))
    }
    tier = first_match(
        (
            (col("inactivity_prob_90d") <= max_prob, name)
            for name, max_prob in RISK_TIERS.items()
        ),
        "HIGH",
    )
    return [probability_columns, {"inactivity_risk_tier": tier}]
