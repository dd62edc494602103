"""Logistic regression of campaign response on discount."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillwise.functions.literals import local_table
from tillwise.models.fitting import RowLikelihood
from tillwise.models.newton import Derivatives, FitError, minimise_one
from tillwise.sources.storage import materialise

_LOGISTIC_LIKELIHOOD = RowLikelihood(
    parameters=("level", "slope"),
    terms={
        "logit": "level + slope * x",
        "chance": "1 / (1 + exp(-logit))",
        "doubt": "chance * (1 - chance)",
    },
    value="responded * logit - greatest(logit, 0) - log1p(exp(-abs(logit)))",
    gradient={"level": "responded - chance", "slope": "(responded - chance) * x"},
    hessian={
        ("level", "level"): "-doubt",
        ("level", "slope"): "-doubt * x",
        ("slope", "slope"): "-doubt * x * x",
    },
)


class _OutcomeStats(NamedTuple):
    """Contact count and discount range for one outcome class."""

    contacts: int = 0
    lowest: float = math.inf
    highest: float = -math.inf


def fit_response_model(contacts: DataFrame) -> DataFrame:
    """Fit an unpenalised logistic regression and return a one-row summary.

    Uses distinct contacts with a known outcome and a valid discount. The fitted columns are null
    unless the discount ranges of responders and non-responders overlap, because the likelihood
    has no unique finite maximum without overlap.
    """
    valid_contacts = contacts.filter(
        col("responded").isin(0, 1) & col("discount").between(0, 1)
    ).distinct()
    contact_counts = materialise(
        valid_contacts.groupBy("responded", "discount").agg(count("*").alias("weight"))
    )
    summary = contact_counts.groupBy("responded").agg(
        F.sum("weight"), F.min("discount"), F.max("discount")
    )
    outcome_stats = {
        responded: _OutcomeStats(*stats) for responded, *stats in summary.collect()
    }
    positive = outcome_stats.get(1, _OutcomeStats())
    negative = outcome_stats.get(0, _OutcomeStats())
    num_contacts = positive.contacts + negative.contacts
    num_responders = positive.contacts
    fitted = (None, None, None)
    if positive.highest > negative.lowest and negative.highest > positive.lowest:
        lowest = min(positive.lowest, negative.lowest)
        highest = max(positive.highest, negative.highest)
        fitted = _fit_logistic_regression(
            contact_counts, num_contacts, num_responders, lowest, highest - lowest
        )
    return local_table(
        contacts.sparkSession,
        [(num_contacts, num_responders, *fitted)],
        "contacts bigint, responders bigint, intercept double, discount_slope double, log_loss double",
    )


def _fit_logistic_regression(
    contact_counts: DataFrame,
    num_contacts: int,
    num_responders: int,
    offset: float,
    scale: float,
) -> tuple[float, ...]:
    """Return the intercept, slope and log loss. Discounts are min-max scaled during optimisation."""
    scaled = contact_counts.withColumns(
        {"sample": lit(0), "x": (col("discount") - offset) / scale}
    )

    def log_loss(parameters: np.ndarray) -> Derivatives:
        return _LOGISTIC_LIKELIHOOD.sum_over(
            scaled, [(0, parameters)], weight="weight"
        )[0].times(-1 / num_contacts)

    minimum = minimise_one(
        log_loss,
        [math.log(num_responders / (num_contacts - num_responders)), 0.0],
        tolerance=1e-9,
    )
    if minimum is None:
        raise FitError("the response model does not converge")
    intercept, slope = minimum.point
    return intercept - slope * offset / scale, slope / scale, minimum.objective.value
