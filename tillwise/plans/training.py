"""Training jobs: fit the models and retrain them when monitoring raises a drift alert."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.functions.literals import local_table
from tillwise.models.inactivity import kaplan_meier, build_survival_targets
from tillwise.models.newton import FitError
from tillwise.models.spend import independence_check
from tillwise.models.training import fit_all
from tillwise.operators.drift import (
    MONITORED_FEATURES,
    build_drift_table,
    assess_overall_health,
)
from tillwise.operators.features import compute_customer_behaviour
from tillwise.plans.monitoring import build_scored_populations
from tillwise.session import run_concurrently
from tillwise.settings import ModelSettings, Settings
from tillwise.sources.model_store import ModelStore, get_current_model
from tillwise.sources.storage import materialise

_log = logging.getLogger(__name__)

_FIT_RECORD = (
    "cutoff timestamp_ntz, customers bigint, repeat_customers bigint, inactivity_events bigint, "
    "purchase_penalizer double, spend_penalizer double, inactivity_days array<int>"
)


class RetrainOutcome(NamedTuple):
    """The overall drift status and whether a new model version was saved as a result."""

    overall_status: str
    retrained: bool


def train(
    transactions: DataFrame,
    store: ModelStore,
    cutoff: datetime,
    settings: ModelSettings = ModelSettings(),
    customers: DataFrame | None = None,
) -> int:
    """Fit the purchase, spend and inactivity models on data up to the cutoff and return the new version's ID.

    The version is saved with `fit`, `independence_check` and `kaplan_meier` diagnostics. Nothing is
    saved if a fit raises `FitError`. Pass `customers` to reuse features already stored for the cutoff.
    """
    spark = transactions.sparkSession
    behaviour, targets = run_concurrently(
        spark,
        lambda: (
            materialise(compute_customer_behaviour(transactions, cutoff))
            if customers is None
            else customers
        ),
        lambda: materialise(
            build_survival_targets(
                transactions,
                cutoff,
                settings.inactive_after_days,
                settings.count_open_gap,
            )
        ),
    )
    training_result, independence, survival_curve = run_concurrently(
        spark,
        lambda: fit_all(behaviour, targets, settings),
        lambda: independence_check(behaviour),
        lambda: materialise(kaplan_meier(targets)),
    )
    purchase_fit = training_result.purchase
    spend_fit = training_result.spend
    counts = (
        purchase_fit.customers,
        spend_fit.customers,
        training_result.inactivity.events,
    )
    record = (
        cutoff,
        *counts,
        purchase_fit.penalizer,
        spend_fit.penalizer,
        settings.inactivity_days,
    )
    diagnostics = {
        "fit": local_table(spark, [record], _FIT_RECORD),
        "independence_check": independence,
        "kaplan_meier": survival_curve,
    }
    return store.save(training_result.model, diagnostics)


def describe_version(store: ModelStore, model_id: int) -> DataFrame:
    """Read a model version's parameters and training customer count from the store."""
    customer_count = lit(store.evidence(model_id, "fit").first().customers).cast(
        "bigint"
    )
    model_version = store.versions().filter(col("model_id") == model_id)
    return model_version.select(
        "model_id", customer_count.alias("customers"), *model_version.columns[1:]
    )


def retrain_on_alert(
    transactions: DataFrame, store: ModelStore, settings: Settings = Settings()
) -> RetrainOutcome:
    """Measure drift with the current model and, on an alert, retrain as of the monitoring date.

    If fitting fails, the error is logged and the current version is kept.
    """
    baseline, target = build_scored_populations(
        transactions, get_current_model(store.versions()), settings
    )
    measures = (*MONITORED_FEATURES, settings.models.value_column)
    status = (
        assess_overall_health(build_drift_table(baseline, target, measures))
        .first()
        .overall_status
    )
    if status != "ALERT":
        return RetrainOutcome(status, retrained=False)
    try:
        train(
            transactions,
            store,
            settings.calendar.monitoring_date,
            settings.models,
            customers=target,
        )
    except FitError as error:
        _log.warning("drift alert, but the current model stays: %s", error)
        return RetrainOutcome(status, retrained=False)
    return RetrainOutcome(status, retrained=True)
