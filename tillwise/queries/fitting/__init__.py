"""Queries that fit the purchase, spend and inactivity models and report fit diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tillwise.functions.literals import local_table
from tillwise.models import inactivity
from tillwise.models.purchase import PurchaseLikelihood
from tillwise.models.spend import (
    SpendLikelihood,
    independence_check,
    mean_repeat_basket,
)
from tillwise.models.training import fit_purchase_by_country
from tillwise.models.value import PARAMETER_COLUMNS
from tillwise.plans.training import describe_version, retrain_on_alert, train
from tillwise.queries import inputs
from tillwise.settings import ModelSettings
from tillwise.sources.storage import materialise


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the training window and return the version it adds to the model store."""
    store = inputs.create_model_store(spark, data_dir)
    return describe_version(
        store, train(inputs.clean(spark, data_dir), store, inputs.CUTOFF)
    )


def drift_triggered_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the models if drift triggers an alert, then return the current version."""
    store = inputs.create_model_store(spark, data_dir)
    retrain_result = retrain_on_alert(inputs.clean(spark, data_dir), store)
    result_columns = (
        lit(value).alias(name) for name, value in retrain_result._asdict().items()
    )
    return (
        store.versions()
        .orderBy(desc("model_id"))
        .limit(1)
        .select("model_id", *result_columns, *PARAMETER_COLUMNS)
    )


def purchase_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the purchase model's parameters by penalised maximum likelihood."""
    fit = PurchaseLikelihood(
        materialise(inputs.build_behaviour_features(spark, data_dir))
    ).fit(ModelSettings().purchase_penalizers)
    return local_table(
        spark,
        [(*fit.parameters, fit.penalizer, fit.customers, fit.objective)],
        "purchase_r double, purchase_alpha double, purchase_a double, purchase_b double, penalizer double, "
        "customers bigint, objective double",
    )


def purchase_model_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate purchase model for each country with enough repeat customers."""
    customers = inputs.features(spark, data_dir).select(
        "country", *PurchaseLikelihood.columns
    )
    return fit_purchase_by_country(materialise(customers))


def spend_independence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the spend model's assumption that basket value is independent of purchase frequency."""
    return independence_check(
        materialise(inputs.build_behaviour_features(spark, data_dir))
    )


def spend_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spend model's parameters by penalised maximum likelihood."""
    customers = materialise(inputs.build_behaviour_features(spark, data_dir))
    fit = SpendLikelihood(customers).fit(ModelSettings().spend_penalizers)
    (mean_basket_value,) = customers.agg(mean_repeat_basket()).first()
    return local_table(
        spark,
        [
            (
                *fit.parameters,
                fit.penalizer,
                fit.customers,
                mean_basket_value,
                fit.objective,
            )
        ],
        "spend_p double, spend_q double, spend_v double, penalizer double, repeat_customers bigint, "
        "population_avg_monetary double, objective double",
    )


def survival_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's time to their first 90-day purchase gap, or to censoring."""
    return inactivity.build_survival_targets(
        inputs.load_clean_with_duplicates(spark, data_dir), inputs.CUTOFF
    )


def survival_target_from_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive survival targets using only the customer features."""
    return inactivity.build_survival_targets_from_features(
        inputs.build_behaviour_features(spark, data_dir)
    )


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier table for time to inactivity."""
    return inactivity.kaplan_meier(materialise(survival_target(spark, data_dir)))


def weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull model of time to inactivity by maximum likelihood."""
    model, *fit_stats = inactivity.fit_weibull(
        materialise(survival_target(spark, data_dir))
    )
    return local_table(
        spark,
        [(*model, *fit_stats)],
        "weibull_lambda double, weibull_rho double, log_likelihood double, customers bigint, event_count bigint",
    )


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed survival curve with the current model's at 100 points over the first year."""
    return inactivity.survival_curve(
        kaplan_meier(spark, data_dir), inputs.model(spark, data_dir).inactivity
    )
