"""Per-customer predictions: P(alive), purchases, order value, inactivity risk, CLV and its uncertainty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.models.baselines import RfmBaseline, RunRateBaseline
from tillwise.models.intervals import with_intervals, with_parameter_uncertainty
from tillwise.models.purchase import PurchaseLikelihood, PurchaseModel
from tillwise.models.spend import (
    SpendLikelihood,
    SpendModel,
    is_repeat_buyer,
    mean_repeat_basket,
)
from tillwise.models.value import restrict_to_decision_horizons, with_risk, with_value
from tillwise.operators.actions import CONTACT_COLUMNS
from tillwise.operators.rfm import with_rfm_scores
from tillwise.operators.segments import THRESHOLD_FIELDS
from tillwise.plans import refresh
from tillwise.plans.features import build_features
from tillwise.plans.ingestion import merge_delivery
from tillwise.plans.scoring import publish_scores, score_for_decisions
from tillwise.plans.validation import CLEAN_TABLE
from tillwise.plans.value_run import run_valuation
from tillwise.queries import inputs
from tillwise.session import run_concurrently
from tillwise.settings import ModelSettings
from tillwise.sources.outputs import write_parquet
from tillwise.sources.storage import materialise, new_workspace_path
from tillwise.sources.tables import read_table

_HORIZONS = ModelSettings().horizon_days


def alive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each customer is still active."""
    return _predict_customer_value(
        spark, data_dir, restrict_to_decision_horizons()
    ).select("customer_id", "frequency", "p_alive")


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's expected purchase count over the four forecast horizons."""
    return _predict_customer_value(spark, data_dir).select(
        "customer_id", *(f"exp_purchases_{days}d" for days in _HORIZONS)
    )


def expected_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's expected average order value."""
    predictions = _predict_customer_value(
        spark, data_dir, restrict_to_decision_horizons()
    )
    return predictions.select(
        "customer_id", is_repeat_buyer().alias("is_repeat"), "exp_avg_monetary"
    )


def inactivity_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of becoming inactive within 30, 60 and 90 days, and their risk tier."""
    customers = inputs.build_behaviour_features(spark, data_dir)
    return with_risk(customers, inputs.model(spark, data_dir).inactivity).drop(
        *customers.columns[1:]
    )


def discounted_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's discounted expected CLV over the four forecast horizons."""
    clv_columns = (f"clv_expected_{days}d" for days in _HORIZONS)
    return _predict_customer_value(spark, data_dir).select(
        "customer_id", "exp_avg_monetary", "exp_purchases_90d", *clv_columns
    )


def clv_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80% prediction interval for each customer's 90-day CLV."""
    scored = score_for_decisions(
        inputs.build_behaviour_features(spark, data_dir), inputs.model(spark, data_dir)
    )
    return with_intervals(scored).select(
        "customer_id",
        "clv_expected_90d",
        "gamma_shape",
        "clv_lower_80pct",
        "clv_upper_80pct",
        "clv_uncertainty_spread",
        "nba_confidence",
    )


def clv_parameter_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the models and return each customer's CLV interval with and without parameter uncertainty."""
    customers = materialise(inputs.build_behaviour_features(spark, data_dir))
    purchase_fit, spend_fit, (mean_basket,) = run_concurrently(
        spark,
        lambda: PurchaseLikelihood(customers).estimate(
            ModelSettings().purchase_penalizers
        ),
        lambda: SpendLikelihood(customers).estimate(ModelSettings().spend_penalizers),
        customers.agg(mean_repeat_basket()).first,
    )
    models = PurchaseModel(*purchase_fit.parameters), SpendModel(
        *spend_fit.parameters, mean_basket
    )
    intervals = with_intervals(
        materialise(with_value(customers, *models, restrict_to_decision_horizons()))
    )
    return with_parameter_uncertainty(intervals, purchase_fit, spend_fit).select(
        "customer_id",
        "clv_expected_90d",
        "clv_lower_80pct",
        "clv_upper_80pct",
        "purchases_relative_error",
        "basket_relative_error",
        "widened_clv_lower_80pct",
        "widened_clv_upper_80pct",
    )


def run_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90-day revenue from each customer's historical daily spend."""
    customers = materialise(inputs.build_behaviour_features(spark, data_dir))
    baseline = RunRateBaseline.fit(customers)
    return customers.select(
        "customer_id",
        lit(baseline.population_daily_rate).alias("population_daily_rate"),
        baseline.forecast().alias("predicted_revenue_90d"),
    )


def rfm_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90-day revenue from the mean revenue of each customer's RFM segment."""
    customers = with_rfm_scores(
        materialise(inputs.build_behaviour_features(spark, data_dir))
    )
    baseline = RfmBaseline.fit(customers)
    return customers.select(
        "customer_id",
        "rfm_segment",
        baseline.mean_revenue().alias("segment_mean_revenue"),
        baseline.forecast().alias("predicted_revenue_90d"),
    )


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return each customer's published CLV, interval, risk, segment and action."""
    version = inputs.version(spark, data_dir)
    prices = inputs.prices(spark, data_dir)
    features = build_features(
        inputs.load_training_lines(spark, data_dir), inputs.CUTOFF
    )
    return publish_scores(
        features, version, inputs.CUTOFF, prices, new_workspace_path(spark, "scoring")
    ).select(
        "customer_id",
        "rfm_segment",
        "p_alive",
        "exp_avg_monetary",
        "exp_purchases_90d",
        "clv_expected_90d",
        "clv_expected_365d",
        "clv_lower_80pct",
        "clv_upper_80pct",
        "inactivity_prob_90d",
        "inactivity_risk_tier",
        "action_segment",
        "nba_recommended_action",
        "nba_priority",
        "nba_channel",
        "nba_estimated_cost",
        "nba_expected_incremental_value",
        "nba_confidence",
    )


def refresh_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered extracts, rescore all customers and return the refreshed customer table."""
    output_dir = new_workspace_path(spark, "refresh")
    version = inputs.version(spark, data_dir)
    prices = inputs.prices(spark, data_dir)
    write_parquet(inputs.clean(spark, data_dir), output_dir, CLEAN_TABLE)
    transaction_table = refresh.open_transaction_table(spark, output_dir)
    refresh.refresh_scores(transaction_table, version, prices, output_dir)
    merge_delivery(
        read_table(spark, data_dir, "extract_lines"), transaction_table, output_dir
    )
    return refresh.refresh_scores(
        transaction_table, version, prices, output_dir
    ).select(
        "customer_id",
        "row_status",
        "frequency",
        "total_revenue",
        "p_alive",
        "clv_expected_90d",
        "inactivity_prob_90d",
        "previous_segment",
        "action_segment",
        *CONTACT_COLUMNS,
        "model_id",
        "as_of",
        *THRESHOLD_FIELDS,
    )


def customer_value_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline and return the customer table scored with the newly fitted models."""
    return run_valuation(
        spark, data_dir, new_workspace_path(spark, "run")
    ).customers.select(
        "customer_id",
        "frequency",
        "total_revenue",
        "rfm_segment",
        "p_alive",
        "exp_purchases_90d",
        "exp_avg_monetary",
        "clv_expected_90d",
        "clv_lower_80pct",
        "clv_upper_80pct",
        "inactivity_prob_90d",
        "action_segment",
        "nba_recommended_action",
    )


def _predict_customer_value(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    purchase_model, spend_model, _ = inputs.model(spark, data_dir)
    return with_value(
        inputs.build_behaviour_features(spark, data_dir),
        purchase_model,
        spend_model,
        settings,
    )
