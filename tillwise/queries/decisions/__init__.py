"""Queries for action segments, next best actions and what-if analysis of settings and behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.models.value import restrict_to_decision_horizons, with_scores
from tillwise.operators import actions, segments
from tillwise.operators.features import compute_customer_behaviour
from tillwise.operators.requests import validate_requests
from tillwise.plans.cards import publish_cards
from tillwise.plans.scoring import (
    CUSTOMER_TABLE,
    build_customer_table,
    publish_decisions_by_horizon,
    score_for_decisions,
    rescore_requested_customers,
    what_if,
)
from tillwise.queries import inputs
from tillwise.settings import ModelSettings, Settings
from tillwise.sources.outputs import write_csv, write_parquet
from tillwise.sources.storage import new_workspace_path
from tillwise.sources.tables import read_table


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact population thresholds that define the action segments."""
    return segments.segment_thresholds(
        _build_scored_customers(spark, data_dir)
    ).as_table(spark)


def approx_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment thresholds from approximate quantiles, with a relative rank error of at most 0.0001."""
    scored_df = with_scores(
        inputs.build_behaviour_features(spark, data_dir),
        inputs.model(spark, data_dir),
        restrict_to_decision_horizons(),
    )
    return segments.approx_segment_thresholds(scored_df).as_table(spark)


def action_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's action segment and the scores that determine it."""
    segmented_df = inputs.build_segmented_customers(spark, data_dir)
    return segmented_df.select(
        "customer_id",
        "clv_expected_90d",
        "inactivity_prob_90d",
        "p_alive",
        "action_segment",
    )


def next_best_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recommended action, priority, channel, cost and expected incremental value."""
    return inputs.build_recommendations(spark, data_dir).select(
        "customer_id",
        "action_segment",
        "nba_recommended_action",
        "nba_priority",
        "nba_channel",
        "nba_estimated_cost",
        "nba_expected_incremental_value",
        "nba_risk_level",
    )


def decisions_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's CLV, 90% interval, segment, action and channel at each of the four horizons."""
    model = inputs.model(spark, data_dir)
    prices = inputs.prices(spark, data_dir)
    folder = new_workspace_path(spark, "horizons")
    settings = Settings(models=ModelSettings(interval_level=0.90))
    return publish_decisions_by_horizon(
        inputs.build_behaviour_features(spark, data_dir),
        model,
        prices,
        folder,
        settings,
    ).select(
        "customer_id",
        "horizon_days",
        "clv_expected",
        "clv_lower",
        "clv_upper",
        "clv_uncertainty_spread",
        "nba_confidence",
        "action_segment",
        *actions.CONTACT_COLUMNS,
    )


def action_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-sentence explanation of each customer's recommendation."""
    return actions.with_reasons(
        inputs.build_segmented_customers(spark, data_dir)
    ).select("customer_id", "action_segment", "nba_reason")


def segment_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, description, action and offer for each of the eight segments."""
    return actions.segment_playbook(inputs.build_segmented_customers(spark, data_dir))


def segments_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segment size and value across the stored threshold configurations."""
    return segments.compare_segment_rules(
        _build_scored_customers(spark, data_dir),
        read_table(spark, data_dir, "run_settings"),
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each what-if request as a customer update, an insert or a rejection with its reason."""
    # Skip deduplication: the status depends only on which customers exist, which duplicates cannot affect.
    customers = compute_customer_behaviour(
        inputs.load_clean_with_duplicates(spark, data_dir), inputs.CUTOFF
    )
    validated_df = validate_requests(
        read_table(spark, data_dir, "score_requests"), customers
    )
    return validated_df.select("request_id", "customer_id", "status")


def score_requested_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each requested customer ID from a customer table saved as CSV."""
    folder = new_workspace_path(spark, "look-up")
    prices = inputs.prices(spark, data_dir)
    write_csv(_build_customer_table(spark, data_dir, prices), folder, CUSTOMER_TABLE)
    return rescore_requested_customers(
        *_read_requests_and_versions(spark, data_dir), prices, folder
    ).select(
        "customer_id",
        "found",
        "p_alive",
        "exp_purchases_90d",
        "clv_expected_90d",
        "inactivity_prob_90d",
        "action_segment",
        "nba_recommended_action",
        "nba_channel",
    )


def what_if_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the population with all what-if requests applied, and include each customer's previous segment."""
    folder = new_workspace_path(spark, "what-if")
    write_parquet(
        inputs.build_behaviour_features(spark, data_dir), folder, CUSTOMER_TABLE
    )
    return what_if(
        read_table(spark, data_dir, "score_requests"),
        inputs.model(spark, data_dir),
        folder,
    ).select(
        "customer_id",
        "row_status",
        "customer_tenure_days",
        "p_alive",
        "clv_expected_90d",
        "inactivity_prob_90d",
        "previous_segment",
        "action_segment",
        "nba_recommended_action",
        "nba_expected_incremental_value",
    )


def customer_score_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a score card per accepted what-if request, using thresholds computed with only that request applied."""
    folder = new_workspace_path(spark, "cards")
    prices = inputs.prices(spark, data_dir)
    write_parquet(
        _build_customer_table(spark, data_dir, prices), folder, CUSTOMER_TABLE
    )
    return publish_cards(
        *_read_requests_and_versions(spark, data_dir), prices, folder
    ).select(
        "request_id",
        "customer_id",
        "p_alive",
        "exp_purchases_90d",
        "exp_avg_monetary",
        "clv_expected_90d",
        *ModelSettings().bound_columns,
        "clv_uncertainty_spread",
        "nba_confidence",
        "inactivity_prob_90d",
        "inactivity_risk_tier",
        *segments.THRESHOLD_FIELDS,
        "action_segment",
        *actions.CONTACT_COLUMNS,
    )


def _build_customer_table(
    spark: SparkSession, data_dir: str, prices: dict[str, float]
) -> DataFrame:
    version = inputs.version(spark, data_dir)
    settings = Settings(models=restrict_to_decision_horizons())
    return build_customer_table(
        inputs.build_behaviour_features(spark, data_dir),
        version,
        inputs.CUTOFF,
        prices,
        settings,
    )


def _read_requests_and_versions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "score_requests"), read_table(
        spark, data_dir, "stored_models"
    )


def _build_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_for_decisions(
        inputs.build_behaviour_features(spark, data_dir), inputs.model(spark, data_dir)
    )
