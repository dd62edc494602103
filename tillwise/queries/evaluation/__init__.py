"""Queries that evaluate forecasts against actual customer outcomes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import backtests
from tillwise.models.intervals import with_intervals
from tillwise.models.value import restrict_to_decision_horizons, with_scores
from tillwise.operators import evaluation
from tillwise.operators.rfm import with_rfm_scores
from tillwise.operators.split import filter_up_to_cutoff
from tillwise.plans.evaluation import (
    benchmark_against_baselines,
    publish_evaluation_report,
)
from tillwise.plans.monitoring import build_segmented_populations
from tillwise.queries import inputs
from tillwise.settings import DECISION_DAYS
from tillwise.sources.storage import materialise, new_workspace_path
from tillwise.sources.tables import read_table

BACKTEST_FOLDS = 4


def holdout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training customer's holdout revenue and 90-day inactivity flag."""
    customers = (
        filter_up_to_cutoff(
            inputs.load_clean_with_duplicates(spark, data_dir), inputs.CUTOFF
        )
        .select("customer_id")
        .distinct()
    )
    return evaluation.with_outcomes(
        customers, inputs.clean(spark, data_dir), inputs.CUTOFF
    )


def holdout_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the CLV forecast and both baselines against actual holdout revenue."""
    return benchmark_against_baselines(
        with_rfm_scores(materialise(_build_scores_with_outcomes(spark, data_dir)))
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often actual revenue falls within, below or above the 80% prediction intervals."""
    return evaluation.interval_coverage(
        with_intervals(materialise(_build_scores_with_outcomes(spark, data_dir)))
    )


def inactivity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed 90-day inactivity and compute the Brier score."""
    return evaluation.calibration(_build_scores_with_outcomes(spark, data_dir))


def sparse_history_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast error grouped by historical purchase count."""
    return evaluation.sparse_history_errors(
        _build_scores_with_outcomes(spark, data_dir)
    )


def stored_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model version's error metrics for the 90 days after the cutoff."""
    versions = read_table(spark, data_dir, "stored_models")
    return backtests.compare_stored_models(
        _build_behaviour_with_outcomes(spark, data_dir), versions
    )


def penalty_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase model's error on the validation window for each candidate penalizer."""
    return backtests.validate_penalizers(
        inputs.load_clean_with_duplicates(spark, data_dir)
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the value models every 90 days from the training cutoff and evaluate each fit on the next 90 days."""
    cutoffs = [
        inputs.CUTOFF + timedelta(days=DECISION_DAYS * fold)
        for fold in range(BACKTEST_FOLDS)
    ]
    return backtests.rolling_backtest(inputs.load_receipts(spark, data_dir), cutoffs)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job on the current model and return the report's summary metrics."""
    folder = new_workspace_path(spark, "evaluation")
    receipts = inputs.load_receipts(spark, data_dir)
    baseline_customers, monitoring_customers = build_segmented_populations(
        receipts, inputs.model(spark, data_dir)
    )
    forecasts = with_intervals(with_rfm_scores(baseline_customers))
    evaluation_df = materialise(
        evaluation.with_outcomes(forecasts, receipts, inputs.CUTOFF)
    )
    return publish_evaluation_report(evaluation_df, monitoring_customers, folder)


def _build_behaviour_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.with_outcomes(
        inputs.build_behaviour_features(spark, data_dir),
        inputs.clean(spark, data_dir),
        inputs.CUTOFF,
    )


def _build_scores_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_scores(
        _build_behaviour_with_outcomes(spark, data_dir),
        inputs.model(spark, data_dir),
        restrict_to_decision_horizons(),
    )
