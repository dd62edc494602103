"""Queries that monitor feature, score and segment drift after training."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.dates import month_starts
from tillwise.operators import drift, segments
from tillwise.operators.features import (
    build_behaviour_snapshots,
    compute_customer_behaviour,
    snapshot_at,
)
from tillwise.plans import monitoring
from tillwise.plans.scoring import score_for_decisions
from tillwise.queries import inputs
from tillwise.sources.storage import materialise, new_workspace_path


def monitoring_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment all customers as of the monitoring date, without retraining the model."""
    customers = compute_customer_behaviour(
        inputs.clean(spark, data_dir), inputs.CALENDAR.monitoring_date
    )
    segmented_df = monitoring.with_monitoring_segments(
        score_for_decisions(customers, inputs.model(spark, data_dir))
    )
    score_columns = (
        "p_alive",
        "clv_expected_90d",
        "inactivity_prob_90d",
        "action_segment",
    )
    return segmented_df.select("customer_id", *drift.MONITORED_FEATURES, *score_columns)


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job and return the report's summary metrics."""
    return monitoring.publish_monitoring_report(
        _build_segmented_populations(spark, data_dir),
        new_workspace_path(spark, "monitoring"),
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer segment transitions since training and export them as matrices."""
    return monitoring.publish_transitions(
        _build_segmented_populations(spark, data_dir),
        new_workspace_path(spark, "transitions"),
    )


def segment_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each segment's share of customers since training."""
    return drift.segment_share_drift(*_build_segmented_populations(spark, data_dir))


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both populations' histograms for the six monitored measures, binned by baseline deciles."""
    return drift.compute_drift_histograms(
        *_build_scored_populations(spark, data_dir), drift.MONITORED_MEASURES
    ).filter(col("bin_no") > 0)


def drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population stability index (PSI) and status of the six monitored measures, ranked worst first."""
    return drift.build_drift_table(*_build_scored_populations(spark, data_dir))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Wasserstein distance for each of the six monitored measures, in its original units."""
    return drift.compute_wasserstein_distances(
        *_build_scored_populations(spark, data_dir)
    )


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PSI of the four monitored features at the start of each month after training."""
    snapshot_dates = month_starts(inputs.CUTOFF, inputs.CALENDAR.monitoring_date)
    history = build_behaviour_snapshots(
        inputs.clean(spark, data_dir), [inputs.CUTOFF, *snapshot_dates]
    )
    snapshots = materialise(history.select("as_of", *drift.MONITORED_FEATURES))
    baseline = snapshot_at(snapshots, inputs.CUTOFF)
    psi_df = drift.compute_psi(
        drift.compute_drift_histograms(
            baseline, snapshots, drift.MONITORED_FEATURES, snapshot_dates
        )
    )
    return psi_df.select(
        col("as_of").cast("date").alias("snapshot_date"), *psi_df.columns[1:]
    )


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's CLV, inactivity risk and segment at the training, validation and monitoring dates."""
    snapshot_dates = astuple(inputs.CALENDAR)
    snapshots = build_behaviour_snapshots(inputs.clean(spark, data_dir), snapshot_dates)
    scored_df = score_for_decisions(snapshots, inputs.model(spark, data_dir))
    return segments.segment_history(scored_df, snapshot_dates).select(
        col("as_of").cast("date").alias("as_of_date"),
        "customer_id",
        "clv_expected_90d",
        "inactivity_prob_90d",
        "action_segment",
        "previous_segment",
    )


def _build_scored_populations(
    spark: SparkSession, data_dir: str
) -> monitoring.Populations:
    return monitoring.build_scored_populations(
        inputs.clean(spark, data_dir), inputs.model(spark, data_dir)
    )


def _build_segmented_populations(
    spark: SparkSession, data_dir: str
) -> monitoring.Populations:
    return monitoring.build_segmented_populations(
        inputs.clean(spark, data_dir), inputs.model(spark, data_dir)
    )
