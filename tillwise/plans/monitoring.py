"""Monitoring job: measure customer drift between the training cutoff and the monitoring date."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwise.functions.literals import local_table
from tillwise.models.value import ValueModel
from tillwise.operators import drift
from tillwise.operators.features import build_behaviour_snapshots, snapshot_at
from tillwise.operators.segments import with_action_segments
from tillwise.plans.scoring import score_for_decisions
from tillwise.session import run_concurrently
from tillwise.settings import DECISION_VALUE_COLUMN, Settings
from tillwise.sources.outputs import export_csv, write_report
from tillwise.sources.storage import materialise

MONITORING_REPORT = "monitoring_report"


class Populations(NamedTuple):
    """Customer snapshots at the training cutoff (`baseline`) and the monitoring date (`target`)."""

    baseline: DataFrame
    target: DataFrame


def build_scored_populations(
    transactions: DataFrame, model: ValueModel, settings: Settings = Settings()
) -> Populations:
    """Build both populations in a single pass over the transactions and score them with the same model."""
    dates = [settings.calendar.training_cutoff, settings.calendar.monitoring_date]
    scored = score_for_decisions(
        build_behaviour_snapshots(transactions, dates), model, settings
    )
    return Populations(*(snapshot_at(scored, date).drop("as_of") for date in dates))


def with_monitoring_segments(
    target: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Segment the scored target population using its own thresholds.

    The monitoring settings determine whether the scored or the assumed risk is used.
    """
    assumed_risk = (
        None
        if settings.monitoring.use_scored_risk
        else settings.monitoring.assumed_risk
    )
    return with_action_segments(
        target, settings.segments, assumed_risk, settings.models.value_column
    )


def build_segmented_populations(
    transactions: DataFrame, model: ValueModel, settings: Settings = Settings()
) -> Populations:
    """Return the populations from `build_scored_populations` with action segments added."""
    baseline, target = build_scored_populations(transactions, model, settings)
    return Populations(
        *run_concurrently(
            transactions.sparkSession,
            lambda: with_action_segments(
                baseline, settings.segments, value=settings.models.value_column
            ),
            lambda: with_monitoring_segments(target, settings),
        )
    )


def publish_transitions(populations: Populations, folder: str) -> DataFrame:
    """Export segment transitions as count and share matrices, and return them in long format."""
    transitions = materialise(drift.segment_transitions(*populations))
    for name, measure in (
        ("transition_counts", "customers"),
        ("transition_shares", "row_share"),
    ):
        export_csv(
            drift.build_transition_matrix(transitions, measure),
            folder,
            name,
            ["baseline_segment"],
        )
    return transitions


def publish_monitoring_report(
    populations: Populations, folder: str, value_column: str = DECISION_VALUE_COLUMN
) -> DataFrame:
    """Publish the monitoring report for two segmented populations and return summary metrics read back from it."""
    spark = populations.baseline.sparkSession
    measures = (*drift.MONITORED_FEATURES, value_column, drift.MONITORED_RISK)
    drift_table, *population_sizes = run_concurrently(
        spark,
        lambda: materialise(drift.build_drift_table(*populations, measures)),
        *(df.count for df in populations),
    )
    sections = {
        "populations": local_table(
            spark,
            [population_sizes],
            "baseline_customers bigint, target_customers bigint",
        ),
        "health": drift.assess_overall_health(drift_table),
        "drift": drift_table,
        "segment_shares": drift.segment_share_drift(*populations),
        "transitions": drift.segment_transitions(*populations),
    }
    return write_report(sections, folder, MONITORING_REPORT).selectExpr(
        *(
            f"{name}[0].{column} as {column}"
            for name in ("populations", "health")
            for column in sections[name].columns
        ),
        "get(transitions.agreement_rate, 0) as agreement_rate",
        "array_max(transform(segment_shares.drift_pct_points, points -> abs(points))) as largest_share_drift",
    )
