"""Evaluation job: assess forecasts, prediction intervals, risk scores and segments against the holdout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, struct

from tillwise.models.baselines import RfmBaseline, RunRateBaseline
from tillwise.operators.drift import segment_transitions
from tillwise.operators.evaluation import (
    benchmark,
    calibration,
    interval_coverage,
    sparse_history_errors,
)
from tillwise.session import run_concurrently
from tillwise.settings import ModelSettings
from tillwise.sources.outputs import write_report

EVALUATION_REPORT = "evaluation_report"


def benchmark_against_baselines(customers: DataFrame) -> DataFrame:
    """Fit the run-rate and RFM baselines on the training features and benchmark the CLV forecast against them.

    `customers` must be materialised and include scores, RFM segments and holdout outcomes.
    """
    run_rate, rfm = run_concurrently(
        customers.sparkSession,
        lambda: RunRateBaseline.fit(customers),
        lambda: RfmBaseline.fit(customers),
    )
    forecasts = customers.withColumns(
        {"run_rate_forecast": run_rate.forecast(), "rfm_forecast": rfm.forecast()}
    )
    return benchmark(
        forecasts,
        {
            "clv": "clv_expected_90d",
            "run_rate": "run_rate_forecast",
            "rfm": "rfm_forecast",
        },
    )


def publish_evaluation_report(
    customers: DataFrame,
    monitoring_segments: DataFrame,
    folder: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Publish the evaluation report and return summary metrics read back from it.

    `customers` has the same requirements as in `benchmark_against_baselines`, plus intervals and
    action segments. `monitoring_segments` holds the action segments at the monitoring date.
    Intervals are evaluated against revenue over their own horizon as well as the full holdout.
    """
    horizon = f"{settings.decision_days}d"
    actuals = {"holdout": "holdout_revenue", horizon: f"revenue_{horizon}"}
    sections = {
        "benchmark": benchmark_against_baselines(customers),
        "coverage": interval_coverage(customers, actuals, settings.interval_pct),
        "calibration": calibration(customers),
        "sparse_history": sparse_history_errors(customers),
        "stability": segment_transitions(customers, monitoring_segments),
    }
    coverage = _find_report_entry("coverage", actuals="holdout")
    clv, run_rate, rfm = (
        _find_report_entry("benchmark", actuals="holdout", predictor=name)
        for name in ("clv", "run_rate", "rfm")
    )
    summary_metrics = {
        "customers": coverage["customers"],
        "clv_mae": clv["mae"],
        "run_rate_mae": run_rate["mae"],
        "rfm_mae": rfm["mae"],
        "clv_rmse": clv["rmse"],
        "clv_spearman": clv["spearman"],
        "clv_bias_pct": clv["bias_pct"],
        "one_purchase_mae": _find_report_entry("sparse_history", history_depth=1)[
            "mae"
        ],
        "brier_score": _find_report_entry("calibration")["brier_score"],
        "agreement_rate": _find_report_entry("stability")["agreement_rate"],
        "coverage_pct": coverage["inside_pct"],
    }
    report = write_report(sections, folder, EVALUATION_REPORT)
    return report.select(
        *(metric.alias(name) for name, metric in summary_metrics.items())
    )


def _find_report_entry(section: str, **criteria: object) -> Column:
    """Return the first entry in a report section whose fields match `criteria`, or null if none does."""

    def matches_criteria(entry: Column) -> Column:
        return struct(*(entry[name] for name in criteria)) == struct(
            *map(lit, criteria.values())
        )

    return get(F.filter(section, matches_criteria) if criteria else section, 0)
