"""With no invoice lines, queries return empty or zero-valued results and only model fits raise an error."""

import pytest

from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.queries.running import run_selected_queries
from tillwise.models.newton import FitError
from tillwise.queries.catalogue import discover_queries

MODEL_FIT_QUERIES = {
    "clv_parameter_uncertainty",
    "customer_value_run",
    "penalty_validation",
    "purchase_model_fit",
    "rolling_backtest",
    "spend_model_fit",
    "train_models",
    "weibull_fit",
}

# Reports whose row count does not depend on the invoice lines.
FIXED_ROW_COUNTS = {
    "approx_segment_thresholds": 1,
    "audit_metrics": 1,
    "audit_steps": 7,
    "campaign_plan": 80,
    "campaign_ranges": 80,
    "cleaning_by_settings": 5,
    "cohort_stability": 1,
    "drift_psi": 6,
    "drift_triggered_retrain": 1,
    "drift_wasserstein": 6,
    "evaluation_report": 1,
    "executive_kpis": 1,
    "holdout_benchmark": 6,
    "interval_coverage": 2,
    "monitoring_report": 1,
    "monthly_drift": 48,
    "raw_profile": 8,
    "response_model_fit": 1,
    "segment_playbook": 8,
    "segment_thresholds": 1,
    "spend_independence_check": 1,
    "stored_model_comparison": 2,
    "survival_curve": 100,
    "temporal_split": 2,
    "validation_checks": 8,
}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    config_tables = (
        "campaign_scenarios",
        "channel_costs",
        "stored_models",
        "run_settings",
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: generate_edge_case_rows()[name] for name in config_tables}
    )
    return run_selected_queries(request, spark, data_dir)


@pytest.mark.parametrize(
    "name",
    sorted(discover_queries().keys() - MODEL_FIT_QUERIES - {"load_yearly_sheets"}),
)
def test_query_handles_empty_input(on_empty_tables, name):
    assert len(on_empty_tables[name].result().rows) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", sorted(MODEL_FIT_QUERIES))
def test_model_fit_raises_descriptive_error_on_empty_input(on_empty_tables, name):
    with pytest.raises(FitError, match="customer"):
        on_empty_tables[name].result()
