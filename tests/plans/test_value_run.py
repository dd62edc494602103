import shutil
from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import (
    DuckDBReference,
    assert_same_rows,
    get_file_mtimes,
    frame,
    read_csv_file,
    read_json_file,
)
from tillwise.plans import value_run
from tillwise.plans.dashboard import Dashboard
from tillwise.plans.value_run import OUTPUTS, STAGE_TABLES, run_valuation
from tillwise.settings import (
    CleaningRules,
    ModelSettings,
    ReportSettings,
    SegmentRules,
    Settings,
)
from tillwise.sources.model_store import ModelStore
from tillwise.sources.outputs import COMPLETE_MARKER


@pytest.fixture(scope="module")
def as_fitted(small_dir, finished_run):
    """Return the DuckDB reference implementation, using the run's fitted model as `stored_models`."""
    return DuckDBReference(
        small_dir,
        stored_models=f"{finished_run}/models/stored_models.parquet/*.parquet",
    )


@pytest.mark.parametrize(
    ("table", "definition"),
    [
        ("clean_transactions", "clean_transactions"),
        ("cohort_summary", "cohort_summary"),
        ("customer_features", "customer_features"),
        ("customer_features", "rfm_scores"),
        ("customer_scores", "customer_features"),
        ("customer_scores", "discounted_clv"),
        ("customer_scores", "inactivity_risk"),
        ("customer_scores", "next_best_action"),
        ("customer_scores", "action_reasons"),
        ("models/model-1/kaplan_meier", "kaplan_meier"),
    ],
)
def test_tables_match_reference_sql(spark, finished_run, as_fitted, table, definition):
    stored_df = spark.read.parquet(f"{finished_run}/{table}.parquet").select(
        as_fitted.columns(definition)
    )
    assert_same_rows(stored_df.collect(), as_fitted.rows(definition))


@pytest.mark.parametrize(
    ("report", "section", "definition"),
    [
        ("audit_trail", "audit_steps", "audit_steps"),
        ("audit_trail", "validation_checks", "validation_checks"),
        ("cohort_stability", "stability", "cohort_stability"),
        ("evaluation_report", "benchmark", "holdout_benchmark"),
        ("evaluation_report", "calibration", "inactivity_calibration"),
        ("evaluation_report", "sparse_history", "sparse_history_errors"),
        ("evaluation_report", "stability", "segment_transitions"),
        ("monitoring_report", "drift", "drift_psi"),
        ("monitoring_report", "segment_shares", "segment_share_drift"),
    ],
)
def test_reports_match_reference_sql(
    finished_run, as_fitted, report, section, definition
):
    records = read_json_file(finished_run / f"{report}.json")[section]
    assert_same_rows(
        [tuple(record.values()) for record in records], as_fitted.rows(definition)
    )


def test_campaign_plan_is_exported(finished_run, as_fitted):
    exported_net_values = [
        float(row["net_value"])
        for row in read_csv_file(finished_run / "campaign_plan.csv")
    ]
    assert (
        exported_net_values
        == as_fitted.frame("campaign_plan", "scenario_id").net_value.tolist()
    )


def test_completed_run_is_reused_without_rewriting_outputs(spark, finished_run):
    assert all((finished_run / output / COMPLETE_MARKER).exists() for output in OUTPUTS)
    mtimes_before = get_file_mtimes(finished_run)
    assert run_valuation(spark, "nowhere", str(finished_run)).reused == set(
        STAGE_TABLES
    )
    assert get_file_mtimes(finished_run) == mtimes_before


def test_settings_propagate_to_all_stages(spark, small_dir, finished_run, tmp_path):
    lenient_rules = CleaningRules(
        drop_missing_customer_id=False,
        exclude_cancellations=False,
        min_quantity=-100,
        pseudonymise_customers=True,
    )
    model_settings = ModelSettings(
        horizon_days=(90, 180, 730), decision_days=180, interval_level=0.9
    )
    settings = Settings(
        cleaning=replace(lenient_rules, last_valid_date=datetime(2012, 5, 31)),
        models=replace(model_settings, count_open_gap=True, inactivity_days=(90,)),
        reports=ReportSettings(rfm_bands=10),
    )
    customers_pdf = frame(
        run_valuation(spark, small_dir, str(tmp_path), settings).customers,
        "customer_id",
    )
    assert customers_pdf.index.str.fullmatch(
        r"CUST_\d{6}"
    ).all() and not customers_pdf.isna().any(axis=None)
    assert (customers_pdf.clv_expected_730d >= customers_pdf.clv_expected_90d).all()
    assert customers_pdf.f_score.max() == 10
    assert list(read_csv_file(tmp_path / "retention_matrix.csv")[0])[-1] == "period_29"
    assert (customers_pdf.horizon_days == 180).all() and (
        customers_pdf.clv_lower_90pct <= customers_pdf.clv_upper_90pct
    ).all()
    assert customers_pdf.high_clv.iloc[0] == pytest.approx(
        customers_pdf.clv_expected_180d.quantile(0.75)
    )
    dashboard = Dashboard(spark, str(tmp_path))
    assert "clv_expected_180d" in {row.feature for row in dashboard.drift().collect()}
    assert {row.actuals for row in dashboard.coverage().collect()} == {
        "holdout",
        "180d",
    }
    top_customer_id = customers_pdf.clv_expected_180d.idxmax()
    assert (
        dashboard.rescore(top_customer_id).first().nba_reason
        == customers_pdf.nba_reason[top_customer_id]
    )
    scenario = next(
        row
        for row in read_csv_file(tmp_path / "campaign_plan.csv")
        if int(row["targeted_customers"])
    )
    segment_clv = customers_pdf[
        customers_pdf.action_segment == scenario["target_segment"]
    ].clv_expected_180d
    expected_avg_clv = segment_clv.nlargest(int(scenario["targeted_customers"])).mean()
    assert float(scenario["avg_target_customer_clv"]) == pytest.approx(
        expected_avg_clv, abs=0.006
    )
    default_fit_df, open_gap_fit_df = (
        ModelStore(spark, f"{run_dir}/models").evidence(1, "fit")
        for run_dir in (finished_run, tmp_path)
    )
    assert (
        open_gap_fit_df.first().inactivity_events
        > default_fit_df.first().inactivity_events
    )


def test_failed_run_resumes_without_raw_input(
    spark, small_dir, finished_run, tmp_path, monkeypatch
):
    run_dir = shutil.copytree(finished_run, tmp_path / "run")
    for table_name in ("channel_costs", "campaign_scenarios"):
        shutil.copyfile(
            f"{small_dir}/{table_name}.parquet", tmp_path / f"{table_name}.parquet"
        )

    def raise_disk_full(*_):
        raise OSError("disk full")

    # Changed settings trigger a rerun. It fails at a late stage, leaving a customer table segmented with those settings.
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(value_run, "with_outcomes", raise_disk_full)
        run_valuation(
            spark,
            str(tmp_path),
            str(run_dir),
            Settings(segments=SegmentRules(0.0, 0.1)),
        )

    resumed_run = run_valuation(spark, str(tmp_path), str(run_dir))
    assert resumed_run.reused == {"clean_transactions"}
    expected_df = spark.read.parquet(f"{finished_run}/customer_scores.parquet")
    assert resumed_run.customers.first().model_id == 3
    assert_same_rows(
        resumed_run.customers.drop("model_id").collect(),
        expected_df.drop("model_id").collect(),
    )
