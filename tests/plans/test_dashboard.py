import shutil

import pytest

from tests.support import assert_same_rows, frame, read_csv_file
from tillwise.operators.actions import CONTACT_COLUMNS
from tillwise.operators.segments import DORMANT
from tillwise.plans.dashboard import VIEWS, Dashboard
from tillwise.sources.outputs import MissingTableError
from tillwise.sources.tables import read_table


@pytest.fixture(scope="module")
def dashboard(spark, finished_run):
    return Dashboard(spark, str(finished_run))


@pytest.fixture(scope="module")
def from_csv(spark, finished_run, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("csv") / "run"
    shutil.copytree(finished_run, run_dir, ignore=shutil.ignore_patterns("*.parquet"))
    return Dashboard(spark, str(run_dir))


@pytest.fixture(scope="module")
def customers(dashboard):
    return frame(dashboard.customers, "customer_id")


@pytest.mark.parametrize("view", VIEWS)
def test_view_returns_same_rows_from_parquet_and_csv(dashboard, from_csv, view):
    rows = getattr(dashboard, view)().collect()
    assert rows
    assert_same_rows(getattr(from_csv, view)().collect(), rows)


def test_segment_distribution(dashboard, customers):
    distribution_pdf = frame(dashboard.segment_distribution(), "action_segment")
    assert (
        distribution_pdf.share.to_dict()
        == customers.action_segment.value_counts(normalize=True).to_dict()
    )
    assert distribution_pdf.sort_values("size_rank").customers.is_monotonic_decreasing


def test_top_customers_returns_highest_clv_in_segment(dashboard, customers):
    top_clv = customers[customers.action_segment == DORMANT].clv_expected_90d.nlargest(
        3
    )
    assert [
        row.customer_id for row in dashboard.top_customers(DORMANT, 3).collect()
    ] == top_clv.index.tolist()


def test_customer_view_returns_latest_transactions(dashboard, customers, small):
    most_active_id = customers.total_orders.idxmax()
    transactions_pdf = small.frame("clean_transactions")
    latest_pdf = transactions_pdf[
        transactions_pdf.customer_id == most_active_id
    ].nlargest(30, ["transaction_date", "line_id"])
    assert (
        frame(dashboard.customer(most_active_id), "recency_rank").line_id.tolist()
        == latest_pdf.line_id.tolist()
    )


def test_rescore_matches_saved_scores_unless_features_are_overridden(
    dashboard, customers
):
    top_customer_id = customers.clv_expected_90d.idxmax()
    (unchanged_row,) = dashboard.rescore(top_customer_id).collect()
    for column in (
        "p_alive",
        "clv_expected_90d",
        "inactivity_prob_90d",
        "action_segment",
        *CONTACT_COLUMNS,
    ):
        assert unchanged_row[column] == customers.at[top_customer_id, column]
    assert (
        unchanged_row.clv_lower_80pct
        < unchanged_row.clv_expected_90d
        < unchanged_row.clv_upper_80pct
        and unchanged_row.nba_confidence
    )
    (lapsed_row,) = dashboard.rescore(
        top_customer_id, days_since_last_purchase=900
    ).collect()
    assert (
        lapsed_row.customer_tenure_days,
        lapsed_row.inactivity_prob_90d,
        lapsed_row.action_segment,
    ) == (901, 1, DORMANT)
    assert dashboard.rescore("nobody").isEmpty()


@pytest.mark.parametrize("edit", [{"frequency": 501}, {"loyalty": 1}])
def test_rescore_rejects_invalid_overrides(dashboard, edit):
    with pytest.raises(ValueError, match="allowed ranges"):
        dashboard.rescore("anybody", **edit)


def test_campaign_scenarios_match_exported_plan(
    spark, dashboard, small_dir, finished_run
):
    input_dfs = (
        read_table(spark, small_dir, table_name)
        for table_name in ("campaign_scenarios", "channel_costs")
    )
    plan_pdf = frame(dashboard.campaigns(*input_dfs), "scenario_id")
    exported_rows = read_csv_file(finished_run / "campaign_plan.csv")
    assert plan_pdf.net_value.tolist() == [
        float(row["net_value"]) for row in exported_rows
    ]
    assert (plan_pdf.break_even_response_rate.dropna() >= 0).all()


def test_cohort_curves_filter_by_cohort_and_period(dashboard):
    points = dashboard.cohort_curves(
        heat_periods=2, curve_cohorts=["2010-03"], revenue_periods=0
    ).collect()
    assert {row.cohort_month for row in points if row.chart == "retention"} == {
        "2010-03"
    }
    other_chart_periods = {
        (row.chart, row.cohort_period) for row in points if row.chart != "retention"
    }
    assert other_chart_periods == {("heat", 0), ("heat", 1), ("revenue", 0)}


def test_missing_report_error_includes_report_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="monitoring_report"):
        Dashboard(spark, str(tmp_path)).drift()
