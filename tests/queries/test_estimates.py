"""Test queries with estimated or loosely specified columns: exactly where possible, otherwise within bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import textbook
from tests.support import frame
from tillwise.operators.cohorts import approx_cohort_summary
from tillwise.operators.segments import THRESHOLD_FIELDS
from tillwise.operators.views import sample_customers
from tillwise.queries import (
    campaigns,
    cohorts,
    decisions,
    evaluation,
    features,
    scoring,
    views,
)

DECISION_RULES = ["segments", "actions", "channels"]


@pytest.fixture(scope="module", params=["small", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def intervals(spark, tables):
    return frame(scoring.clv_intervals(spark, tables.data_dir), "customer_id")


def rank_bounds(values, probability, rank_error):
    """Return the lower and upper bounds of an approximate quantile, given its relative rank error."""
    sorted_values, n = sorted(values), len(values)
    ranks = math.floor((probability - rank_error) * n), math.ceil(
        (probability + rank_error) * n + 1
    )
    return [sorted_values[min(max(rank, 1), n) - 1] for rank in ranks]


def assert_shared_columns_equal(actual, *expected_frames):
    for expected in expected_frames:
        shared_columns = actual.columns.intersection(expected.columns)
        assert not shared_columns.empty
        pd.testing.assert_frame_equal(
            actual[shared_columns], expected[shared_columns], check_exact=True
        )


def assert_quantiles(lower_bounds, upper_bounds, scores, shape, days, tail):
    rng = np.random.default_rng(9)
    for lower, upper, purchases, avg_spend in zip(
        lower_bounds,
        upper_bounds,
        scores[f"exp_purchases_{days}d"],
        scores.exp_avg_monetary,
        strict=True,
    ):
        samples = rng.poisson(min(purchases, 300), 20_000) * rng.gamma(
            shape, min(avg_spend, 20_000) / shape, 20_000
        )
        probabilities = np.array([tail, tail, 1 - tail, 1 - tail]) + [-0.015, 0.015] * 2
        limits = (
            np.quantile(samples, probabilities) * 1.01 ** (-days / 60)
            + [-0.005, 0.005] * 2
        )
        assert limits[0] <= lower <= limits[1] and limits[2] <= upper <= limits[3]


def test_clv_intervals(tables, intervals):
    scores = tables.frame("discounted_clv", "customer_id")
    capped_spend = scores.exp_avg_monetary.clip(upper=20_000)
    shape = np.clip(capped_spend.mean() ** 2 / capped_spend.var(ddof=0), 0.5, 20)
    assert_shared_columns_equal(intervals, scores)
    assert intervals.gamma_shape.tolist() == pytest.approx([shape] * len(scores))
    rng = np.random.default_rng(8)
    for row, purchases, avg_spend in zip(
        intervals.itertuples(), scores.exp_purchases_90d, capped_spend, strict=True
    ):
        samples = (
            rng.poisson(min(purchases, 300), 50_000)
            * rng.gamma(shape, avg_spend / shape, 50_000)
            * 1.01**-1.5
        )
        limits = np.quantile(samples, [0.09, 0.11, 0.89, 0.91]) + [-0.005, 0.005] * 2
        assert limits[0] <= row.clv_lower_80pct <= limits[1]
        assert limits[2] <= row.clv_upper_80pct <= limits[3]
        spread = row.clv_uncertainty_spread
        width = row.clv_upper_80pct - row.clv_lower_80pct
        assert spread == pytest.approx(width / (row.clv_expected_90d + 1), abs=6e-4)
        assert row.nba_confidence == (
            "HIGH" if spread < 1 else "MEDIUM" if spread < 2.5 else "LOW"
        )


def test_score_customers(spark, tables, intervals):
    sql_queries = [
        "rfm_scores",
        "alive_probability",
        "discounted_clv",
        "inactivity_risk",
        "next_best_action",
    ]
    scores = frame(scoring.score_customers(spark, tables.data_dir), "customer_id")
    assert_shared_columns_equal(
        scores, intervals, *(tables.frame(name, "customer_id") for name in sql_queries)
    )
    assert scores.notna().all(axis=None)


def test_interval_coverage(spark, tables, intervals):
    coverage = frame(evaluation.interval_coverage(spark, tables.data_dir), "actuals")
    outcomes = tables.frame("holdout_outcomes", "customer_id")
    for name, actual in (
        ("holdout", outcomes.holdout_revenue),
        ("90d", outcomes.revenue_90d),
    ):
        below_pct = 100 * (actual < intervals.clv_lower_80pct).mean()
        above_pct = 100 * (actual > intervals.clv_upper_80pct).mean()
        coverage_pct = 100 - below_pct - above_pct
        expected = [len(actual), coverage_pct, below_pct, above_pct, coverage_pct - 80]
        assert coverage.loc[name].tolist()[:5] == pytest.approx(expected, abs=0.0051)
        assert coverage.within_tolerance[name] == (abs(coverage_pct - 80) <= 5)


def test_evaluation_report(spark, tables, intervals):
    errors = tables.frame("holdout_benchmark", "predictor").query(
        "actuals == 'holdout'"
    )
    actual = tables.frame("holdout_outcomes", "customer_id").holdout_revenue
    assert evaluation.evaluation_report(spark, tables.data_dir).first().asDict() == {
        "customers": len(actual),
        **{f"{name}_mae": errors.mae[name] for name in ("clv", "run_rate", "rfm")},
        **{
            f"clv_{name}": errors[name]["clv"]
            for name in ("rmse", "spearman", "bias_pct")
        },
        "one_purchase_mae": tables.frame("sparse_history_errors", "history_depth").mae[
            1
        ],
        "brier_score": tables.frame("inactivity_calibration").brier_score[0],
        "agreement_rate": tables.frame("segment_transitions").agreement_rate[0],
        "coverage_pct": round(
            100
            * actual.between(
                intervals.clv_lower_80pct, intervals.clv_upper_80pct
            ).mean(),
            2,
        ),
    }


def test_clv_parameter_uncertainty_widens_every_interval(spark, tables):
    result = frame(
        scoring.clv_parameter_uncertainty(spark, tables.data_dir), "customer_id"
    )
    bounds = result[
        [
            "widened_clv_lower_80pct",
            "clv_lower_80pct",
            "clv_upper_80pct",
            "widened_clv_upper_80pct",
        ]
    ]
    assert result.index.equals(tables.frame("customer_features", "customer_id").index)
    assert (np.diff(bounds, prepend=0) >= 0).all()
    assert (result.widened_clv_upper_80pct > result.clv_upper_80pct)[
        result.clv_upper_80pct > 1
    ].all()


def test_clv_parameter_uncertainty_matches_bootstrap(spark, medium):
    result = frame(
        scoring.clv_parameter_uncertainty(spark, medium.data_dir), "customer_id"
    )
    customers = medium.frame("customer_features", "customer_id")
    subset = customers.iloc[::40]
    resamples = [
        customers.sample(frac=1, replace=True, random_state=seed) for seed in range(60)
    ]
    purchases = [
        textbook.purchase_forecasts(textbook.fit_purchase_model(sample), subset, 90)
        for sample in resamples
    ]
    avg_spend = [
        textbook.expected_baskets(textbook.fit_spend_model(sample), subset)
        for sample in resamples
    ]
    for name, estimates in (
        ("purchases_relative_error", purchases),
        ("basket_relative_error", avg_spend),
    ):
        assert result[name][subset.index].tolist() == pytest.approx(
            np.log(estimates).std(axis=0), rel=0.35, abs=1e-9
        )


def test_approx_segment_thresholds(spark, medium):
    scores = medium.frame("training_scores")
    count, *estimates = decisions.approx_segment_thresholds(
        spark, medium.data_dir
    ).first()
    assert count == len(scores)
    quantile_specs = [
        (scores.clv_expected_90d, 0.25),
        (scores.clv_expected_90d, 0.75),
        (scores.total_revenue, 0.5),
    ]
    for estimate, (values, probability) in zip(estimates, quantile_specs, strict=True):
        lower, upper = rank_bounds(values, probability, 0.001)
        assert lower <= estimate <= upper


def test_approx_rfm_scores(spark, medium):
    scores = frame(features.approx_rfm_scores(spark, medium.data_dir), "customer_id")
    assert_shared_columns_equal(
        scores, medium.frame("customer_features", "customer_id")
    )
    buckets_by_metric = {
        "days_since_last_purchase": 5 - scores.r_score,
        "frequency": scores.f_score - 1,
        "total_revenue": scores.m_score - 1,
    }
    for metric, buckets in buckets_by_metric.items():
        lower, upper = np.transpose(
            [rank_bounds(scores[metric], q, 0.005) for q in (0.2, 0.4, 0.6, 0.8)]
        )
        bucket_bounds = (
            np.searchsorted(bounds, scores[metric]) for bounds in (upper, lower)
        )
        assert buckets.between(*bucket_bounds).all()
        assert (buckets.groupby(scores[metric]).nunique() == 1).all()
    combined_scores = pd.concat([scores, medium.frame("rfm_scores")])
    assert (
        combined_scores.groupby(["r_score", "f_score", "m_score"]).rfm_segment.nunique()
        == 1
    ).all()


def test_approx_cohort_summary(spark, tables):
    summary = frame(
        cohorts.approx_cohort_summary(spark, tables.data_dir),
        ["cohort_month", "cohort_period"],
    )
    lines = tables.frame("clean_transactions")
    month_index = lines.transaction_date.dt.year * 12 + lines.transaction_date.dt.month
    cohort_month = lines.groupby("customer_id").invoice_month.transform("min")
    grouped = lines.groupby(
        [
            cohort_month,
            month_index - month_index.groupby(lines.customer_id).transform("min"),
        ]
    )
    assert summary.line_count.to_dict() == grouped.size().to_dict()
    assert summary.total_revenue.tolist() == pytest.approx(
        grouped.revenue.sum().tolist(), rel=1e-12
    )
    assert summary.active_customers.tolist() == grouped.customer_id.nunique().tolist()
    assert summary.total_orders.tolist() == pytest.approx(
        grouped.invoice_id.nunique().tolist(), rel=0.05
    )
    assert summary.unique_products.tolist() == pytest.approx(
        grouped.stock_code.nunique().tolist(), rel=0.05
    )
    cohort_sizes = summary.active_customers.groupby("cohort_month").transform("first")
    assert (
        summary.retention_rate.tolist()
        == (summary.active_customers / cohort_sizes).tolist()
    )


def test_large_sketches_are_accurate_and_independent_of_partitioning(spark):
    lines_df = spark.range(200_000).selectExpr(
        "string(id % 900) as customer_id",
        "string(id) as invoice_id",
        "string(id % 7001) as stock_code",
        "timestamp_ntz'2010-01-05' as transaction_date",
        "1d as revenue",
    )
    (row,) = {
        approx_cohort_summary(lines_df.repartition(num_partitions)).first()
        for num_partitions in (1, 5, 8)
    }
    assert (row.total_orders, row.unique_products) == pytest.approx(
        (200_000, 7_001), rel=0.03
    )


def test_value_risk_sample_returns_all_customers_of_small_population(spark, tables):
    sample = frame(views.value_risk_sample(spark, tables.data_dir), "customer_id")
    assert_shared_columns_equal(
        sample, tables.frame("training_segments", "customer_id")
    )


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    customers_df = spark.range(50_000).selectExpr("string(id) as customer_id")

    def sample_ids(df, seed=42):
        return sorted(
            int(row.customer_id) for row in sample_customers(df, seed=seed).collect()
        )

    assert (
        sample_ids(customers_df)
        == sample_ids(customers_df.repartition(5))
        != sample_ids(customers_df, seed=43)
    )
    assert (
        np.abs(
            np.array(sample_ids(customers_df)) / 50_000 - np.linspace(0, 1, 1_800)
        ).max()
        < 0.04
    )


def test_segment_playbook(spark, tables):
    playbook = frame(
        decisions.segment_playbook(spark, tables.data_dir), "action_segment"
    )
    actions_by_segment = tables.frame("next_best_action").groupby("action_segment")
    non_empty_segments = playbook[playbook.customers > 0]
    assert len(playbook) == 8
    assert non_empty_segments.customers.to_dict() == actions_by_segment.size().to_dict()
    assert playbook.share_pct.tolist() == pytest.approx(
        (100 * playbook.customers / playbook.customers.sum()).tolist()
    )
    assert (
        non_empty_segments.default_action.to_dict()
        == actions_by_segment.nba_recommended_action.first().to_dict()
    )
    assert (
        non_empty_segments.priority.to_dict()
        == actions_by_segment.nba_priority.first().to_dict()
    )
    assert playbook[["nba_offer", "description", "objective"]].nunique().tolist() == [
        8,
        8,
        8,
    ]


def test_campaign_ranges_bound_planned_net_value(spark, tables):
    ranges = frame(campaigns.campaign_ranges(spark, tables.data_dir), "scenario_id")
    plan = tables.frame("campaign_plan", "scenario_id")
    assert_shared_columns_equal(ranges, plan)
    bounds = ranges[["net_value_no_response", "net_value_full_response"]]
    assert plan.net_value.between(bounds.min(axis=1), bounds.max(axis=1)).all()


def test_decisions_by_horizon(spark, tables):
    decisions_df = decisions.decisions_by_horizon(spark, tables.data_dir)
    for days in (30, 90, 180, 365):
        actual = frame(decisions_df.where(f"horizon_days = {days}"), "customer_id")
        sql = f"SELECT * REPLACE (clv_expected_{days}d AS clv_expected_90d) FROM training_scores"
        expected = tables.applied(
            ["standard_bounds", *DECISION_RULES],
            sql,
            "training_scores",
            key="customer_id",
        )
        assert_shared_columns_equal(
            actual, expected.rename(columns={"clv_expected_90d": "clv_expected"})
        )
        capped_spend = expected.exp_avg_monetary.clip(upper=20_000)
        shape = np.clip(capped_spend.mean() ** 2 / capped_spend.var(ddof=0), 0.5, 20)
        assert_quantiles(
            actual.clv_lower, actual.clv_upper, expected, shape, days, tail=0.05
        )


def test_score_cards_use_per_request_population_thresholds(spark, tables):
    cards = frame(decisions.customer_score_cards(spark, tables.data_dir), "request_id")
    thresholds_sql = """
        SELECT r.* EXCLUDE (low_clv, high_clv, median_revenue), own.* FROM scored_requests AS r, LATERAL (
            SELECT round(quantile_cont(clv, 0.25), 8) AS low_clv, round(quantile_cont(clv, 0.75), 8) AS high_clv,
                   round(quantile_cont(revenue, 0.5), 8) AS median_revenue
            FROM (SELECT r.clv_expected_90d AS clv, r.total_revenue AS revenue UNION ALL
                  SELECT clv_expected_90d, total_revenue FROM training_scores WHERE customer_id <> r.customer_id)
        ) AS own"""
    expected = tables.applied(
        DECISION_RULES, thresholds_sql, "scored_requests", key="request_id"
    )
    assert_shared_columns_equal(
        cards.round(dict.fromkeys(THRESHOLD_FIELDS, 8)), expected
    )
    assert cards.high_clv.nunique() > 1
    assert_quantiles(
        cards.clv_lower_80pct,
        cards.clv_upper_80pct,
        expected,
        shape=4,
        days=90,
        tail=0.1,
    )
