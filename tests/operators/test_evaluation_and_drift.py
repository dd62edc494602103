import math

import pytest
from pyspark.sql.functions import col

from tests.support import collect_by_key, customers, table
from tillwise.operators import drift, evaluation
from tillwise.operators.segments import DORMANT, LOYAL, NEW


def test_calibration_bin_boundaries(spark):
    probabilities = [0.0, 0.2, 0.4, 0.6, 0.6001, 0.8, 1.0]
    predictions_df = table(
        spark, ({"inactivity_prob_90d": p, "inactive_90d": True} for p in probabilities)
    )
    bins = collect_by_key(evaluation.calibration(predictions_df), "bin_label")
    assert [bins[label].customers for label in sorted(bins)] == [1, 1, 2, 1, 2]
    assert {row.brier_score for row in bins.values()} == {
        round(sum((1 - p) ** 2 for p in probabilities) / 7, 4)
    }


def test_interval_coverage_bounds_and_tolerance_are_inclusive(spark):
    bounds = {"clv_lower_80pct": 0.0, "clv_upper_80pct": 10.0}
    df = table(
        spark, (bounds | {"revenue": revenue} for revenue in (0.0, 5.0, 10.0, 10.0001))
    )
    assert evaluation.interval_coverage(df, {"all": "revenue"}).collect() == [
        ("all", 4, 75.0, 0.0, 25.0, -5.0, True)
    ]


def test_benchmark_matches_hand_computed_metrics(spark):
    df = customers(
        spark,
        *(
            {"y": actual, "good": predicted}
            for actual, predicted in [(0.0, 1.0), (0.0, 2.0), (9.0, 6.0)]
        ),
        flat=3.0
    )
    results = collect_by_key(
        evaluation.benchmark(df, {"good": "good", "flat": "flat"}, {"later": "y"}),
        "predictor",
    )
    assert results["good"][2:] == (2.0, 2.16, 2.75, 0.866, 9.0, 9.0, 0.0)
    assert results["flat"].spearman is None


def test_identical_distributions_have_no_drift(spark):
    df = spark.range(500).select((col("id") % 37).alias("x"))
    assert drift.build_drift_table(df, df, ["x"]).collect() == [("x", 0.0, "STABLE", 1)]
    assert (
        drift.compute_wasserstein_distances(df, df.union(df), ["x"]).first().distance
        == 0.0
    )


def test_psi_denominator_includes_values_outside_bin_edges(spark):
    baseline_df, target_df = (
        table(spark, ({"x": x} for x in values))
        for values in ([0, 1, 2, 3], [0, 0, 3, 99])
    )
    (psi_row,) = drift.compute_psi(
        drift.compute_drift_histograms(baseline_df, target_df, ["x"], bins=2)
    ).collect()
    target_shares = [share / 0.7502 for share in (0.5001, 0.2501)]
    assert (psi_row.outside_edges, psi_row.psi) == (
        1,
        round(sum((t - 0.5) * math.log(t / 0.5) for t in target_shares), 4),
    )


def test_wasserstein_detects_variance_shift_with_equal_means(spark, many_partitions):
    low_variance_df = spark.range(-500, 501).toDF("x")
    high_variance_df = low_variance_df.select((col("x") * 3).alias("x"))
    for pair in (
        (low_variance_df, high_variance_df),
        (high_variance_df, low_variance_df),
    ):
        assert drift.compute_wasserstein_distances(
            *pair, ["x"]
        ).first().distance == pytest.approx(2 * 500 * 501 / 1001)


def test_segment_transitions_exclude_new_customers_and_pivot_to_matrix(spark):
    baseline_df, target_df = (
        customers(spark, *({"action_segment": segment} for segment in segment_names))
        for segment_names in (
            [NEW, NEW, NEW, LOYAL],
            [NEW, LOYAL, LOYAL, LOYAL, DORMANT],
        )
    )
    transitions_df = drift.segment_transitions(baseline_df, target_df)
    assert {
        (row.evaluated_customers, row.agreement_rate)
        for row in transitions_df.collect()
    } == {(4, 0.5)}
    shares = collect_by_key(
        drift.build_transition_matrix(transitions_df, "row_share"), "baseline_segment"
    )[NEW]
    assert (shares[NEW], shares[LOYAL], shares[DORMANT]) == (0.3333, 0.6667, 0.0)


@pytest.mark.parametrize(
    ("psi", "status"), [(0.0999, "HEALTHY"), (0.1, "WARNING"), (0.25, "ALERT")]
)
def test_overall_health_uses_max_psi_excluding_inactivity_risk(spark, psi, status):
    rows = [("inactivity_prob_90d", 3.0), ("frequency", psi)]
    drift_df = table(
        spark,
        (
            {"feature": feature, "psi": feature_psi, "status": "", "drift_rank": rank}
            for rank, (feature, feature_psi) in enumerate(rows)
        ),
    )
    health = drift.assess_overall_health(drift_df).first()
    assert (health.worst_feature, health.overall_status) == ("frequency", status)
