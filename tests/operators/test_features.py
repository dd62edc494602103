from datetime import datetime, timedelta

import pytest

from tests.support import (
    CUTOFF,
    assert_same_rows,
    collect_by_key,
    collect_column,
    customers,
    days_before_cutoff,
    purchases,
)
from tillwise.operators import cohorts
from tillwise.operators.features import (
    BEHAVIOUR_COLUMNS,
    build_behaviour_snapshots,
    compute_customer_behaviour,
    customer_features,
    snapshot_at,
    compute_features_with_lineage,
)
from tillwise.operators.rfm import with_rfm_scores
from tillwise.operators.split import (
    DataLeakageError,
    check_no_feature_leakage,
    check_no_split_leakage,
)


@pytest.fixture
def history(spark):
    return purchases(
        spark,
        {"invoice": "A", "invoicedate": days_before_cutoff(59.75), "price": 10.0},
        {"invoice": "B", "invoicedate": days_before_cutoff(59.5), "price": 20.0},
        {
            "invoice": "B",
            "invoicedate": days_before_cutoff(40),
            "price": 1.0,
            "stockcode": "JAR",
        },
        {"invoice": "D", "invoicedate": CUTOFF, "price": 0.125},
        {"invoice": "E", "invoicedate": CUTOFF, "price": 0.125, "country": "Hjarne"},
        {
            "invoice": "E",
            "invoicedate": CUTOFF + timedelta(minutes=1),
            "price": 500.0,
            "stockcode": "LATE",
        },
        {"customer_id": "2", "invoicedate": CUTOFF + timedelta(days=3)},
    )


def test_customer_features_match_hand_computed_values(history):
    (row,) = customer_features(history, CUTOFF).collect()
    assert row.asDict() == {
        "customer_id": "1",
        "first_purchase_date": days_before_cutoff(59.75),
        "last_purchase_date": CUTOFF,
        "customer_tenure_days": 59.75,
        "recency_days": 59.75,
        "days_since_last_purchase": 0.0,
        "frequency": 1,
        "total_orders": 4,
        "monetary_value": 0.12,
        "total_revenue": 31.25,
        "average_order_value": 7.81,
        "cohort_month": "2010-10",
        "country": "Hjarne",
        "unique_products": 2,
        "active_months": 2,
        "purchase_frequency": 2.008,
    }


def test_cutoff_defaults_to_latest_transaction_date(history):
    features = collect_by_key(customer_features(history), "customer_id")
    assert (
        features["1"].days_since_last_purchase,
        features["2"].customer_tenure_days,
    ) == (3.0, 1.0)


def test_each_snapshot_matches_behaviour_computed_at_its_cutoff(history):
    cutoffs = [
        CUTOFF + timedelta(days=9),
        days_before_cutoff(50),
        CUTOFF,
        days_before_cutoff(200),
    ]
    snapshots_df = build_behaviour_snapshots(history, cutoffs)
    for cutoff in cutoffs:
        snapshot_df = snapshot_at(snapshots_df, cutoff).select(
            "customer_id", *BEHAVIOUR_COLUMNS
        )
        assert_same_rows(
            snapshot_df.collect(), compute_customer_behaviour(history, cutoff).collect()
        )


def test_detects_split_and_feature_leakage(history):
    with pytest.raises(DataLeakageError, match="training lines"):
        check_no_split_leakage(history, history.limit(0), CUTOFF)
    with pytest.raises(DataLeakageError, match="holdout lines"):
        check_no_split_leakage(history.limit(0), history, CUTOFF)
    with pytest.raises(DataLeakageError, match="features"):
        check_no_feature_leakage(
            compute_features_with_lineage(history, CUTOFF + timedelta(days=900)), CUTOFF
        )


def test_detects_leakage_from_order_spanning_cutoff(spark):
    order_df = purchases(
        spark,
        {"invoicedate": days_before_cutoff(1)},
        {"invoicedate": days_before_cutoff(-1)},
    )
    check_no_feature_leakage(compute_features_with_lineage(order_df, CUTOFF), CUTOFF)
    with pytest.raises(DataLeakageError, match="features"):
        check_no_feature_leakage(
            compute_features_with_lineage(order_df, days_before_cutoff(-2)), CUTOFF
        )


def test_rfm_scores_frequency_by_rank_and_recency_by_quantile(spark):
    days_since_purchase = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 700.0]
    scored_df = with_rfm_scores(
        customers(
            spark, *({"days_since_last_purchase": days} for days in days_since_purchase)
        )
    )
    assert collect_column(scored_df, "r_score", "customer_id") == [5, 5, 4, 3, 2, 1, 1]
    assert collect_column(scored_df, "f_score", "customer_id") == [1, 1, 2, 3, 4, 5, 5]


def test_rfm_recency_falls_back_to_rank_on_duplicate_quantiles(spark):
    scored_df = with_rfm_scores(customers(spark, {}, {}, {}))
    assert collect_column(scored_df, "rfm_composite", "customer_id") == [
        "511",
        "333",
        "155",
    ]
    expected = ["Recent / New Customers", "Loyal Customers", "Can't Lose Them"]
    assert collect_column(scored_df, "rfm_segment", "customer_id") == expected


def test_rfm_handles_single_customer_and_custom_band_count(spark):
    assert with_rfm_scores(customers(spark, {})).first().rfm_composite == "333"
    deciles_df = with_rfm_scores(customers(spark, *[{}] * 11), bands=10)
    assert collect_column(deciles_df, "m_score", "customer_id") == [1, *range(1, 11)]


def test_cohorts_use_calendar_months_and_count_distinct_invoices(spark):
    sales = [
        ("1", "A", (2010, 1, 31)),
        ("2", "A", (2010, 1, 1)),
        ("3", "B", (2010, 1, 9)),
        ("1", "D", (2010, 2, 1)),
    ]
    sales += [("2", "E", (2010, 4, 30)), ("4", "F", (2010, 4, 2))]
    overrides = (
        {
            "customer_id": customer_id,
            "invoice": invoice_id,
            "invoicedate": datetime(*date_parts),
        }
        for customer_id, invoice_id, date_parts in sales
    )
    transactions_df = purchases(spark, *overrides)
    summary_df = cohorts.cohort_summary(transactions_df)
    assert collect_column(
        summary_df, "total_orders", ["cohort_month", "cohort_period"]
    ) == [2, 1, 1, 1]
    assert sorted(cohorts.retention_matrix(summary_df, periods=3).collect()) == [
        ("2010-01", 1.0, 0.3333, None, 0.3333),
        ("2010-04", 1.0, None, None, None),
    ]
    assert cohorts.cohort_stability(summary_df).first() == (
        2,
        2.0,
        1,
        3,
        0.3333,
        0.0,
        0.3333,
        0.3333,
    )
