from datetime import datetime

import pytest

from tests.support import assert_same_rows, collect_by_key, collect_column, customers
from tillwise.functions.literals import local_table
from tillwise.operators import segments, views
from tillwise.operators.actions import with_actions, with_channels, with_reasons
from tillwise.operators.requests import apply_requests, validate_requests
from tillwise.sources.tables import SCHEMAS

SCORES = {"clv_expected_90d": 50.0, "inactivity_prob_90d": 0.2, "p_alive": 0.9}
THRESHOLDS = segments.Thresholds(
    customers=0, low_clv=10.0, high_clv=100.0, median_revenue=150.0
)

BOUNDARY_CASES = [
    (
        {"customer_tenure_days": 60.0, "frequency": 1, "clv_expected_90d": 900.0},
        segments.NEW,
    ),
    ({"clv_expected_90d": 100.0, "p_alive": 0.5}, segments.CHAMPIONS),
    ({"clv_expected_90d": 100.0, "inactivity_prob_90d": 0.6}, segments.AT_RISK),
    ({"clv_expected_90d": 100.0, "p_alive": 0.4999}, segments.AT_RISK),
    ({"clv_expected_90d": 10.0}, segments.GROWING),
    ({"inactivity_prob_90d": 0.35}, segments.LOYAL),
    (
        {"inactivity_prob_90d": 0.6, "days_since_last_purchase": 300.0},
        segments.REACTIVATION,
    ),
    ({"clv_expected_90d": 9.99, "p_alive": 0.3499}, segments.REACTIVATION),
    ({"clv_expected_90d": 9.99, "p_alive": 0.35}, segments.LOW_VALUE_ACTIVE),
    (
        {"inactivity_prob_90d": 0.6, "days_since_last_purchase": 300.01},
        segments.DORMANT,
    ),
    ({"frequency": 0}, segments.DORMANT),
]


def test_segment_rules_at_boundary_values(spark):
    scored_df = customers(
        spark, *(overrides for overrides, _ in BOUNDARY_CASES), **SCORES
    )
    segmented_df = scored_df.withColumn("segment", segments.action_segment(THRESHOLDS))
    assert collect_column(segmented_df, "segment", "customer_id") == [
        segment for _, segment in BOUNDARY_CASES
    ]


@pytest.mark.parametrize(
    ("prices", "cheap_channel"), [({"push": 0.02, "sms": 0.2}, "push"), ({}, "email")]
)
def test_channel_selection_depends_on_clv_and_channel_prices(
    spark, prices, cheap_channel
):
    cases = [
        (segments.CHAMPIONS, 500.0),
        (segments.CHAMPIONS, 500.01),
        (segments.AT_RISK, 300.01),
        (segments.LOW_VALUE_ACTIVE, 1.0),
    ]
    routed_df = with_channels(
        customers(
            spark,
            *(
                {"action_segment": segment, "clv_expected_90d": clv}
                for segment, clv in cases
            )
        ),
        prices,
    )
    expected_channels = ["email", "direct_mail", "sms", cheap_channel]
    assert collect_column(routed_df, "nba_channel", "customer_id") == expected_channels
    assert collect_column(routed_df, "nba_estimated_cost", "customer_id") == [
        prices.get(channel, 0.05) for channel in expected_channels
    ]


def test_reasons_round_ties_to_even(spark):
    cases = [
        {"action_segment": segment}
        for segment in (segments.CHAMPIONS, segments.AT_RISK, segments.NEW)
    ]
    scores = {
        "clv_expected_90d": 12345.5,
        "inactivity_prob_90d": 0.6125,
        "p_alive": 0.985,
        "customer_tenure_days": 12.5,
    }
    champion_reason, at_risk_reason, new_reason = collect_column(
        with_reasons(customers(spark, *cases, **scores)), "nba_reason", "customer_id"
    )
    assert "(£12345.50)" in champion_reason
    assert "P_Alive=0.98)" in champion_reason
    assert "Inactivity=61.2%" in at_risk_reason
    assert "Tenure=12d" in new_reason


def test_queue_sorts_priorities_alphabetically_unless_by_urgency_is_set(spark):
    cases = [
        {"action_segment": segment}
        for segment in (segments.GROWING, segments.DORMANT, segments.AT_RISK)
    ]
    actions_df = with_actions(customers(spark, *cases, **SCORES))

    def collect_priorities(config):
        return collect_column(
            views.action_queue(actions_df, config), "nba_priority", "queue_position"
        )

    assert collect_priorities(views.QueueConfig()) == ["HIGH", "LOW", "MEDIUM"]
    assert collect_priorities(views.QueueConfig(length=2, by_urgency=True)) == [
        "HIGH",
        "MEDIUM",
    ]
    assert collect_priorities(views.QueueConfig(actions=[])) == []


def test_search_matches_literal_text_and_ignores_ascii_case_only(spark):
    customers_df = customers(
        spark,
        *({"customer_id": customer_id} for customer_id in ("TR-1.0", "tr-100", "KÜ 7"))
    )
    searches = {
        search_no: views.CustomerFilter(id_contains=text)
        for search_no, text in enumerate([" Tr-1.", "kü", "kÜ"], 1)
    }
    matches_df = views.search_customers(customers_df, searches).select(
        "search_no", "customer_id"
    )
    assert sorted(matches_df.collect()) == [(1, "TR-1.0"), (3, "KÜ 7")]


def test_apply_requests_upserts_latest_valid_request_and_is_idempotent(spark):
    earlier_ts = datetime(2011, 1, 1)
    later_ts = datetime(2011, 1, 2)
    rows = [
        (9, earlier_ts, "c0000", 7, None, None, None, None, None, None),
        (1, later_ts, "c0000", None, None, None, 50.0, None, None, None),
        (2, later_ts, "c0000", None, None, None, 400.0, None, None, None),
        (3, later_ts, "c0000", 501, None, None, None, None, None, None),
        (4, later_ts, "fresh", 1, 30.0, 10.0, 5.0, 1.0, 1.0, 2.0),
    ]
    customers_df = customers(spark, {"monetary_value": 0.0}, {"monetary_value": 0.0})
    validated_df = validate_requests(
        local_table(spark, rows * 2, SCHEMAS["score_requests"]), customers_df
    )
    upserted_df = apply_requests(customers_df, validated_df)
    assert {
        customer_id: tuple(row)[1:]
        for customer_id, row in collect_by_key(upserted_df, "customer_id").items()
    } == {
        "c0000": (2, 100.0, 401.0, 400.0, 0.01, 50.0, 150.0, "update"),
        "c0001": (2, 100.0, 120.0, 20.0, 0.0, 50.0, 150.0, "none"),
        "fresh": (1, 30.0, 30.0, 5.0, 1.0, 1.0, 2.0, "insert"),
    }
    assert_same_rows(
        apply_requests(upserted_df, validated_df).collect(), upserted_df.collect()
    )
