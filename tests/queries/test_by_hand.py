"""Check query results against hand-computed values for a small transaction history."""

import math
from datetime import date, datetime

import pytest

from tests.awkward_tables import write_tables
from tests.queries.running import run_selected_queries
from tests.support import assert_same_rows
from tillwise.operators.segments import AT_RISK, CHAMPIONS, DORMANT, NEW, REACTIVATION

MARCH, JUNE, OCTOBER, NOVEMBER = (
    datetime(2010, *date_parts) for date_parts in ((3, 14), (6, 12), (10, 1), (11, 29))
)
JANUARY = datetime(2011, 1, 8)

# (customer, invoice, product, quantity, date), all with a unit price of £10. Each customer has one purchase
# date before the cutoff: 270, 180, 69 and 10 days earlier, respectively. Only c makes a repeat purchase.
# The last three rows are a duplicate, a cancellation and a purchase with a null customer ID.
LINES = [
    ("a", "1", "MUG", 1, MARCH),
    ("b", "2", "MUG", 10, JUNE),
    ("b", "2", "JUG", 10, JUNE),
    ("c", "3", "MUG", 30, OCTOBER),
    ("d", "4", "MUG", 2, NOVEMBER),
    ("c", "5", "MUG", 5, JANUARY),
    ("a", "1", "MUG", 1, MARCH),
    ("b", "C6", "MUG", -1, JUNE),
    (None, "7", "MUG", 5, JUNE),
]

# With a = 2 and r = b = 1, a one-time buyer with tenure T has 2 - 2 ln(1 + u) / u expected purchases in
# 90 days, where u = 90 / (alpha + T). Expected order value is 0.7 * observed order value + 0.3 * £100.
MODEL = (1, 1.0, 90.0, 2.0, 1.0, 4.0, 2.0, 15.0, 100.0, 900.0, 1.0)
PURCHASES = {"a": 0.215, "b": 0.274, "c": 0.415, "d": 0.574}
VALUES = {"a": 7.84, "b": 45.89, "c": 98.12, "d": 24.88}
SEGMENT_BY_CUSTOMER = {"a": DORMANT, "b": REACTIVATION, "c": CHAMPIONS, "d": NEW}
ACTIVE_RISK = round(1 - math.exp(-90 / 900), 4)

SETTINGS = [
    (1, True, True, True, 1, 50_000, 0.001, 50_000.0, 0.25, 0.75, 0.35, 0.6),
    (2, False, True, False, 1, 10, 0.001, 50_000.0, 0.25, 0.5, 0.35, 0.6),
]
CONTACTS = [
    ("X", customer_id, date(2011, 1, day), "sms", None, None, 0.1, responded, 0.25)
    for customer_id, day, responded in [
        ("c", 1, 1),
        ("c", 1, 1),
        ("c", 2, 0),
        ("c", 3, None),
        ("stranger", 1, 1),
    ]
]

# Query name -> (row filter or None for all rows, space-separated columns to compare, expected rows).
EXPECTED = {
    "raw_profile": (
        lambda row: row.column_name in ("quantity", "customer_id"),
        "column_name null_rows mean_value min_value p25 p50 p75 max_value",
        [
            ("quantity", 0, 7.0, -1.0, 1.0, 5.0, 10.0, 30.0),
            ("customer_id", 1, *[None] * 6),
        ],
    ),
    "customer_returns": (
        lambda row: row.customer_id in "ab",
        "customer_id line_count return_rate cancellation_rate",
        [("a", 1, 0.0, 0.0), ("b", 3, 1 / 3, 0.5)],
    ),
    "cleaning_by_settings": (
        None,
        "settings_id kept_rows unique_customers total_revenue",
        [(1, 6, 4, 580.0), (2, 7, 4, 340.0)],
    ),
    "order_rollup": (
        lambda row: row.customer_id in "ab",
        "invoice_id order_date order_revenue order_items order_unique_skus",
        [("1", MARCH, 10.0, 1, 1), ("2", JUNE, 200.0, 20, 2)],
    ),
    "temporal_split": (
        None,
        "split_name line_count customers revenue first_date last_date",
        [
            ("train", 5, 4, 530.0, MARCH, NOVEMBER),
            ("holdout", 1, 1, 50.0, JANUARY, JANUARY),
        ],
    ),
    "cohort_curves": (
        lambda row: row.cohort_period > 0,
        "chart cohort_month cohort_period chart_value",
        [
            ("heat", "2010-10", 3, 100.0),
            ("retention", "2010-10", 3, 100.0),
            ("revenue", "2010-10", 3, 350.0),
        ],
    ),
    "revenue_matrix": (
        None,
        "cohort_month period_0 period_3",
        [
            ("2010-03", 10.0, 0.0),
            ("2010-06", 200.0, 0.0),
            ("2010-10", 300.0, 50.0),
            ("2010-11", 20.0, 0.0),
        ],
    ),
    "repeat_progression": (
        lambda row: row.cohort_month >= "2010-10",
        "cohort_month cohort_period repeat_share",
        [("2010-10", 0, 0.0), ("2010-10", 3, 1.0), ("2010-11", 0, 0.0)],
    ),
    "survival_target_from_features": (
        None,
        "customer_id duration_days event_observed",
        [
            ("a", 270.0, True),
            ("b", 180.0, True),
            ("c", 69.0, False),
            ("d", 10.0, False),
        ],
    ),
    "expected_purchases": (
        None,
        "customer_id exp_purchases_90d",
        list(PURCHASES.items()),
    ),
    "segments_by_settings": (
        lambda row: row.total_clv_90d == VALUES["b"],
        "settings_id action_segment customers moved_in",
        [(1, REACTIVATION, 1, 0), (2, AT_RISK, 1, 1)],
    ),
    "segment_history": (
        lambda row: row.customer_id == "c",
        "inactivity_prob_90d previous_segment action_segment",
        [
            (ACTIVE_RISK, None, CHAMPIONS),
            (1.0, CHAMPIONS, REACTIVATION),
            (1.0, REACTIVATION, DORMANT),
        ],
    ),
    "monthly_drift": (
        lambda row: row.feature == "frequency"
        and row.snapshot_date <= date(2011, 2, 1),
        "snapshot_date target_customers outside_edges psi",
        [(date(2011, 1, 1), 4, 0, 0.0), (date(2011, 2, 1), 4, 1, 0.0)],
    ),
    "segment_share_drift": (
        lambda row: row.action_segment in (NEW, CHAMPIONS, DORMANT),
        "action_segment baseline_pct target_pct drift_pct_points",
        [
            (NEW, 25.0, 0.0, -25.0),
            (CHAMPIONS, 25.0, 25.0, 0.0),
            (DORMANT, 25.0, 50.0, 25.0),
        ],
    ),
    "stored_model_comparison": (
        None,
        "model_id predicted_total mae",
        [(1, 176.73, 31.6825)],
    ),
    "campaign_audience": (
        None,
        "scenario_id customer_id audience_rank clv_expected_90d",
        [(1, "c", 1, VALUES["c"])],
    ),
    "campaign_response_rates": (
        None,
        "action_segment contacts customers known_outcomes response_rate total_cost",
        [(CHAMPIONS, 3, 1, 2, 0.5, 0.75), ("Unassigned", 1, 1, 1, 1.0, 0.25)],
    ),
    "segment_profile": (
        None,
        "action_segment mean_clv_90d mean_risk total_revenue",
        list(
            zip(
                SEGMENT_BY_CUSTOMER.values(),
                VALUES.values(),
                [1.0, 1.0, *[ACTIVE_RISK] * 2],
                [10.0, 200.0, 300.0, 20.0],
            )
        ),
    ),
    "decision_summary": (
        None,
        "value_rank nba_recommended_action incremental_value net_value",
        [
            (1, "LOYALTY_REWARD", 7.85, 7.83),
            (2, "REACTIVATION", 4.59, 4.57),
            (3, "LOW_COST_ENGAGEMENT", 3.73, 3.71),
            (4, "NO_ACTION", 0.0, -0.02),
        ],
    ),
}


@pytest.fixture(scope="module")
def on_short_history(request, spark, tmp_path_factory):
    invoice_lines = [
        (
            line_id,
            "Year 2009-2010",
            invoice_id,
            stock_code,
            "",
            quantity,
            invoice_date,
            10.0,
            customer_id,
            "Norvask",
        )
        for line_id, (
            customer_id,
            invoice_id,
            stock_code,
            quantity,
            invoice_date,
        ) in enumerate(LINES)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("by-hand"),
        invoice_lines=invoice_lines,
        stored_models=[MODEL],
        run_settings=SETTINGS,
        campaign_contacts=CONTACTS,
        campaign_scenarios=[
            (1, CHAMPIONS, None, 5, *[None] * 5),
            (2, NEW, None, 0, *[None] * 5),
        ],
        channel_costs=[("email", 0.02)],
    )
    return run_selected_queries(request, spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_values(on_short_history, name):
    row_filter, columns, expected_rows = EXPECTED[name]
    rows = filter(row_filter, on_short_history[name].result().rows)
    assert_same_rows(
        [[row[column] for column in columns.split()] for row in rows], expected_rows
    )
