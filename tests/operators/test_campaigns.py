from datetime import date, datetime, timedelta

from tests.support import customers, purchases
from tillwise.functions.literals import local_table
from tillwise.operators.campaigns import (
    campaign_plan,
    campaign_ranges,
    compute_scenario_audiences,
)
from tillwise.operators.followup import campaign_followup
from tillwise.sources.tables import SCHEMAS

SIZED_SCENARIOS_SCHEMA = (
    "scenario_id bigint, targeted_customers bigint, base_response_rate double, avg_incremental_aov double, "
    "discount_pct double, fixed_creative_cost double, cost_per_contact double"
)


def test_campaign_plan_matches_hand_computed_values(spark):
    segmented_df = customers(
        spark,
        *({"clv_expected_90d": float(n)} for n in range(1, 41)),
        action_segment="Dormant",
    )
    scenarios = [
        (1, "Dormant", None, 25, "sms", 0.1, 70.0, 0.15, 100.0),
        (2, "Dormant", *[None] * 7),
    ]
    audiences_df = compute_scenario_audiences(
        segmented_df,
        local_table(spark, scenarios, SCHEMAS["campaign_scenarios"]),
        local_table(spark, [("sms", 0.2)], SCHEMAS["channel_costs"]),
    )
    assert sorted(campaign_plan(audiences_df).collect()) == [
        (1, 40, 25, 28.0, 2, 140.0, 5.0, 21.0, 126.0, 14.0, 11.11),
        (2, 40, 40, 20.5, 5, 225.0, 2.0, 22.5, 274.5, -49.5, -18.03),
    ]


def test_profit_range_and_break_even_match_hand_computed_values(spark):
    rows = [
        (1, 100, 0.2, 50.0, 0.1, 250.0, 2.0),
        (2, 0, 0.2, 50.0, 0.1, 250.0, 2.0),
        (3, 10, 0.2, 50.0, 1.0, 0.0, 1.0),
    ]
    assert sorted(
        campaign_ranges(local_table(spark, rows, SIZED_SCENARIOS_SCHEMA)).collect()
    ) == [
        (1, 100, -450.0, 4_050.0, 0.1),
        (2, 0, -250.0, -250.0, None),
        (3, 10, -10.0, -10.0, None),
    ]


def test_followup_windows_are_start_exclusive_and_end_inclusive(spark):
    start = datetime(2010, 6, 1)
    sales = [
        ("a", -90, 1),
        ("a", -89.9, 2),
        ("a", 0, 4),
        ("a", 0.1, 8),
        ("a", 90, 16),
        ("a", 90.1, 32),
    ]
    sales += [("b", -100, 1), ("c", -1, 5), ("c", 3, 7), ("newcomer", 0.1, 9)]
    lines = (
        {
            "customer_id": customer_id,
            "invoicedate": start + timedelta(day),
            "quantity": quantity,
        }
        for customer_id, day, quantity in sales
    )
    contact_rows = [
        ("X", start.date(), customer_id)
        for customer_id in ("a", "a", "newcomer", "nobody")
    ] + [("Y", date(2010, 6, 2), "nobody")]
    contacts_df = local_table(
        spark,
        contact_rows,
        "campaign_id string, campaign_date date, customer_id string",
    )
    assert [
        row[2:]
        for row in sorted(
            campaign_followup(purchases(spark, *lines), contacts_df).collect()
        )
    ] == [
        (False, 2, 1, 50.0, 70.0, 10.0, True),
        (True, 1, 1, 60.0, 240.0, 180.0, True),
        (False, 4, 2, 260.0, 550.0, 72.5, False),
        (True, 0, 0, 0.0, 0.0, None, False),
    ]
