"""Next-best-action playbook: the recommended action, channel and reason for each segment."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, format_string, greatest, lit, when

from tillwise.functions.literals import first_match, local_table, map_lookup
from tillwise.functions.numeric import round_half_even
from tillwise.operators import segments
from tillwise.settings import DECISION_VALUE_COLUMN, SegmentRules

DEFAULT_CHANNEL = "email"

# Fallback cost per contact for channels missing from the price list.
DEFAULT_CONTACT_COST = 0.05

# Below this `p_alive`, a customer's risk level is HIGH regardless of their inactivity risk.
LOW_P_ALIVE_THRESHOLD = 0.40

# The recommended action with its channel, cost and expected incremental value.
CONTACT_COLUMNS = (
    "nba_recommended_action",
    "nba_channel",
    "nba_estimated_cost",
    "nba_expected_incremental_value",
)


@dataclass(frozen=True)
class SegmentTreatment:
    """Marketing treatment for a segment. `uplift` is the expected fractional increase in customer value.

    `channel` is used for customers whose value exceeds `channel_above`. If no threshold is set, it is
    used for all customers, provided it is in the price list. Otherwise the channel falls back to email.
    """

    description: str
    objective: str
    action: str
    priority: str
    uplift: float
    offer: str
    reason: str
    channel: str = DEFAULT_CHANNEL
    channel_above: float | None = None


# The marketing team's actions, offers and explanations. `reason` is a template filled with customer metrics.
SEGMENT_TREATMENTS = {
    segments.CHAMPIONS: SegmentTreatment(
        description="The most valuable customers, who still buy and show little sign of leaving.",
        objective="Keep them by making them feel recognised, without discounting.",
        action="LOYALTY_REWARD",
        priority="HIGH",
        uplift=0.08,
        offer="Exclusive VIP Catalog Preview & Handwritten Thank You",
        reason="Top-tier CLV (£{value:.2f}) with active engagement (P_Alive={alive:.2f}). Nurture brand advocacy.",
        channel="direct_mail",
        channel_above=500,
    ),
    segments.AT_RISK: SegmentTreatment(
        description="Customers of high expected value who are likely to go quiet.",
        objective="Give them a reason to order again before they are gone.",
        action="RETENTION",
        priority="HIGH",
        uplift=0.18,
        offer="15% Welcome-Back Voucher on orders over £75",
        reason="High future value (£{value:.2f}) at severe risk of lapse (Inactivity={risk_pct:.1f}%). "
        "Urgent intervention required.",
        channel="sms",
        channel_above=300,
    ),
    segments.GROWING: SegmentTreatment(
        description="Customers of middling value who have come back several times and are at low risk.",
        objective="Turn the habit into larger orders.",
        action="UPSELL",
        priority="MEDIUM",
        uplift=0.12,
        offer="Tiered Discount: Spend £60 Get £10 Off Next Basket",
        reason="Rising order cadence (frequency={frequency:.0f}) with healthy engagement. "
        "Promote larger basket sizes.",
    ),
    segments.LOYAL: SegmentTreatment(
        description="Repeat buyers of middling value whose risk is not high.",
        objective="Show them parts of the range that they do not buy yet.",
        action="CROSS_SELL",
        priority="MEDIUM",
        uplift=0.10,
        offer="Complementary Product Recommendation with Free Shipping",
        reason="Consistent repeat order history. Expand category exploration across the product catalog.",
    ),
    segments.NEW: SegmentTreatment(
        description="Customers in their first two months, with one repeat purchase at most.",
        objective="Get them to their next order.",
        action="LOW_COST_ENGAGEMENT",
        priority="MEDIUM",
        uplift=0.15,
        offer="Onboarding Welcome Series & 10% First Repeat Discount",
        reason="Recent acquisition (Tenure={tenure:.0f}d). Establish repeat purchase cadence.",
    ),
    segments.REACTIVATION: SegmentTreatment(
        description="Customers who once spent above the median and have lapsed, but not for long.",
        objective="Win them back while they still remember the shop.",
        action="REACTIVATION",
        priority="MEDIUM",
        uplift=0.10,
        offer="Comeback Gift: £10 Gift Card on Orders Over £50",
        reason="Substantial past revenue (£{revenue:.2f}) now dormant. Salvageable customer relationship.",
    ),
    segments.LOW_VALUE_ACTIVE: SegmentTreatment(
        description="Customers who are not at high risk but are expected to spend little.",
        objective="Stay in touch through the cheapest channel.",
        action="LOW_COST_ENGAGEMENT",
        priority="LOW",
        uplift=0.05,
        offer="Seasonal Trend Highlights & Promotional Clearance Alerts",
        reason="Active engagement with modest spend. Maintain brand presence with near-zero marginal cost.",
        channel="push",
    ),
    segments.DORMANT: SegmentTreatment(
        description="Everyone else, mostly customers who stopped buying and were never worth much.",
        objective="Spend no campaign budget on them.",
        action="NO_ACTION",
        priority="LOW",
        uplift=0.0,
        offer="None (Suppressed)",
        reason="Low expected return (£{value:.2f}) coupled with high dormancy. "
        "Paid acquisition or outreach is economically unviable.",
    ),
}


def collect_channel_prices(channel_costs: DataFrame) -> dict[str, float]:
    """Collect the cost per contact for the few channels used by the playbook."""
    channels = sorted(
        {
            DEFAULT_CHANNEL,
            *(treatment.channel for treatment in SEGMENT_TREATMENTS.values()),
        }
    )
    return dict(
        channel_costs.filter(col("channel").isin(channels))
        .select("channel", "cost_per_contact")
        .collect()
    )


def with_actions(
    segmented: DataFrame,
    rules: SegmentRules = SegmentRules(),
    value_col: str = DECISION_VALUE_COLUMN,
) -> DataFrame:
    """Add each segmented customer's action, priority, offer, risk level and expected incremental value."""
    return segmented.withColumns(_action_columns(rules, value_col))


def with_channels(
    segmented: DataFrame,
    prices: Mapping[str, float],
    value_col: str = DECISION_VALUE_COLUMN,
) -> DataFrame:
    """Add each segmented customer's contact channel and estimated contact cost."""
    return segmented.withColumns(_channel_columns(prices, value_col))


def with_reasons(
    segmented: DataFrame, value_col: str = DECISION_VALUE_COLUMN
) -> DataFrame:
    """Add `nba_reason` by formatting the segment's reason template with the customer's metrics."""
    return segmented.withColumn("nba_reason", _reason_column(value_col))


def recommendation_columns(
    prices: Mapping[str, float], rules: SegmentRules, value_col: str
) -> dict[str, Column]:
    """Return the combined column expressions of `with_actions`, `with_channels` and `with_reasons`."""
    return (
        _action_columns(rules, value_col)
        | _channel_columns(prices, value_col)
        | {"nba_reason": _reason_column(value_col)}
    )


def segment_playbook(segmented: DataFrame) -> DataFrame:
    """Return the size, description and default treatment of all eight segments, including empty ones."""
    treatments = local_table(
        segmented.sparkSession,
        [
            (name, t.action, t.priority, t.offer, t.description, t.objective)
            for name, t in SEGMENT_TREATMENTS.items()
        ],
        "action_segment string, default_action string, priority string, nba_offer string, "
        "description string, objective string",
    )
    segment_sizes = segmented.groupBy("action_segment").agg(
        count("*").alias("customers")
    )
    total_customers = greatest(F.sum("customers").over(Window.partitionBy()), lit(1))
    share_pct = (100 * col("customers") / total_customers).alias("share_pct")
    playbook = treatments.join(segment_sizes, "action_segment", "left").fillna(
        {"customers": 0}
    )
    return playbook.select(
        "action_segment", "customers", share_pct, *treatments.columns[1:]
    )


def _action_columns(rules: SegmentRules, value_col: str) -> dict[str, Column]:
    risk = col("inactivity_prob_90d")
    risk_levels = [
        (
            (risk >= rules.high_risk_inactivity_prob)
            | (col("p_alive") < LOW_P_ALIVE_THRESHOLD),
            "HIGH",
        ),
        (risk >= rules.medium_risk_inactivity_prob, "MEDIUM"),
    ]
    return {
        "nba_recommended_action": _map_by_segment(lambda treatment: treatment.action),
        "nba_priority": _map_by_segment(lambda treatment: treatment.priority),
        "nba_offer": _map_by_segment(lambda treatment: treatment.offer),
        "nba_risk_level": first_match(risk_levels, "LOW"),
        "nba_expected_incremental_value": round_half_even(
            col(value_col) * _map_by_segment(lambda treatment: treatment.uplift), 2
        ),
    }


def _channel_columns(prices: Mapping[str, float], value_col: str) -> dict[str, Column]:
    def resolve_channel(
        mapper: Callable[[str], str | float], treatment: SegmentTreatment
    ) -> Column | str | float:
        if treatment.channel_above is None:
            return mapper(
                treatment.channel if treatment.channel in prices else DEFAULT_CHANNEL
            )
        return when(
            col(value_col) > treatment.channel_above, mapper(treatment.channel)
        ).otherwise(mapper(DEFAULT_CHANNEL))

    return {
        "nba_channel": _map_by_segment(partial(resolve_channel, str)),
        "nba_estimated_cost": _map_by_segment(
            partial(
                resolve_channel, lambda name: prices.get(name, DEFAULT_CONTACT_COST)
            )
        ),
    }


def _reason_column(value_col: str) -> Column:
    metrics = {
        "value": col(value_col),
        "alive": col("p_alive"),
        "risk_pct": col("inactivity_prob_90d") * 100,
        "frequency": col("frequency"),
        "tenure": col("customer_tenure_days"),
        "revenue": col("total_revenue"),
    }

    def format_reason(treatment: SegmentTreatment) -> Column:
        parts = []
        for text, field_name, spec, _ in Formatter().parse(treatment.reason):
            parts.append(lit(text))
            if field_name:
                # Spark rounds half up when formatting, so apply half-even rounding first.
                parts.append(
                    format_string(
                        f"%{spec}",
                        round_half_even(metrics[field_name], int(spec.strip(".f"))),
                    )
                )
        return concat(*parts)

    return _map_by_segment(format_reason)


def _map_by_segment(
    selector: Callable[[SegmentTreatment], Column | str | float],
) -> Column:
    return map_lookup(
        col("action_segment"),
        {
            segment: selector(treatment)
            for segment, treatment in SEGMENT_TREATMENTS.items()
        },
    )
