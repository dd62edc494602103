"""Campaign planning: audience selection, cost and revenue projections, and historical response rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from tillwise.functions.literals import local_table
from tillwise.functions.numeric import exact_sum, finite_or_null, round_half_even
from tillwise.operators.actions import DEFAULT_CHANNEL, DEFAULT_CONTACT_COST
from tillwise.operators.joins import map_variant_batches
from tillwise.operators.ordering import sort_into_slices, with_running_totals
from tillwise.settings import DECISION_VALUE_COLUMN

# Defaults for planning assumptions that a scenario does not specify.
DEFAULT_AUDIENCE_SIZE = 1_000
DEFAULT_ASSUMPTIONS = {
    "base_response_rate": 0.12,
    "avg_incremental_aov": 45.0,
    "discount_pct": 0.10,
    "fixed_creative_cost": 250.0,
}

SCENARIOS_PER_PASS = 10_000


def campaign_audience(
    segmented: DataFrame, scenarios: DataFrame, value_col: str = DECISION_VALUE_COLUMN
) -> DataFrame:
    """Select the highest-value customers in each scenario's target segment, up to its campaign size."""
    ranked = _rank_by_value(segmented, value_col)

    def select_audiences(batch: Sequence[Row]) -> DataFrame:
        targets = local_table(
            ranked.sparkSession,
            batch,
            "scenario_id bigint, action_segment string, reach bigint",
        )
        audiences = ranked.join(broadcast(targets), "action_segment").filter(
            "audience_rank <= reach"
        )
        return audiences.select(
            "scenario_id", "customer_id", "audience_rank", value_col
        )

    schema = f"scenario_id bigint, customer_id string, audience_rank bigint, {value_col} double"
    return map_variant_batches(
        scenarios.select("scenario_id", "target_segment", _max_audience_size()),
        SCENARIOS_PER_PASS,
        select_audiences,
        schema,
    )


def compute_scenario_audiences(
    segmented: DataFrame,
    scenarios: DataFrame,
    channel_costs: DataFrame,
    value_col: str = DECISION_VALUE_COLUMN,
) -> DataFrame:
    """Fill in scenario defaults and add the cost per contact, audience size and average audience CLV.

    An audience is the top N customers of its segment, so its total value is the running total at
    rank N. This avoids enumerating the members of each audience.
    """
    assumptions = {
        name: coalesce(finite_or_null(name), lit(default))
        for name, default in DEFAULT_ASSUMPTIONS.items()
    }
    segment_sizes = segmented.groupBy(
        col("action_segment").alias("target_segment")
    ).agg(count("*").alias("available_customers"))
    sized_scenarios = (
        scenarios.withColumns(
            {**assumptions, "channel": coalesce("channel", lit(DEFAULT_CHANNEL))}
        )
        .join(channel_costs, "channel", "left")
        .join(segment_sizes, "target_segment", "left")
        .fillna({"available_customers": 0, "cost_per_contact": DEFAULT_CONTACT_COST})
        .withColumn(
            "targeted_customers", least(_max_audience_size(), "available_customers")
        )
    )
    running_averages = _rank_by_value(segmented, value_col).select(
        col("action_segment").alias("target_segment"),
        col("audience_rank").alias("targeted_customers"),
        round_half_even(col("pence_so_far") / (100 * col("audience_rank")), 2).alias(
            "avg_target_customer_clv"
        ),
    )
    scenarios_with_clv = sized_scenarios.join(
        running_averages, ["target_segment", "targeted_customers"], "left"
    )
    return scenarios_with_clv.fillna({"avg_target_customer_clv": 0.0})


def campaign_plan(sized_scenarios: DataFrame) -> DataFrame:
    """Estimate responders, revenue, costs and ROI for each scenario from `compute_scenario_audiences`.

    Net value is a difference of large amounts, so amounts are computed as decimals and rounded last
    to avoid losing precision.
    """
    responders = round_half_even(
        col("targeted_customers") * col("base_response_rate"), 0
    ).try_cast("bigint")
    revenue = responders * col("avg_incremental_aov")
    gross_revenue = _round_significant_digits(revenue)
    channel_cost = _round_significant_digits(
        col("targeted_customers") * col("cost_per_contact")
    )
    discount_cost = _round_significant_digits(revenue * col("discount_pct"))
    total_cost = (
        _round_significant_digits(col("fixed_creative_cost"))
        + channel_cost
        + discount_cost
    )
    metrics = {
        "gross_revenue": gross_revenue,
        "channel_cost": channel_cost,
        "discount_cost": discount_cost,
        "total_cost": total_cost,
        "net_value": gross_revenue - total_cost,
        "roi_percent": 100
        * (gross_revenue - total_cost).cast("double")
        / greatest(total_cost.cast("double"), lit(1.0)),
    }
    return sized_scenarios.select(
        "scenario_id",
        "available_customers",
        "targeted_customers",
        "avg_target_customer_clv",
        responders.alias("expected_responders"),
        *(
            round_half_even(metric.cast("double"), 2).alias(name)
            for name, metric in metrics.items()
        ),
    )


def campaign_ranges(sized_scenarios: DataFrame) -> DataFrame:
    """Compute the net value range and break-even rate for each scenario from `compute_scenario_audiences`.

    Net value is evaluated at response rates of 0% and 100%. The break-even response rate is null
    when revenue after discounts at 100% response is not positive.
    """
    upfront_cost = col("fixed_creative_cost") + col("targeted_customers") * col(
        "cost_per_contact"
    )
    full_response_revenue = (
        col("targeted_customers")
        * col("avg_incremental_aov")
        * (1 - col("discount_pct"))
    )
    revenue_by_case = {
        "net_value_no_response": lit(0.0),
        "net_value_full_response": full_response_revenue,
    }
    return sized_scenarios.select(
        "scenario_id",
        "targeted_customers",
        *(
            round_half_even(
                (
                    _round_significant_digits(revenue)
                    - _round_significant_digits(upfront_cost)
                ).cast("double"),
                2,
            ).alias(name)
            for name, revenue in revenue_by_case.items()
        ),
        when(full_response_revenue > 0, upfront_cost / full_response_revenue).alias(
            "break_even_response_rate"
        ),
    )


def compute_response_rates(contacts: DataFrame, segmented: DataFrame) -> DataFrame:
    """Aggregate contacts, responses and cost from the deduplicated campaign log by segment and channel."""
    customer_totals = (
        contacts.distinct()
        .groupBy("customer_id", coalesce("channel", lit("unknown")).alias("channel"))
        .agg(
            count("*").alias("contacts"),
            count_if(col("responded").isin(0, 1)).alias("known_outcomes"),
            count_if(col("responded") == 1).alias("responders"),
            F.sum(finite_or_null("campaign_cost")).alias("cost"),
        )
    )
    return (
        customer_totals.join(
            segmented.select("customer_id", "action_segment"), "customer_id", "left"
        )
        .groupBy(
            coalesce("action_segment", lit("Unassigned")).alias("action_segment"),
            "channel",
        )
        .agg(
            F.sum("contacts").alias("contacts"),
            count("*").alias("customers"),
            F.sum("known_outcomes").alias("known_outcomes"),
            F.sum("responders").alias("responders"),
            try_divide(F.sum("responders"), F.sum("known_outcomes")).alias(
                "response_rate"
            ),
            exact_sum("cost", 10).alias("total_cost"),
        )
    )


def _rank_by_value(segmented: DataFrame, value_col: str) -> DataFrame:
    """Rank customers by descending value within each segment and add the running total of value in pence."""
    customers = segmented.select("action_segment", value_col, "customer_id")
    sorted_customers = sort_into_slices(
        customers, ["action_segment", desc(value_col), "customer_id"]
    )
    increments = {"audience_rank": lit(1), "pence_so_far": rint(col(value_col) * 100)}
    return with_running_totals(sorted_customers, increments, within=["action_segment"])


def _max_audience_size() -> Column:
    """Return the maximum number of customers that a scenario may contact."""
    return greatest(coalesce("campaign_size", lit(DEFAULT_AUDIENCE_SIZE)), lit(0))


def _round_significant_digits(amount: Column) -> Column:
    """Round to 15 significant digits to remove floating-point noise, and cast to decimal."""
    return format_string("%.14e", amount).try_cast("decimal(32,10)")
