"""Batch jobs for campaign scenario planning and post-campaign analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.operators.campaigns import (
    DEFAULT_ASSUMPTIONS,
    campaign_plan,
    campaign_ranges,
    compute_scenario_audiences,
)
from tillwise.operators.followup import campaign_followup
from tillwise.settings import DECISION_VALUE_COLUMN
from tillwise.sources.outputs import export_csv, publish
from tillwise.sources.storage import materialise

CAMPAIGN_PLAN = "campaign_plan"
CAMPAIGN_FOLLOWUP = "campaign_followup"

# Scenario input columns included in the comparison to make it self-contained.
SCENARIO_COLUMNS = (
    "target_segment",
    "campaign_action",
    "channel",
    *DEFAULT_ASSUMPTIONS,
)

FOLLOWUP_CAVEAT = "Descriptive only: contacts were not chosen at random, so this is no evidence of real uplift."


def compare_scenarios(
    segmented_df: DataFrame,
    scenarios: DataFrame,
    channel_costs: DataFrame,
    value_column: str = DECISION_VALUE_COLUMN,
) -> DataFrame:
    """Report each scenario's assumptions, cost, return and break-even rate. `segmented_df` should be materialised."""
    audiences = materialise(
        compute_scenario_audiences(segmented_df, scenarios, channel_costs, value_column)
    )
    plan = audiences.select("scenario_id", *SCENARIO_COLUMNS).join(
        campaign_plan(audiences), "scenario_id"
    )
    return plan.join(
        campaign_ranges(audiences).select("scenario_id", "break_even_response_rate"),
        "scenario_id",
    )


def publish_campaign_plan(
    segmented_df: DataFrame,
    scenarios: DataFrame,
    channel_costs: DataFrame,
    folder: str,
    value_column: str = DECISION_VALUE_COLUMN,
) -> DataFrame:
    """Export the result of `compare_scenarios` as a single CSV file and return it."""
    plan = compare_scenarios(segmented_df, scenarios, channel_costs, value_column)
    export_csv(plan, folder, CAMPAIGN_PLAN, ["scenario_id"])
    return plan


def publish_followup(
    clean_df: DataFrame, contacts: DataFrame, folder: str
) -> DataFrame:
    """Publish `campaign_followup` with a `caveat` column and return the table read back from storage."""
    comparison = campaign_followup(clean_df, contacts).withColumn(
        "caveat", lit(FOLLOWUP_CAVEAT)
    )
    return publish(comparison, folder, CAMPAIGN_FOLLOWUP)
