"""Queries for campaign planning and historical campaign analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.models.response import fit_response_model
from tillwise.operators import campaigns
from tillwise.plans.campaigns import (
    SCENARIO_COLUMNS,
    publish_campaign_plan,
    publish_followup,
)
from tillwise.queries import inputs
from tillwise.sources.storage import new_workspace_path
from tillwise.sources.tables import read_table


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers targeted by each scenario."""
    scenarios = read_table(spark, data_dir, "campaign_scenarios")
    return campaigns.campaign_audience(
        inputs.build_segmented_customers(spark, data_dir), scenarios
    )


def campaign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the campaign job and return each scenario's audience, cost, net value and ROI."""
    segmented_df = inputs.build_segmented_customers(spark, data_dir)
    folder = new_workspace_path(spark, "campaigns")
    plan = publish_campaign_plan(
        segmented_df, *_read_scenarios_and_costs(spark, data_dir), folder
    )
    return plan.drop(*SCENARIO_COLUMNS, "break_even_response_rate")


def campaign_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scenario's net value if nobody responds and if everyone does, and its break-even response rate."""
    audiences = campaigns.compute_scenario_audiences(
        inputs.build_segmented_customers(spark, data_dir),
        *_read_scenarios_and_costs(spark, data_dir),
    )
    return campaigns.campaign_ranges(audiences)


def campaign_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare contacted and uncontacted customers' spend in the 90 days before and after each logged campaign."""
    contacts = read_table(spark, data_dir, "campaign_contacts")
    return publish_followup(
        inputs.clean(spark, data_dir), contacts, new_workspace_path(spark, "campaigns")
    ).drop("caveat")


def campaign_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response rates and contact cost by segment and channel."""
    return campaigns.compute_response_rates(
        read_table(spark, data_dir, "campaign_contacts"),
        inputs.build_segmented_customers(spark, data_dir),
    )


def response_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of response probability as a function of the discount."""
    return fit_response_model(read_table(spark, data_dir, "campaign_contacts"))


def _read_scenarios_and_costs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "campaign_scenarios"), read_table(
        spark, data_dir, "channel_costs"
    )
