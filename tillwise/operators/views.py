"""Reporting queries over the scored customer table, for analysts and account managers."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    translate,
    when,
    xxhash64,
)

from tillwise.functions.numeric import exact_mean, exact_sum
from tillwise.operators.ordering import (
    number_report_rows,
    top_n_overall,
    top_n_per_group,
)
from tillwise.settings import SegmentRules

PRIORITIES_BY_URGENCY = ["HIGH", "MEDIUM", "LOW"]

# Contact prices may be fractions of a penny.
COST_PLACES = 8


@dataclass(frozen=True)
class CustomerFilter:
    """Customer filter criteria. An unset field matches all customers."""

    segment: str | None = None
    country: str | None = None
    id_contains: str = ""

    def matches(self) -> Column:
        """Match segment and country exactly, and the id by trimmed substring, ignoring ASCII case."""
        condition = _lowercase_ascii(col("customer_id")).contains(
            _lowercase_ascii(lit(self.id_contains.strip()))
        )
        for column, filter_value in (
            ("action_segment", self.segment),
            ("country", self.country),
        ):
            if filter_value is not None:
                condition = (col(column) == filter_value) & condition
        return condition


@dataclass(frozen=True)
class QueueConfig:
    """Filters and maximum length of a contact queue. A filter set to None matches all customers.

    Priorities are ordered alphabetically (HIGH, LOW, MEDIUM) unless `by_urgency` is set.
    """

    length: int = 50
    priorities: Sequence[str] | None = None
    actions: Sequence[str] | None = None
    by_urgency: bool = False


def executive_kpis(
    customers: DataFrame, clean_df: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Return the overview KPIs as a single row."""
    return customers.agg(
        count("*").alias("customers"),
        lit(clean_df.count()).cast("bigint").alias("clean_lines"),
        exact_mean("clv_expected_90d", 2).alias("mean_clv_90d"),
        count_if(col("inactivity_prob_90d") >= rules.high_risk_inactivity_prob).alias(
            "high_risk_customers"
        ),
        exact_mean("p_alive").alias("mean_p_alive"),
    )


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Return the customer count and share of each non-empty action segment, ranked by descending size."""
    sizes = customers.groupBy("action_segment").agg(count("*").alias("customers"))
    shares = sizes.withColumn(
        "share", col("customers") / F.sum("customers").over(Window.partitionBy())
    )
    return number_report_rows(
        shares, "size_rank", [desc("customers"), "action_segment"]
    )


def segment_profile(customers: DataFrame) -> DataFrame:
    """Return the size, mean CLV, mean risk and historical revenue of each non-empty action segment."""
    return customers.groupBy("action_segment").agg(
        count("*").alias("customers"),
        exact_mean("clv_expected_90d", 2).alias("mean_clv_90d"),
        exact_mean("inactivity_prob_90d").alias("mean_risk"),
        exact_mean("p_alive").alias("mean_p_alive"),
        exact_sum("total_revenue", 2).alias("total_revenue"),
    )


def decision_summary(customers: DataFrame) -> DataFrame:
    """Rank recommended actions by total expected incremental value, with their contact cost and net value."""
    incremental_value = col("nba_expected_incremental_value")
    cost = col("nba_estimated_cost")
    totals = customers.groupBy("nba_recommended_action").agg(
        count("*").alias("customers"),
        exact_sum(incremental_value, 2).alias("incremental_value"),
        exact_sum(cost, COST_PLACES).alias("contact_cost"),
        exact_sum(incremental_value - cost, COST_PLACES).alias("net_value"),
    )
    return number_report_rows(
        totals, "value_rank", [desc("incremental_value"), "nba_recommended_action"]
    )


def top_customers(customers: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top customers by CLV per segment and overall (list `All`), with their `value_rank`.

    The overall top N is a subset of the per-segment top N rows, so `customers` is scanned only once.
    """
    order_by = [desc("clv_expected_90d"), "customer_id"]
    top_per_segment_df = top_n_per_group(
        customers, "value_rank", order_by, ["action_segment"], limit
    ).drop("value_rank")
    exploded_df = top_per_segment_df.withColumn(
        "list_name", explode(array(lit("All"), "action_segment"))
    )
    return top_n_per_group(exploded_df, "value_rank", order_by, ["list_name"], limit)


def action_queue(
    customers: DataFrame, config: QueueConfig = QueueConfig()
) -> DataFrame:
    """Return the customers to contact next, with a `queue_position` by priority and then incremental value."""
    for column, allowed_values in (
        ("nba_priority", config.priorities),
        ("nba_recommended_action", config.actions),
    ):
        if allowed_values is not None:
            customers = customers.filter(col(column).isin(list(allowed_values)))
    priority = col("nba_priority")
    if config.by_urgency:
        priority = array_position(lit(PRIORITIES_BY_URGENCY), priority)
    order_by = [priority, desc("nba_expected_incremental_value"), "customer_id"]
    return top_n_overall(customers, "queue_position", order_by, config.length)


def search_customers(
    customers: DataFrame, searches: Mapping[int, CustomerFilter]
) -> DataFrame:
    """Return one row per customer and matching search, evaluating all searches in a single scan."""
    matched_searches = array(
        *(when(search.matches(), search_no) for search_no, search in searches.items())
    )
    return customers.withColumn("search_no", explode(matched_searches)).dropna(
        subset="search_no"
    )


def get_recent_lines(
    clean_df: DataFrame, profiles: DataFrame, limit: int = 30
) -> DataFrame:
    """Join each customer profile to its latest transaction lines, numbered by `recency_rank`.

    The per-customer limit is applied before the join so that wholesale accounts do not skew it.
    """
    lines = clean_df.drop(*(name for name in profiles.columns if name != "customer_id"))
    order_by = [desc("transaction_date"), desc("line_id")]
    return top_n_per_group(
        lines, "recency_rank", order_by, ["customer_id"], limit
    ).join(profiles, "customer_id")


def sample_customers(
    customers: DataFrame, size: int = 1_800, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of exactly `size` customers, determined only by their ids and the seed."""
    return customers.orderBy(xxhash64(lit(seed), "customer_id"), "customer_id").limit(
        size
    )


def _lowercase_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
