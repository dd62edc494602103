"""Reporting queries over scored customers: summaries, rankings, contact queues and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import views
from tillwise.operators.actions import with_actions
from tillwise.operators.cleaning import CLEAN_SCHEMA
from tillwise.operators.features import BEHAVIOUR_COLUMNS, compute_customer_behaviour
from tillwise.operators.segments import AT_RISK, DORMANT
from tillwise.plans.scoring import CUSTOMER_TABLE, export_queues, segment_customers
from tillwise.plans.validation import CLEAN_TABLE
from tillwise.queries import inputs
from tillwise.sources.outputs import read_published, write_csv, write_parquet
from tillwise.sources.storage import new_workspace_path

# Predefined queues and saved searches for the contact team.
QUEUES = {
    "all": views.QueueConfig(length=50),
    "nurture": views.QueueConfig(
        200,
        priorities=("MEDIUM", "LOW"),
        actions=("UPSELL", "CROSS_SELL", "LOW_COST_ENGAGEMENT"),
    ),
}
SEARCHES = {
    1: views.CustomerFilter(segment=AT_RISK),
    2: views.CustomerFilter(country="Norvask"),
    3: views.CustomerFilter(id_contains=" Tr-1 "),
    4: views.CustomerFilter(
        segment=DORMANT, country="Upper Albrenne", id_contains="00"
    ),
}

_SCORE_COLUMNS = ("clv_expected_90d", "p_alive", "inactivity_prob_90d")


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive KPIs from a Parquet clean table and a CSV customer table."""
    output_dir = new_workspace_path(spark, "overview")
    transactions = write_parquet(inputs.clean(spark, data_dir), output_dir, CLEAN_TABLE)
    segmented = segment_customers(
        compute_customer_behaviour(transactions, inputs.CUTOFF),
        inputs.model(spark, data_dir),
    )
    write_csv(segmented, output_dir, CUSTOMER_TABLE)
    customers = read_published(
        spark,
        output_dir,
        CUSTOMER_TABLE,
        ", ".join(f"{name} double" for name in _SCORE_COLUMNS),
    )
    return views.executive_kpis(
        customers, read_published(spark, output_dir, CLEAN_TABLE, CLEAN_SCHEMA)
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and share of each action segment, ranked by descending size."""
    return views.segment_distribution(inputs.build_segmented_customers(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean CLV, mean risk and historical revenue of each action segment."""
    return views.segment_profile(inputs.build_segmented_customers(spark, data_dir))


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental value, contact cost and net value of each recommended action."""
    return views.decision_summary(inputs.build_recommendations(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by CLV, overall and per segment."""
    ranked_customers = with_actions(
        views.top_customers(inputs.build_segmented_customers(spark, data_dir))
    )
    customer_columns = (
        "customer_id",
        "action_segment",
        *_SCORE_COLUMNS,
        "nba_recommended_action",
    )
    return ranked_customers.select("list_name", "value_rank", *customer_columns)


def action_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predefined contact queues and export each as a CSV file."""
    return export_queues(
        inputs.build_recommendations(spark, data_dir),
        QUEUES,
        new_workspace_path(spark, "queues"),
    )


def customer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that match each saved search."""
    matches = views.search_customers(_build_profiles(spark, data_dir), SEARCHES)
    return matches.select(
        "search_no", "customer_id", "action_segment", "country", "clv_expected_90d"
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored customer's 30 latest invoice lines, joined to their profile."""
    profile_columns = (
        "country",
        "cohort_month",
        "frequency",
        "total_revenue",
        *_SCORE_COLUMNS,
        "action_segment",
    )
    line_columns = (
        "line_id",
        "invoice_id",
        "transaction_date",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
    )
    profiles = _build_profiles(spark, data_dir).select("customer_id", *profile_columns)
    recent_lines = views.get_recent_lines(inputs.clean(spark, data_dir), profiles)
    return recent_lines.select(
        "customer_id", "recency_rank", *line_columns, "revenue", *profile_columns
    )


def value_risk_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,800 customers for plotting CLV against risk."""
    sample = views.sample_customers(inputs.build_segmented_customers(spark, data_dir))
    plot_columns = ("clv_expected_90d", "inactivity_prob_90d", "p_alive", "frequency")
    return sample.select("customer_id", "action_segment", *plot_columns)


def _build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = inputs.features(spark, data_dir).select(
        "customer_id", "country", "cohort_month", *BEHAVIOUR_COLUMNS
    )
    return segment_customers(customers, inputs.model(spark, data_dir))
