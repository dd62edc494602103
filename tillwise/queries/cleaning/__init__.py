"""Queries that normalise, flag and clean invoice lines and audit the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audit, quality
from tillwise.operators.cleaning import (
    LINE_COLUMNS,
    LINE_KEY,
    with_quality_flags,
    pseudonymise,
)
from tillwise.plans.validation import validate
from tillwise.queries import inputs
from tillwise.sources.storage import materialise_as_table, new_workspace_path
from tillwise.sources.tables import read_table


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw lines with standard column names, trimmed strings and normalised customer IDs."""
    return inputs.typed(spark, data_dir).select("line_id", *LINE_COLUMNS)


def annotated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw lines with their seven data quality flags."""
    typed_df = inputs.typed(spark, data_dir)
    flagged_df = with_quality_flags(typed_df)
    return flagged_df.select(
        "line_id",
        "invoice_id",
        "customer_id",
        *flagged_df.drop(*typed_df.columns).columns,
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return the completed purchases of identified customers."""
    return validate(
        read_table(spark, data_dir, "invoice_lines"),
        new_workspace_path(spark, "validation"),
    )


def audit_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failing and remaining lines for each cleaning rule."""
    return audit.audit_steps(audit.count_anomalies(inputs.typed(spark, data_dir)))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropped line with the rule that rejected it, so audit counts can be traced to source lines."""
    return audit.get_rejected_lines(inputs.typed(spark, data_dir)).select(
        "line_id", *LINE_KEY, "step_name"
    )


def audit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lines, revenue, customers, invoices, products and dates that remain after cleaning."""
    return audit.audit_metrics(
        inputs.clean(spark, data_dir),
        read_table(spark, data_dir, "invoice_lines").count(),
    )


def validation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines with each of the eight anomaly types."""
    return audit.validation_checks(audit.count_anomalies(inputs.typed(spark, data_dir)))


def pseudonymised_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean lines with customer IDs replaced by sequential surrogate keys."""
    clean_df = inputs.clean(spark, data_dir).select(
        "line_id", "customer_id", "invoice_id", "transaction_date", "revenue"
    )
    return pseudonymise(materialise_as_table(clean_df))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per raw column and the distributions of quantity and price."""
    raw_df = read_table(spark, data_dir, "invoice_lines").drop(
        "line_id", "sheet_source"
    )
    return quality.profile_columns(raw_df, raw_df.columns)


def cleaning_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the data retained under each stored cleaning configuration."""
    return audit.compare_cleaning_rules(
        inputs.typed(spark, data_dir), read_table(spark, data_dir, "run_settings")
    )


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify days when guest checkouts or negative prices spike relative to the preceding four weeks."""
    return quality.daily_quality_alerts(inputs.typed(spark, data_dir))


def customer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's return and cancellation rates."""
    return quality.customer_returns(inputs.typed(spark, data_dir))
