"""Batch job for cohort analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.operators.cohorts import (
    cohort_stability,
    cohort_summary,
    retention_matrix,
    revenue_matrix,
)
from tillwise.session import run_concurrently
from tillwise.settings import CleaningRules
from tillwise.sources.outputs import export_csv, write_parquet, write_report

COHORT_TABLE = "cohort_summary"


def publish_cohorts(
    clean_df: DataFrame, folder: str, periods: int = CleaningRules().last_period
) -> DataFrame:
    """Publish the cohort summary, retention and revenue matrices, and stability report.

    `clean_df` should be materialised. Returns the summary.
    """
    summary = write_parquet(cohort_summary(clean_df), folder, COHORT_TABLE)
    run_concurrently(
        clean_df.sparkSession,
        lambda: export_csv(
            summary, folder, COHORT_TABLE, ["cohort_month", "cohort_period"]
        ),
        lambda: export_csv(
            retention_matrix(summary, periods),
            folder,
            "retention_matrix",
            ["cohort_month"],
        ),
        lambda: export_csv(
            revenue_matrix(summary, periods), folder, "revenue_matrix", ["cohort_month"]
        ),
        lambda: write_report(
            {"stability": cohort_stability(summary)}, folder, "cohort_stability"
        ),
    )
    return summary
