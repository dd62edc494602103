"""Queries for retention and revenue by monthly acquisition cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cohorts
from tillwise.plans.cohorts import publish_cohorts
from tillwise.queries import inputs
from tillwise.sources.storage import new_workspace_path


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cohort job and return each cohort's activity by months since acquisition."""
    return publish_cohorts(
        inputs.load_receipts(spark, data_dir), new_workspace_path(spark, "cohorts")
    )


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention to one row per cohort and one column per period."""
    return cohorts.retention_matrix(_build_cohort_activity(spark, data_dir))


def revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue to one row per cohort and one column per period."""
    return cohorts.revenue_matrix(_build_cohort_activity(spark, data_dir))


def cohort_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variation in cohort size and first-month retention."""
    return cohorts.cohort_stability(_build_cohort_activity(spark, data_dir))


def cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the cohort heatmap, retention curves and revenue curves."""
    return cohorts.cohort_curves(_build_cohort_activity(spark, data_dir))


def repeat_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise time to second purchase by cohort."""
    return cohorts.repeat_progression(
        inputs.load_clean_with_duplicates(spark, data_dir)
    )


def approx_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity by cohort and period with approximate distinct counts of orders and products."""
    return cohorts.approx_cohort_summary(inputs.clean(spark, data_dir))


def _build_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.compute_cohort_activity(inputs.clean(spark, data_dir))
