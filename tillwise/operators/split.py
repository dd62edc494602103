"""Time-based train/holdout split of cleaned transaction lines, to prevent data leakage into models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillwise.functions.dates import instant
from tillwise.functions.numeric import exact_sum
from tillwise.operators.joins import union_all


class DataLeakageError(ValueError):
    """Raised when transaction lines fall on the wrong side of the train/holdout cutoff."""


def filter_up_to_cutoff(clean_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the transaction lines at or before the cutoff."""
    return clean_df.filter(col("transaction_date") <= instant(cutoff))


def filter_after_cutoff(clean_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the transaction lines strictly after the cutoff."""
    return clean_df.filter(col("transaction_date") > instant(cutoff))


def check_no_split_leakage(
    train_df: DataFrame, holdout_df: DataFrame, cutoff: datetime
) -> None:
    """Raise `DataLeakageError` if a training line is after the cutoff or a holdout line is at or before it.

    On Parquet tables, file statistics resolve this check without reading any rows.
    """
    if not filter_after_cutoff(train_df, cutoff).isEmpty():
        raise DataLeakageError(f"training lines lie after the cutoff {cutoff}")
    if not filter_up_to_cutoff(holdout_df, cutoff).isEmpty():
        raise DataLeakageError(f"holdout lines lie at or before the cutoff {cutoff}")


def check_no_feature_leakage(features: DataFrame, cutoff: datetime) -> None:
    """Raise `DataLeakageError` if the output of `compute_features_with_lineage` uses a line after the cutoff.

    This applies even if the line belongs to an order that began before the cutoff.
    """
    if not features.filter(col("latest_line_at") > instant(cutoff)).isEmpty():
        raise DataLeakageError(
            f"customer features use purchases after the cutoff {cutoff}"
        )


def describe_split(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Summarise line count, customers, revenue and date range in one row per split, even if it is empty."""
    return union_all(
        split_df.agg(
            lit(name).alias("split_name"),
            count("*").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
            exact_sum("revenue").alias("revenue"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        for name, split_df in (("train", train_df), ("holdout", holdout_df))
    )
