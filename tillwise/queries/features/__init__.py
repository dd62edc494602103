"""Queries for the training/holdout split, orders, customer features and RFM scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.dates import month_starts
from tillwise.operators import features, rfm
from tillwise.operators.split import describe_split
from tillwise.plans.features import (
    feature_store,
    publish_features,
    publish_split,
    refresh_feature_store,
)
from tillwise.plans.ingestion import merge_delivery
from tillwise.queries import inputs
from tillwise.settings import CleaningRules
from tillwise.sources.ledger import TransactionTable
from tillwise.sources.storage import materialise, new_workspace_path
from tillwise.sources.tables import read_table


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training and holdout tables and return their sizes and date ranges."""
    return describe_split(
        *publish_split(
            inputs.clean(spark, data_dir),
            new_workspace_path(spark, "split"),
            inputs.CUTOFF,
        )
    )


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean lines into orders."""
    return features.roll_up_orders(inputs.clean(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return each customer's purchase features as of the training cutoff."""
    features_df = publish_features(
        inputs.load_training_lines(spark, data_dir),
        new_workspace_path(spark, "features"),
        inputs.CUTOFF,
    )
    return features_df.select(*features.FEATURE_COLUMNS)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary scores and RFM segment."""
    return rfm.with_rfm_scores(
        materialise(inputs.build_behaviour_features(spark, data_dir))
    ).select("customer_id", *rfm.RFM_COLUMNS)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintiles to avoid ranking all customers."""
    rfm_features = inputs.build_behaviour_features(spark, data_dir).select(
        "customer_id", rfm.RECENCY, rfm.FREQUENCY, rfm.MONEY
    )
    return rfm.with_approx_rfm_scores(materialise(rfm_features)).drop("rfm_composite")


def feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's point-in-time features at the start of every month."""
    rules = CleaningRules()
    snapshot_dates = month_starts(rules.first_valid_date, rules.last_valid_date)
    return features.build_feature_snapshots(
        inputs.clean(spark, data_dir), snapshot_dates
    ).select(
        col("as_of").cast("date").alias("snapshot_date"),
        "customer_id",
        "customer_tenure_days",
        "recency_days",
        "days_since_last_purchase",
        "frequency",
        "total_orders",
        "monetary_value",
        "total_revenue",
        "average_order_value",
        "unique_products",
    )


def feature_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract lines into the ledger, upsert the resulting features and return the feature store."""
    folder = new_workspace_path(spark, "feature-store")
    ledger = TransactionTable(spark, f"{folder}/ledger")
    store = feature_store(spark, f"{folder}/features")
    ledger.start_with(inputs.clean(spark, data_dir))
    refresh_feature_store(store, ledger)
    merge_delivery(read_table(spark, data_dir, "extract_lines"), ledger, folder)
    return refresh_feature_store(store, ledger).select(
        "customer_id", "row_status", *features.FEATURE_COLUMNS[1:]
    )
