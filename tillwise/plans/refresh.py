"""Refresh jobs: propagate newly delivered transactions to a run's features, scores and downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tillwise.operators.cleaning import CLEAN_SCHEMA
from tillwise.operators.features import get_latest_purchase_time
from tillwise.operators.rfm import with_rfm_scores
from tillwise.plans.features import feature_store, refresh_feature_store
from tillwise.plans.scoring import CUSTOMER_TABLE, publish_scores
from tillwise.plans.validation import CLEAN_TABLE, TRANSACTION_TABLE_FOLDER
from tillwise.session import run_concurrently
from tillwise.settings import Settings
from tillwise.sources.ledger import TransactionTable, arrival_order
from tillwise.sources.outputs import MissingTableError, read_published
from tillwise.sources.storage import materialise

FEATURE_STORE_FOLDER = "feature_store"


def open_transaction_table(spark: SparkSession, folder: str) -> TransactionTable:
    """Open the ledger that deliveries are merged into, initialising it from the published clean table if needed."""
    ledger = TransactionTable(spark, f"{folder}/{TRANSACTION_TABLE_FOLDER}")
    ledger.start_with(read_published(spark, folder, CLEAN_TABLE, CLEAN_SCHEMA))
    return ledger


def read_current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the clean transactions, including any merged deliveries.

    Once the ledger exists, `line_id` is a composite of file ID and line number.
    """
    ledger = TransactionTable(spark, f"{folder}/{TRANSACTION_TABLE_FOLDER}")
    if ledger.log.last_batch() < 0:
        return read_published(spark, folder, CLEAN_TABLE, CLEAN_SCHEMA)
    return (
        ledger.lines()
        .select(arrival_order().alias("line_id"), "*")
        .drop("file_id", "line_no")
    )


def refresh_features(ledger: TransactionTable, folder: str) -> DataFrame:
    """Refresh the run's feature store up to the ledger's latest transaction and return the snapshot."""
    return refresh_feature_store(
        feature_store(ledger.log.spark, f"{folder}/{FEATURE_STORE_FOLDER}"), ledger
    )


def refresh_scores(
    ledger: TransactionTable,
    model_version: Row,
    prices: Mapping[str, float],
    folder: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score all customers as of the ledger's latest transaction, publish them, and return the stored table.

    The table also includes `row_status` from the feature store and `previous_segment` from the
    customer table it overwrites. Rerunning without new transactions leaves the scores unchanged.
    """
    spark = ledger.log.spark
    features, cutoff = run_concurrently(
        spark,
        lambda: with_rfm_scores(
            refresh_features(ledger, folder), settings.reports.rfm_bands
        ),
        lambda: get_latest_purchase_time(ledger.lines()) or datetime.min,
    )
    try:
        previous_segments = read_published(
            spark, folder, CUSTOMER_TABLE, "customer_id string, action_segment string"
        )
    except MissingTableError:
        features = features.withColumn("previous_segment", lit(None).cast("string"))
    else:
        features = features.join(
            materialise(previous_segments.toDF("customer_id", "previous_segment")),
            "customer_id",
            "left",
        )
    return publish_scores(features, model_version, cutoff, prices, folder, settings)
