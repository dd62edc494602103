"""Feature jobs: publish the train/holdout split and feature table, and incrementally refresh the feature store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.operators.features import (
    FEATURE_SCHEMA,
    advance_features_to_cutoff,
    customer_features,
    get_latest_purchase_time,
    compute_features_with_lineage,
)
from tillwise.operators.joins import bloom_prefilter
from tillwise.operators.rfm import STANDARD_BANDS, with_rfm_scores
from tillwise.operators.split import (
    filter_after_cutoff,
    check_no_feature_leakage,
    check_no_split_leakage,
    filter_up_to_cutoff,
)
from tillwise.session import run_concurrently
from tillwise.sources.batch_log import BatchLog
from tillwise.sources.ledger import TransactionTable, arrival_order
from tillwise.sources.outputs import publish, write_parquet
from tillwise.sources.storage import materialise

FEATURE_TABLE = "customer_features"


def publish_split(
    transactions: DataFrame, folder: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Publish `train` and `holdout`, check the written data for leakage, and return both stored tables."""
    train, holdout = run_concurrently(
        transactions.sparkSession,
        lambda: write_parquet(
            filter_up_to_cutoff(transactions, cutoff), folder, "train"
        ),
        lambda: write_parquet(
            filter_after_cutoff(transactions, cutoff), folder, "holdout"
        ),
    )
    check_no_split_leakage(train, holdout, cutoff)
    return train, holdout


def build_features(
    transactions: DataFrame, cutoff: datetime, rfm_bands: int = STANDARD_BANDS
) -> DataFrame:
    """Compute customer features and RFM scores as of the cutoff from stored transactions, checking for leakage."""
    features = materialise(compute_features_with_lineage(transactions, cutoff))
    check_no_feature_leakage(features, cutoff)
    return with_rfm_scores(features.drop("latest_line_at"), rfm_bands)


def publish_features(
    transactions: DataFrame,
    folder: str,
    cutoff: datetime,
    rfm_bands: int = STANDARD_BANDS,
) -> DataFrame:
    """Publish the output of `build_features` as Parquet and CSV, and return the stored table."""
    return publish(
        build_features(transactions, cutoff, rfm_bands), folder, FEATURE_TABLE
    )


def feature_store(spark: SparkSession, folder: str) -> BatchLog:
    """Open the store of full customer feature snapshots, each versioned by the last ledger batch it includes."""
    return BatchLog(spark, folder, f"{FEATURE_SCHEMA}, row_status string")


def refresh_feature_store(store: BatchLog, ledger: TransactionTable) -> DataFrame:
    """Refresh the store up to the ledger's latest transaction and return the latest stored snapshot.

    Only customers with new transactions are recomputed. Their full history is used because
    late-arriving data can change it. Other customers' features are just advanced to the new cutoff.
    Nothing is written if the ledger has no new batches.
    """
    last_processed_batch = store.last_batch()
    latest_batch = ledger.log.last_batch()
    if last_processed_batch < latest_batch:
        lines = ledger.lines().withColumn("line_id", arrival_order())
        cutoff = get_latest_purchase_time(lines) or datetime.min
        if last_processed_batch < 0:
            snapshot = customer_features(lines, cutoff).withColumn(
                "row_status", lit("insert")
            )
        else:
            snapshot = _upsert_features(
                store.read_last(),
                lines,
                ledger.lines(after=last_processed_batch),
                cutoff,
            )
        store.write(latest_batch, snapshot)
    return store.read_last()


def _upsert_features(
    snapshot: DataFrame, lines: DataFrame, new_lines: DataFrame, cutoff: datetime
) -> DataFrame:
    changed_ids = materialise(new_lines.select("customer_id").distinct())
    # Defer the exact join until after aggregating to one row per customer, so that it never
    # shuffles the full ledger, regardless of how many customers changed.
    recomputed = (
        customer_features(bloom_prefilter(lines, changed_ids, "customer_id"), cutoff)
        .join(changed_ids, "customer_id")
        .join(
            snapshot.select("customer_id", lit("update").alias("row_status")),
            "customer_id",
            "left",
        )
        .fillna({"row_status": "insert"})
    )
    carried_forward = advance_features_to_cutoff(
        snapshot.join(changed_ids, "customer_id", "left_anti"), cutoff
    )
    return recomputed.unionByName(carried_forward.withColumn("row_status", lit("none")))
