"""Incrementally update customer purchase summaries from the stream of raw invoice lines.

Late data can change a customer's history, so fixed-size state per customer is not enough, and a
wholesale account's state would not fit in one task. Instead, each batch's new lines are aggregated into
a receipt log, from which the affected customers' summaries are recomputed. The log is clustered by
customer and compacted automatically, so a small batch scans little of it regardless of the log's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.features import (
    RECEIPT_SCHEMA,
    summarise_purchases,
    roll_up_receipts,
)
from tillwise.operators.joins import semi_join_with_pushdown
from tillwise.settings import CleaningRules
from tillwise.sources.batch_log import BatchLog, UpsertLog
from tillwise.streaming.purchases import (
    filter_valid_purchases,
    deduplicate_purchases,
    open_streamed_transaction_table,
)
from tillwise.streaming.running import StreamingJob

_SUMMARY_SCHEMA = (
    "customer_id string, first_purchase_date timestamp_ntz, last_purchase_date timestamp_ntz, recency_days double, "
    "frequency bigint, total_orders bigint, monetary_value double, total_revenue double, average_order_value double"
)


def summarise_customers(
    raw: DataFrame, folder: str, rules: CleaningRules = CleaningRules()
) -> StreamingJob:
    """Build a job that upserts the purchase summary of each customer with new invoice lines.

    Each table catches up from its own last committed batch, so a failure between writes loses no data.
    """

    def upsert_summaries(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        transaction_table = open_streamed_transaction_table(spark, folder)
        summary_log = _open_summary_log(spark, folder)
        receipt_log = open_receipt_log(spark, folder)
        batch_no = transaction_table.insert_new(deduplicate_purchases(batch_df))
        receipt_log.append(
            batch_no,
            roll_up_receipts(transaction_table.lines(after=receipt_log.last_batch())),
        )
        new_receipts_df = receipt_log.read(after=summary_log.log.last_batch())
        history_df = semi_join_with_pushdown(
            receipt_log.read(),
            new_receipts_df,
            "customer_id",
            spread_by=["invoice_id", "transaction_date"],
        )
        summary_log.upsert(batch_no, summarise_purchases(history_df))

    return StreamingJob(filter_valid_purchases(raw, rules), folder, upsert_summaries)


def open_receipt_log(spark: SparkSession, folder: str) -> BatchLog:
    """Open the log of all receipts processed so far."""
    return BatchLog(
        spark, f"{folder}/receipts", RECEIPT_SCHEMA, cluster_by="customer_id"
    )


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current purchase summary for each customer."""
    return _open_summary_log(spark, folder).read()


def _open_summary_log(spark: SparkSession, folder: str) -> UpsertLog:
    log = BatchLog(
        spark, f"{folder}/customer_summaries", _SUMMARY_SCHEMA, cluster_by="customer_id"
    )
    return UpsertLog(log, "customer_id")
