"""Incrementally load the cleaned transaction table from raw invoice lines or delivered CSV files.

Lines can arrive years late and duplicates can arrive at any time, so a watermark cannot be used. Instead,
each batch is merged into the transaction table, which also makes retries idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tillwise.functions.numeric import exact_sum
from tillwise.operators.cleaning import (
    LINE_KEY,
    group_copies,
    filter_valid_lines,
    normalise_lines,
    with_revenue,
)
from tillwise.plans.ingestion import merge_delivery
from tillwise.settings import CleaningRules
from tillwise.sources.deliveries import number_lines, scan_files
from tillwise.sources.ledger import TransactionTable
from tillwise.streaming.running import file_stream_reader, StreamingJob

# Description and country are omitted: they can differ between duplicates, so their values would depend on arrival order.
STREAMED_SCHEMA = (
    "invoice_id string, stock_code string, customer_id string, transaction_date timestamp_ntz, "
    "quantity bigint, unit_price double, revenue double, invoice_month string"
)


def open_streamed_transaction_table(
    spark: SparkSession, folder: str
) -> TransactionTable:
    """Open the transaction table that `clean_stream` writes to."""
    return TransactionTable(spark, f"{folder}/purchases", STREAMED_SCHEMA)


def filter_valid_purchases(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the raw lines that pass the cleaning rules, including duplicates, with the `STREAMED_SCHEMA` columns."""
    rules.require_mergeable()
    return with_revenue(
        filter_valid_lines(normalise_lines(raw).select(*LINE_KEY), rules)
    )


def deduplicate_purchases(batch_df: DataFrame) -> DataFrame:
    """Deduplicate a batch from `filter_valid_purchases`. Only the line key is shuffled, as other columns derive from it."""
    return with_revenue(group_copies(batch_df, count("*"))).select(*batch_df.columns)


def clean_stream(
    raw: DataFrame, folder: str, rules: CleaningRules = CleaningRules()
) -> StreamingJob:
    """Build a job that cleans incoming raw lines and appends new purchases to the streamed transaction table."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        open_streamed_transaction_table(batch_df.sparkSession, folder).insert_new(
            deduplicate_purchases(batch_df)
        )

    return StreamingJob(filter_valid_purchases(raw, rules), folder, merge_batch)


def stored_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated purchases ingested so far."""
    return open_streamed_transaction_table(spark, folder).lines()


def watch_deliveries(
    ledger: TransactionTable,
    inbox: str,
    folder: str,
    files_per_batch: int,
    rules: CleaningRules = CleaningRules(),
) -> StreamingJob:
    """Build a job that merges each CSV file arriving in `inbox` into the transaction table.

    Each batch's parsed lines, quarantined lines and counts are stored under `<folder>/batch-<id>`.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_delivery(
            number_lines(batch_df), ledger, f"{folder}/batch-{batch_id}", rules
        )

    return StreamingJob(
        scan_files(file_stream_reader(ledger.log.spark, files_per_batch), inbox),
        folder,
        merge_batch,
    )


def summarise_transactions_by_month(ledger: TransactionTable) -> DataFrame:
    """Return each month's line count, count of lines inserted from deliveries, distinct customers and revenue."""
    return (
        ledger.lines()
        .groupBy("invoice_month")
        .agg(
            count("*").alias("line_count"),
            count("file_id").alias("inserted_lines"),
            count_distinct("customer_id").alias("customers"),
            exact_sum("revenue").alias("revenue"),
        )
    )
