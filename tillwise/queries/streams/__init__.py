"""Queries that backfill the streaming jobs from stored tables, over several micro-batches and a restart."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.segments import segment_thresholds
from tillwise.plans.scoring import score_for_decisions
from tillwise.queries import inputs
from tillwise.session import run_concurrently
from tillwise.sources.archive import land_files
from tillwise.sources.ledger import TransactionTable
from tillwise.sources.storage import glob_paths, new_workspace_path
from tillwise.sources.tables import read_table
from tillwise.streaming import customers, inactivity, purchases, quality, requests
from tillwise.streaming.backfill import feed_files_with_restart, replay
from tillwise.streaming.running import StreamingJob


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated purchases written by the cleaning stream."""
    return purchases.stored_purchases(
        spark, _replay_lines(spark, data_dir, purchases.clean_stream)
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running data quality counts for each transaction date."""
    return quality.stored_daily_quality(
        spark, _replay_lines(spark, data_dir, quality.count_daily_quality)
    )


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-customer purchase summaries maintained by the stream."""
    return customers.stored_summaries(
        spark, _replay_lines(spark, data_dir, customers.summarise_customers)
    )


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every 90-day inactivity gap, including when the customer reactivated."""
    return inactivity.stored_alerts(
        spark, _replay_lines(spark, data_dir, inactivity.alert_on_inactivity)
    )


def stream_ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered files from a watched directory and return a monthly summary of the clean table."""
    output_dir = new_workspace_path(spark, "stream")
    landing_dir = f"{output_dir}/inbox"
    transaction_table = TransactionTable(spark, f"{output_dir}/ledger")
    run_concurrently(
        spark,
        lambda: transaction_table.start_with(inputs.clean(spark, data_dir)),
        lambda: land_files(
            read_table(spark, data_dir, "extract_lines"), f"{output_dir}/backlog"
        ),
    )
    job = partial(
        purchases.watch_deliveries, transaction_table, landing_dir, output_dir
    )
    feed_files_with_restart(
        spark, glob_paths(spark, f"{output_dir}/backlog/*.csv"), landing_dir, job
    )
    return purchases.summarise_transactions_by_month(transaction_table)


def stream_what_if_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each what-if request independently and return the responses."""
    output_dir = new_workspace_path(spark, "stream")
    model = inputs.model(spark, data_dir)
    scored = score_for_decisions(
        inputs.build_behaviour_features(spark, data_dir), model
    )
    customer_lookup = requests.materialise_customer_lookup(scored)
    thresholds = segment_thresholds(scored)
    job = partial(
        requests.answer_requests,
        customers=customer_lookup,
        model=model,
        thresholds=thresholds,
        folder=output_dir,
    )
    replay(read_table(spark, data_dir, "score_requests"), output_dir, job)
    return requests.read_responses(spark, output_dir)


def _replay_lines(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingJob]
) -> str:
    """Replay all invoice lines through a streaming job and return its output directory."""
    output_dir = new_workspace_path(spark, "stream")
    replay(
        read_table(spark, data_dir, "invoice_lines"),
        output_dir,
        partial(job, folder=output_dir),
    )
    return output_dir
