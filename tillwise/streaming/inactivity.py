"""Maintain customer inactivity alerts, correcting them when late data arrives.

State is stored in two tables. The alert log, clustered by customer, has one row per customer with their
active periods. Periods are months apart, so the row stays small even for an account that buys every minute.
The activity index, clustered by latest purchase time, identifies the customers due to become inactive next.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from tillwise.functions.dates import days_between, instant
from tillwise.operators.gaps import (
    sessionise_spans,
    lapse_time,
    compute_purchase_spans,
    with_next_purchase,
)
from tillwise.settings import DECISION_DAYS, CleaningRules
from tillwise.sources.batch_log import BatchLog, UpsertLog
from tillwise.sources.storage import materialise
from tillwise.streaming.purchases import filter_valid_purchases
from tillwise.streaming.running import StreamingJob

# A period with a non-null `inactive_at` is an alert; `next_at` is the time of the customer's next purchase.
_ACTIVE_PERIOD_FIELDS = ("first_at", "last_at", "inactive_at", "next_at")
_ALERTS_SCHEMA = (
    "customer_id string, latest_at timestamp_ntz, "
    f"spells array<struct<{', '.join(f'{name}: timestamp_ntz' for name in _ACTIVE_PERIOD_FIELDS)}>>"
)
_ACTIVITY_INDEX_SCHEMA = (
    "customer_id string, latest_at timestamp_ntz, clock timestamp_ntz"
)


def alert_on_inactivity(
    raw: DataFrame,
    folder: str,
    rules: CleaningRules = CleaningRules(),
    gap_days: int = DECISION_DAYS,
) -> StreamingJob:
    """Build a job that maintains an alert for each gap in a customer's purchases that reaches `gap_days`.

    The event-time clock is the latest valid purchase across all customers. Each batch recomputes the
    customers it contains and those who reach the inactivity threshold as the clock advances.
    Duplicates cannot change an active period's boundaries, so no deduplication is needed.
    """

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alert_log = _open_alert_log(batch_df.sparkSession, folder)
        spans_df = materialise(compute_purchase_spans(batch_df))
        (max_event_time,) = spans_df.agg(F.max("last_at")).first()
        if max_event_time is None:
            return
        activity_index = BatchLog(
            batch_df.sparkSession,
            f"{folder}/diary",
            _ACTIVITY_INDEX_SCHEMA,
            cluster_by="latest_at",
        )
        if last_entry := activity_index.read_last().first():
            max_event_time = max(max_event_time, last_entry.clock)
            gap = timedelta(days=gap_days)
            crosses_threshold = col("latest_at").between(
                instant(last_entry.clock - gap), instant(max_event_time - gap)
            )
            candidates_df = activity_index.read().filter(crosses_threshold)
            previous_state_df = alert_log.read(
                only=spans_df.select("customer_id").union(
                    candidates_df.select("customer_id")
                )
            )
            spans_df = spans_df.unionByName(
                _explode_active_periods(previous_state_df).select(*spans_df.columns)
            )
        updated_state_df = materialise(
            _build_customer_state(spans_df, max_event_time, gap_days)
        )
        alert_log.upsert(batch_id, updated_state_df)
        # Advance the event-time clock last, so that a retried batch recomputes the same customers.
        activity_index.append(
            batch_id,
            updated_state_df.select(
                "customer_id", "latest_at", instant(max_event_time).alias("clock")
            ),
        )

    return StreamingJob(
        filter_valid_purchases(raw, rules).select("customer_id", "transaction_date"),
        folder,
        upsert_alerts,
    )


def stored_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per inactivity alert in the current state."""
    alerts_df = _explode_active_periods(_open_alert_log(spark, folder).read()).filter(
        col("inactive_at").isNotNull()
    )
    return alerts_df.select(
        "customer_id",
        col("last_at").alias("last_purchase_at"),
        "inactive_at",
        col("next_at").alias("returned_at"),
        days_between("last_at", "next_at").alias("gap_days"),
    )


def _build_customer_state(
    spans_df: DataFrame, max_event_time: datetime, gap_days: int
) -> DataFrame:
    return (
        with_next_purchase(sessionise_spans(spans_df, gap_days))
        .withColumn("inactive_at", lapse_time(gap_days, max_event_time))
        .groupBy("customer_id")
        .agg(
            F.max("last_at").alias("latest_at"),
            collect_list(struct(*_ACTIVE_PERIOD_FIELDS)).alias("spells"),
        )
    )


def _explode_active_periods(state_df: DataFrame) -> DataFrame:
    return state_df.select("customer_id", inline("spells"))


def _open_alert_log(spark: SparkSession, folder: str) -> UpsertLog:
    log = BatchLog(
        spark, f"{folder}/inactivity_alerts", _ALERTS_SCHEMA, cluster_by="customer_id"
    )
    return UpsertLog(log, "customer_id")
