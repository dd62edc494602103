"""Inactivity gaps between a customer's purchases.

A gap of a day or more can only start at a day's last purchase and end at a day's first. Lines are
therefore aggregated to one span per customer and day before any window sorts them, which bounds a
customer's window partition by the number of calendar days, regardless of their line count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, when

from tillwise.functions.dates import instant, add_days


def compute_purchase_spans(clean_df: DataFrame) -> DataFrame:
    """Return the first and last purchase time (`first_at`, `last_at`) per known customer and day."""
    return (
        clean_df.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", col("transaction_date").cast("date").alias("day"))
        .agg(
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
        )
        .drop("day")
    )


def sessionise_spans(spans: DataFrame, gap_days: int) -> DataFrame:
    """Merge each customer's spans into sessions where they overlap or are less than `gap_days` apart.

    Sessions are themselves spans and are the only state needed: a new purchase, however
    late it arrives, can only extend a session, merge two, or start a new one.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("first_at", "last_at")
    active_until = F.max("last_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", col("first_at") >= add_days(active_until, gap_days)
        )
        .withColumn("spell", count_if("after_gap").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .drop("spell")
    )


def with_next_purchase(spans: DataFrame) -> DataFrame:
    """Add `next_at`: the start of the customer's next span, null if there is none."""
    return spans.withColumn(
        "next_at",
        lead("first_at").over(Window.partitionBy("customer_id").orderBy("first_at")),
    )


def lapse_time(gap_days: int, now: datetime | None = None) -> Column:
    """Return the time at which inactivity after a span reached `gap_days`, or null if it did not.

    Requires `next_at`. Inactivity after a customer's last span is measured up to `now`, or ignored if `now` is None.
    """
    lapses_at = add_days("last_at", gap_days)
    inactive_until = (
        col("next_at") if now is None else coalesce("next_at", instant(now))
    )
    return when(inactive_until >= lapses_at, lapses_at)
