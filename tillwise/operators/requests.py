"""Validate what-if requests and upsert them into a copy of the customer table."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct, when

from tillwise.functions.literals import first_match
from tillwise.operators.features import BEHAVIOUR_COLUMNS
from tillwise.operators.joins import look_up

MIN_AMOUNT = 0.01

# Inclusive (min, max) bounds for each request field.
ALLOWED_RANGES = {
    "frequency": (0, 500),
    "recency_days": (0, 5_000),
    "customer_tenure_days": (1, 5_000),
    "days_since_last_purchase": (0, 5_000),
    "monetary_value": (MIN_AMOUNT, 50_000),
    "average_order_value": (MIN_AMOUNT, 50_000),
    "total_revenue": (MIN_AMOUNT, 1_000_000),
}

ACCEPTED_STATUSES = ("update", "insert")


def fill_missing_behaviour(
    get_requested: Callable[[str], Column], get_saved: Callable[[str], Column]
) -> dict[str, Column]:
    """Build an edited customer's `BEHAVIOUR_COLUMNS` from the requested and saved values.

    A missing value falls back to the saved one, clamped to the allowed minimum. Tenure is then
    increased if needed to cover the purchase history.
    """
    values = {
        name: coalesce(get_requested(name), greatest(get_saved(name), lit(min_value)))
        for name, (min_value, _) in ALLOWED_RANGES.items()
    }
    tenure = greatest(
        values["customer_tenure_days"],
        values["recency_days"],
        values["days_since_last_purchase"] + 1,
    )
    return values | {"customer_tenure_days": tenure}


def validate_requests(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Drop exact duplicate requests and add a `status`. A customer may still have several requests.

    Missing behaviour values are filled in for accepted requests; all are set to null for rejected ones.
    """
    saved_df = customers.select(
        "customer_id", struct(*BEHAVIOUR_COLUMNS).alias("saved")
    )
    matched_df = saved_df.join(requests.select("customer_id").distinct(), "customer_id")
    out_of_range = [
        ~col(name).between(*bounds) for name, bounds in ALLOWED_RANGES.items()
    ]
    status = first_match(
        [
            (coalesce("customer_id", lit("")) == "", "no_customer"),
            (reduce(operator.or_, out_of_range), "out_of_range"),
            (col("saved").isNotNull(), "update"),
            (
                reduce(
                    operator.and_, (col(name).isNotNull() for name in BEHAVIOUR_COLUMNS)
                ),
                "insert",
            ),
        ],
        "unknown_customer",
    )
    filled_values = fill_missing_behaviour(col, col("saved").getField)
    return (
        look_up(
            requests.distinct(), matched_df, ["customer_id"], spread_by=["request_id"]
        )
        .withColumn("status", status)
        .withColumns(
            {name: when(is_accepted(), value) for name, value in filled_values.items()}
        )
        .drop("saved")
    )


def is_accepted() -> Column:
    """Return a condition that is true when a validated request can be scored."""
    return col("status").isin(*ACCEPTED_STATUSES)


def apply_requests(customers: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Upsert each customer's latest accepted request into `customers` and add a `row_status`.

    Non-behaviour columns pass through unchanged and are null for inserted customers.
    """
    latest_request = max_by(
        struct("status", *BEHAVIOUR_COLUMNS), struct("submitted_at", "request_id")
    )
    edits = (
        validated_df.filter(is_accepted())
        .groupBy("customer_id")
        .agg(latest_request.alias("edit"))
    )
    updated_columns = {
        name: coalesce(col("edit")[name], name) for name in BEHAVIOUR_COLUMNS
    }
    return (
        customers.join(edits, "customer_id", "full")
        .withColumns(
            {**updated_columns, "row_status": coalesce("edit.status", lit("none"))}
        )
        .drop("edit")
    )
