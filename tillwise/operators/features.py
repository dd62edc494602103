"""Orders and point-in-time customer features.

Lines are rolled up in steps: to orders, to purchase days, to customers. Every step aggregates
before its shuffle, and a customer has at most one row per calendar day by the time their rows
meet, so a wholesale account with a third of all lines is no heavier there than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillwise.functions.dates import days_between, instant, month_label, month_number
from tillwise.functions.literals import first_match
from tillwise.functions.numeric import REVENUE_PLACES, exact_sum, round_half_even
from tillwise.operators.split import filter_up_to_cutoff

# What the models and the segment rules need to know about a customer.
BEHAVIOUR_COLUMNS = (
    "frequency",
    "recency_days",
    "customer_tenure_days",
    "days_since_last_purchase",
    "monetary_value",
    "average_order_value",
    "total_revenue",
)

FEATURE_SCHEMA = (
    "customer_id string, first_purchase_date timestamp_ntz, last_purchase_date timestamp_ntz, "
    "customer_tenure_days double, recency_days double, days_since_last_purchase double, frequency bigint, "
    "total_orders bigint, monetary_value double, total_revenue double, average_order_value double, "
    "cohort_month string, country string, unique_products bigint, active_months bigint, "
    "purchase_frequency double"
)
FEATURE_COLUMNS = tuple(column.split()[0] for column in FEATURE_SCHEMA.split(","))

ORDER_KEY = ("customer_id", "invoice_id")
RECEIPT_SCHEMA = "customer_id string, invoice_id string, transaction_date timestamp_ntz, revenue double"


def roll_up_receipts(clean: DataFrame) -> DataFrame:
    """The `revenue` of each customer, invoice and `transaction_date`.

    Behaviour, cohorts, survival targets and outcomes come out the same from these few rows as
    from the lines. A job that needs several of them stores the receipts and shuffles lines once.
    """
    return clean.groupBy(*ORDER_KEY, "transaction_date").agg(
        exact_sum("revenue").alias("revenue")
    )


def roll_up_orders(clean: DataFrame) -> DataFrame:
    """One row per customer and invoice: its time, revenue, size and country."""
    return _aggregate_orders(
        clean,
        F.sum("quantity").alias("order_items"),
        count_distinct("stock_code").alias("order_unique_skus"),
        min_by("country", "line_id").alias("country"),
    )


def summarise_purchases(clean: DataFrame) -> DataFrame:
    """Each customer's features that do not depend on a cutoff, from clean lines or receipts."""
    return _summarise_days(_aggregate_purchase_days(_aggregate_orders(clean)))


def compute_customer_behaviour(clean: DataFrame, cutoff: datetime) -> DataFrame:
    """`BEHAVIOUR_COLUMNS` of every customer at the cutoff, from clean lines or receipts."""
    summary = summarise_purchases(_filter_customer_history(clean, cutoff))
    return _with_cutoff_features(summary, instant(cutoff)).select(
        "customer_id", *BEHAVIOUR_COLUMNS
    )


def customer_features(clean: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """`FEATURE_SCHEMA` from the lines up to the cutoff, which defaults to the latest line."""
    return compute_features_with_lineage(
        clean, cutoff or get_latest_purchase_time(clean) or datetime.min
    ).select(*FEATURE_COLUMNS)


def compute_features_with_lineage(clean: DataFrame, cutoff: datetime) -> DataFrame:
    """`customer_features` with `latest_line_at`: the time of the latest line that went into them.

    The lines are read twice, so pass a stored table.
    """
    lines = _filter_customer_history(clean, cutoff)
    latest_line = F.max("latest_line_at").alias("latest_line_at")
    orders = _aggregate_orders(
        _preaggregate_orders(lines),
        min_by("country", "line_id").alias("country"),
        latest_line,
    )
    latest_order = F.max(struct("order_date", "invoice_id", "country")).alias(
        "latest_order"
    )
    days = _aggregate_purchase_days(orders, latest_order, latest_line)
    summary = _summarise_days(
        days, F.max("latest_order")["country"].alias("country"), latest_line
    )
    breadth = lines.groupBy("customer_id").agg(
        count_distinct("stock_code").alias("unique_products"),
        count_distinct(month_number("transaction_date")).alias("active_months"),
    )
    features = summary.withColumn("cohort_month", month_label("first_purchase_date"))
    # Every customer has both. As an outer join, it is dropped for a reader that needs no breadth.
    return advance_features_to_cutoff(
        features.join(breadth, "customer_id", "left"), cutoff, "latest_line_at"
    )


def advance_features_to_cutoff(
    features: DataFrame, cutoff: datetime, *extra: str
) -> DataFrame:
    """Move the features of customers who have bought nothing new to a later cutoff, keeping `extra` columns."""
    orders_per_month = 30 * col("total_orders") / col("customer_tenure_days")
    aged = _with_cutoff_features(features, instant(cutoff))
    return aged.withColumn(
        "purchase_frequency", round_half_even(orders_per_month, 3)
    ).select(*FEATURE_COLUMNS, *extra)


def get_latest_purchase_time(clean: DataFrame) -> datetime | None:
    """The time of the latest line, None without lines."""
    return clean.agg(F.max("transaction_date")).first()[0]


def build_behaviour_snapshots(
    clean: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """`BEHAVIOUR_COLUMNS` and `total_orders` of every customer at each cutoff (column `as_of`).

    Lines are read and shuffled once, however many cutoffs there are: each is tagged with the
    first cutoff that sees it, and later cutoffs get running totals.
    """
    return _accumulate_snapshots(_compute_daily_increments(clean, cutoffs), cutoffs)


def build_feature_snapshots(clean: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """`behaviour_snapshots` with the number of distinct products bought up to each cutoff."""
    new_products = (
        _with_first_cutoff(clean, cutoffs)
        .groupBy("customer_id", "stock_code")
        .agg(F.min("seen_from").alias("seen_from"))
        .groupBy("customer_id", "seen_from")
        .agg(count("*").alias("unique_products"))
    )
    gains = _compute_daily_increments(clean, cutoffs).unionByName(
        new_products, allowMissingColumns=True
    )
    return _accumulate_snapshots(gains, cutoffs, "unique_products")


def snapshot_at(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """The rows of one cutoff."""
    return snapshots.filter(col("as_of") == instant(cutoff))


def _filter_customer_history(clean: DataFrame, cutoff: datetime) -> DataFrame:
    """The lines up to the cutoff, less those of guests if the cleaning rules kept any."""
    return filter_up_to_cutoff(clean, cutoff).filter(col("customer_id").isNotNull())


def _with_first_cutoff(clean: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Add `seen_from`: the index of the earliest cutoff that is not before the line."""
    seen = [
        (col("transaction_date") <= instant(at), index)
        for index, at in enumerate(sorted(set(cutoffs)))
    ]
    return _filter_customer_history(clean, max(cutoffs)).withColumn(
        "seen_from", first_match(seen)
    )


def _compute_daily_increments(
    clean: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """What each purchase day of a customer gains at the cutoff with index `seen_from`."""
    parts = _aggregate_orders(_with_first_cutoff(clean, cutoffs), by=["seen_from"])
    # An order that straddles a cutoff has a part on each side; it counts once, at its earliest time.
    placed = parts.withColumn(
        "placed_at", F.min("order_date").over(Window.partitionBy(*ORDER_KEY))
    )
    return placed.groupBy(
        "customer_id", "seen_from", col("placed_at").cast("date").alias("day")
    ).agg(
        F.min("placed_at").alias("first_order"),
        F.max("placed_at").alias("last_order"),
        count_if(col("order_date") == col("placed_at")).alias("orders"),
        exact_sum("order_revenue").alias("revenue"),
    )


def _accumulate_snapshots(
    gains: DataFrame, cutoffs: Sequence[datetime], *counts: str
) -> DataFrame:
    """Add up `_daily_gains` to each cutoff, along with `counts` from rows that have no day.

    A customer's window holds at most days x cutoffs rows, and only finished totals are repeated.
    """
    instants = [instant(at) for at in sorted(set(cutoffs))]
    day = col("day")
    by_day = Window.partitionBy("customer_id").orderBy("day", "seen_from")
    by_cutoff = Window.partitionBy("customer_id").orderBy("seen_from")
    so_far = by_cutoff.rowsBetween(Window.unboundedPreceding, 0)
    marked = gains.withColumns(
        {
            "is_new_day": ~day.eqNullSafe(lag(day).over(by_day)),
            "is_first_day": day == F.min(day).over(by_day),
        }
    )
    orders = F.sum("orders").over(so_far)
    revenue = exact_sum("revenue", over=so_far)
    first_orders, first_revenue = (
        when(col("is_first_day"), col(name)) for name in ("orders", "revenue")
    )
    totals = marked.select(
        "customer_id",
        "seen_from",
        lead("seen_from", default=len(instants)).over(by_cutoff).alias("seen_until"),
        F.min("first_order").over(so_far).alias("first_purchase_date"),
        F.max("last_order").over(so_far).alias("last_purchase_date"),
        (F.sum(col("is_new_day").cast("int")).over(so_far) - 1).alias("frequency"),
        orders.alias("total_orders"),
        revenue.alias("revenue"),
        (orders - F.sum(first_orders).over(so_far)).alias("repeat_orders"),
        (revenue - exact_sum(first_revenue, over=so_far)).alias("repeat_revenue"),
        *(F.sum(name).over(so_far).alias(name) for name in counts),
    )
    # Totals hold until the next gain. Of the rows of one cutoff, that leaves only the last, which has them all.
    holding = F.slice(
        array(*instants), col("seen_from") + 1, col("seen_until") - col("seen_from")
    )
    snapshots = _with_cutoff_features(
        _with_measures(totals).withColumn("as_of", explode(holding)), col("as_of")
    )
    return snapshots.select(
        "as_of", "customer_id", *BEHAVIOUR_COLUMNS, "total_orders", *counts
    )


def _preaggregate_orders(lines: DataFrame) -> DataFrame:
    """A few rows per order, which keep its times, its revenue and the first `line_id` of each country.

    As keys rather than values, the country and the leading fields of a composite id leave this a hash
    aggregate. Only orders are ever sorted.
    """
    kind = lines.schema["line_id"].dataType
    line_id = col("line_id")
    *leading, last = (
        [line_id[name] for name in kind.names]
        if isinstance(kind, StructType)
        else [line_id]
    )
    origin = {f"_origin_{place}": field for place, field in enumerate(leading)}
    return (
        lines.withColumns(origin)
        .groupBy(*ORDER_KEY, "country", *origin)
        .agg(
            F.min("transaction_date").alias("transaction_date"),
            F.max("transaction_date").alias("latest_line_at"),
            (struct(*origin, F.min(last)) if origin else F.min(last)).alias("line_id"),
            exact_sum("revenue").alias("revenue"),
        )
    )


def _aggregate_orders(
    clean: DataFrame, *extra: Column, by: Sequence[str] = ()
) -> DataFrame:
    return clean.groupBy(*ORDER_KEY, *by).agg(
        F.min("transaction_date").alias("order_date"),
        exact_sum("revenue").alias("order_revenue"),
        *extra,
    )


def _aggregate_purchase_days(orders: DataFrame, *extra: Column) -> DataFrame:
    return orders.groupBy(
        "customer_id", col("order_date").cast("date").alias("day")
    ).agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        count("*").alias("orders"),
        exact_sum("order_revenue").alias("revenue"),
        *extra,
    )


def _summarise_days(days: DataFrame, *extra: Column) -> DataFrame:
    totals = days.groupBy("customer_id").agg(
        F.min("first_order").alias("first_purchase_date"),
        F.max("last_order").alias("last_purchase_date"),
        (count("*") - 1).alias("frequency"),
        F.sum("orders").alias("total_orders"),
        exact_sum("revenue").alias("revenue"),
        (F.sum("orders") - min_by("orders", "day")).alias("repeat_orders"),
        (exact_sum("revenue") - min_by("revenue", "day")).alias("repeat_revenue"),
        *extra,
    )
    return _with_measures(totals)


def _with_measures(totals: DataFrame) -> DataFrame:
    repeat_revenue = round_half_even("repeat_revenue", REVENUE_PLACES)
    measures = {
        "recency_days": days_between("first_purchase_date", "last_purchase_date"),
        "monetary_value": repeat_revenue / greatest("repeat_orders", lit(1)),
        "total_revenue": col("revenue"),
        "average_order_value": col("revenue") / col("total_orders"),
    }
    rounded = totals.withColumns(
        {name: round_half_even(value, 2) for name, value in measures.items()}
    )
    return rounded.drop("revenue", "repeat_orders", "repeat_revenue")


def _with_cutoff_features(summary: DataFrame, cutoff: Column) -> DataFrame:
    tenure = greatest(days_between("first_purchase_date", cutoff), lit(1.0))
    return summary.withColumns(
        {
            "customer_tenure_days": round_half_even(tenure, 2),
            "days_since_last_purchase": round_half_even(
                days_between("last_purchase_date", cutoff), 2
            ),
        }
    )
