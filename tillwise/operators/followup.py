"""Revenue from contacted and non-contacted customers before and after each logged campaign.

Customers are not cross-joined with campaigns. Each purchase day contributes to a range of start dates, so
the population metrics for every date are running sums over the calendar. Only contacted customers are joined
to their purchases; the non-contacted metrics are derived by subtraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    expr,
    first,
    greatest,
    inline,
    lag,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from tillwise.functions.dates import instant
from tillwise.functions.numeric import REVENUE_PLACES, is_true
from tillwise.operators.joins import look_up
from tillwise.settings import DECISION_DAYS
from tillwise.sources.storage import materialise_as_table

_CAMPAIGN_KEY = ["campaign_id", "campaign_date"]
_METRICS = ("customers", "buyers_after", "revenue_before", "revenue_after")

# Differences of large totals must be exact, so all metrics are computed in integer units.
_REVENUE_UNITS_TYPE = "decimal(28,0)"
_UNITS_PER_POUND = 10.0**REVENUE_PLACES


def campaign_followup(
    clean_df: DataFrame, contacts: DataFrame, window_days: int = DECISION_DAYS
) -> DataFrame:
    """Return a contacted and a non-contacted row per campaign and date, for customers who had bought by its start.

    A campaign starts at midnight. Each window of `window_days` is start-exclusive and end-inclusive.
    `window_complete` indicates whether the data extends to the end of the post-campaign window.
    """
    purchases = materialise_as_table(_aggregate_purchase_days(clean_df))
    (latest_purchase_at,) = purchases.agg(F.max("latest")).first()
    contacted_metrics = _aggregate_contacted_metrics(
        contacts.select(*_CAMPAIGN_KEY, "customer_id").distinct(),
        purchases,
        window_days,
    )
    population_metrics = _aggregate_population_metrics(
        purchases, contacts.select("campaign_date").distinct(), window_days
    )

    def build_group_struct(contacted: bool) -> Column:
        non_contacted_metrics = (
            (col("everyone")[name] - col(name)).alias(name) for name in _METRICS
        )
        return struct(
            lit(contacted).alias("contacted"),
            *(_METRICS if contacted else non_contacted_metrics),
        )

    def to_pounds(units: Column) -> Column:
        return units.cast("double") / _UNITS_PER_POUND

    joined_df = look_up(
        contacted_metrics,
        population_metrics,
        ["campaign_date"],
        spread_by=["campaign_id"],
    )
    revenue_before = col("revenue_before")
    revenue_after = col("revenue_after")
    last_day = (
        instant(latest_purchase_at).cast("date")
        if latest_purchase_at
        else lit(None).cast("date")
    )
    return joined_df.select(
        *_CAMPAIGN_KEY,
        inline(array(build_group_struct(True), build_group_struct(False))),
    ).select(
        *_CAMPAIGN_KEY,
        "contacted",
        col("customers").cast("bigint"),
        col("buyers_after").cast("bigint"),
        to_pounds(revenue_before).alias("revenue_before"),
        to_pounds(revenue_after).alias("revenue_after"),
        try_divide(
            to_pounds(revenue_after - revenue_before), col("customers").cast("double")
        ).alias("change_per_customer"),
        is_true(datediff(last_day, "campaign_date") >= window_days).alias(
            "window_complete"
        ),
    )


def _aggregate_purchase_days(clean_df: DataFrame) -> DataFrame:
    """Sum revenue by customer and `day` (the timestamp rounded up to midnight), adding `first_day` and `previous_day`."""
    day = (col("transaction_date") - expr("interval 1 microsecond")).cast("date") + 1
    units = F.sum(
        rint(col("revenue") * _UNITS_PER_POUND).cast("bigint").cast("decimal(18,0)")
    )
    grouped_by_day = clean_df.dropna(subset="customer_id").groupBy(
        "customer_id", day.alias("day")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return grouped_by_day.agg(
        units.alias("units"), F.max("transaction_date").alias("latest")
    ).withColumns(
        {
            "first_day": first("day").over(customer_window),
            "previous_day": lag("day").over(customer_window),
        }
    )


def _metric_contributions(window_days: int) -> dict[str, tuple[Column, Column, Column]]:
    """Map each metric to a purchase day's contribution and its campaign date range [start, end); a null end is open."""
    day = col("day")
    units = col("units")
    is_repeat = col("previous_day").isNotNull()
    return {
        "customers": (
            (~is_repeat).cast(_REVENUE_UNITS_TYPE),
            day,
            lit(None).cast("date"),
        ),
        "buyers_after": (
            is_repeat.cast(_REVENUE_UNITS_TYPE),
            greatest("previous_day", day - window_days),
            day,
        ),
        "revenue_before": (units, day, day + window_days),
        "revenue_after": (units, greatest("first_day", day - window_days), day),
    }


def _aggregate_contacted_metrics(
    contacts: DataFrame, purchases: DataFrame, window_days: int
) -> DataFrame:
    campaign_date = col("campaign_date")
    metric_aggs = (
        F.sum(
            when(
                (start <= campaign_date) & ~is_true(campaign_date >= end), amount
            ).otherwise(0)
        ).alias(name)
        for name, (amount, start, end) in _metric_contributions(window_days).items()
    )
    return (
        contacts.join(purchases, "customer_id", "left")
        .groupBy(*_CAMPAIGN_KEY)
        .agg(*metric_aggs)
    )


def _aggregate_population_metrics(
    purchases: DataFrame, campaign_dates: DataFrame, window_days: int
) -> DataFrame:
    """Compute population metrics (`everyone`) per start date. The unpartitioned window has only one row per date."""
    delta_structs = [
        struct(
            date.alias("campaign_date"),
            lit(metric_index).alias("figure"),
            delta.alias("change"),
        )
        for metric_index, (amount, start, end) in enumerate(
            _metric_contributions(window_days).values()
        )
        for date, delta in ((start, amount), (end, -amount))
    ]
    deltas = (
        purchases.select(inline(array(*delta_structs)))
        .dropna()
        .unionByName(campaign_dates, allowMissingColumns=True)
    )
    daily_deltas = deltas.groupBy("campaign_date").agg(
        *(
            F.sum(when(col("figure") == i, col("change")).otherwise(0)).alias(name)
            for i, name in enumerate(_METRICS)
        )
    )
    running_totals = (
        F.sum(name).over(Window.orderBy("campaign_date")).alias(name)
        for name in _METRICS
    )
    return daily_deltas.select(
        "campaign_date", struct(*running_totals).alias("everyone")
    )
