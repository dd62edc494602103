"""Evaluate forecasts, prediction intervals and risk scores against actual outcomes after the cutoff."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillwise.functions.dates import instant
from tillwise.functions.literals import first_match, local_table
from tillwise.functions.numeric import (
    correlation,
    exact_mean,
    exact_sum,
    is_true,
    round_half_even,
)
from tillwise.operators.ordering import compute_average_ranks
from tillwise.operators.split import filter_after_cutoff
from tillwise.settings import DECISION_DAYS

# Actuals for evaluating a 90-day forecast: revenue over the full holdout period and over its first 90 days.
ACTUAL_REVENUE_COLUMNS = {"holdout": "holdout_revenue", "90d": "revenue_90d"}

# Coverage is acceptable within this many percentage points of the nominal level.
COVERAGE_TOLERANCE_PCT = 5

_BENCHMARK_DECIMALS = {
    "mae": 2,
    "rmse": 2,
    "weighted_mae": 2,
    "spearman": 3,
    "predicted_total": 2,
    "actual_total": 2,
    "bias_pct": 2,
}


def with_outcomes(
    customers: DataFrame,
    clean_df: DataFrame,
    cutoff: datetime,
    days: int = DECISION_DAYS,
) -> DataFrame:
    """Add `holdout_revenue`, `revenue_90d`, `revenue_<days>d` and `inactive_90d` from the lines after the cutoff."""

    def is_within(horizon: int) -> Column:
        return col("transaction_date") <= instant(cutoff + timedelta(days=horizon))

    revenues = {"holdout_revenue": col("revenue")}
    revenues |= {
        f"revenue_{horizon}d": when(is_within(horizon), col("revenue"))
        for horizon in (DECISION_DAYS, days)
    }
    is_inactive = (count_if(is_within(DECISION_DAYS)) == 0).alias("inactive_90d")
    totals = (exact_sum(revenue).alias(name) for name, revenue in revenues.items())
    outcomes = (
        filter_after_cutoff(clean_df, cutoff)
        .groupBy("customer_id")
        .agg(*totals, is_inactive)
    )
    return customers.join(outcomes, "customer_id", "left").fillna(
        dict.fromkeys(revenues, 0.0) | {"inactive_90d": True}
    )


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return sqrt(avg(error * error))


def brier_score() -> Column:
    """Return an aggregate expression for the mean squared error between 90-day risk and observed inactivity."""
    return exact_mean(_risk_error() * _risk_error(), 8)


def benchmark(
    customers: DataFrame,
    predictors: Mapping[str, str],
    actuals: Mapping[str, str] = ACTUAL_REVENUE_COLUMNS,
) -> DataFrame:
    """Compute error metrics, Spearman correlation and bias for each pair of actual and forecast columns.

    `customers` should be materialised. Each column is ranked only once, even if it appears in several pairs.
    """
    pairs = list(product(actuals, predictors))

    def group_by_pair(df: DataFrame) -> GroupedData:
        stack_args = (
            f"{index}, double({actuals[y]}), double({predictors[f]})"
            for index, (y, f) in enumerate(pairs)
        )
        return df.selectExpr(
            f"stack({len(pairs)}, {', '.join(stack_args)}) as (pair, actual, forecast)"
        ).groupBy("pair")

    actual = col("actual")
    forecast = col("forecast")
    abs_error = F.abs(forecast - actual)
    errors = group_by_pair(customers).agg(
        exact_mean(abs_error).alias("mae"),
        root_mean_square(abs_error).alias("rmse"),
        try_divide(
            exact_sum(abs_error * (actual + 1), 8), exact_sum(actual) + F.count("*")
        ).alias("weighted_mae"),
        exact_sum(forecast).alias("predicted_total"),
        exact_sum(actual).alias("actual_total"),
        (
            100 * exact_sum(forecast - actual) / greatest(exact_sum(actual), lit(1.0))
        ).alias("bias_pct"),
    )
    ranks = compute_average_ranks(
        customers, "customer_id", [*actuals.values(), *predictors.values()]
    )
    correlations = group_by_pair(ranks).agg(
        correlation(actual, forecast).alias("spearman")
    )
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    metrics = (
        round_half_even(name, decimals).alias(name)
        for name, decimals in _BENCHMARK_DECIMALS.items()
    )
    return (
        local_table(
            customers.sparkSession,
            indexed_pairs,
            "pair int, actuals string, predictor string",
        )
        .join(errors.join(correlations, "pair"), "pair", "left")
        .fillna(0.0, ["predicted_total", "actual_total", "bias_pct"])
        .select("actuals", "predictor", *metrics)
    )


def interval_coverage(
    customers: DataFrame,
    actuals: Mapping[str, str] = ACTUAL_REVENUE_COLUMNS,
    nominal_pct: int = 80,
) -> DataFrame:
    """Compute how often each actual revenue column falls inside, below and above the prediction intervals."""
    lower = col(f"clv_lower_{nominal_pct}pct")
    upper = col(f"clv_upper_{nominal_pct}pct")
    total_count = F.count("*")

    def to_percent(count: Column) -> Column:
        return round_half_even(try_divide(100 * count, total_count), 2)

    def compute_coverage(name: str, actual: Column) -> Column:
        covered_count = count_if(actual.between(lower, upper))
        coverage_gap = try_divide(
            100 * covered_count - nominal_pct * total_count, total_count
        )
        return struct(
            lit(name).alias("actuals"),
            total_count.alias("customers"),
            to_percent(covered_count).alias("inside_pct"),
            to_percent(count_if(actual < lower)).alias("below_pct"),
            to_percent(count_if(actual > upper)).alias("above_pct"),
            round_half_even(to_percent(covered_count) - nominal_pct, 2).alias(
                "coverage_gap"
            ),
            is_true(F.abs(coverage_gap) <= COVERAGE_TOLERANCE_PCT).alias(
                "within_tolerance"
            ),
        )

    records = array(
        *(compute_coverage(name, col(column)) for name, column in actuals.items())
    )
    return customers.agg(records.alias("records")).select(inline("records"))


def calibration(customers: DataFrame, bins: int = 5) -> DataFrame:
    """Compare predicted and observed 90-day inactivity in each non-empty risk bin, with the overall Brier score.

    Bin edges are floating-point multiples of the bin width. With five bins, the fourth edge is slightly
    above 0.6, so a risk of exactly 0.6 falls in the 0.40-0.60 bin, consistent with the risk tiers.
    """
    risk = col("inactivity_prob_90d")
    observed = col("inactive_90d").cast("double")
    upper_edges = {
        f"{low:.2f}-{high:.2f}": high
        for low, high in pairwise(np.linspace(0, 1, bins + 1).tolist())
    }
    bin_label = first_match(
        ((risk < high, name) for name, high in upper_edges.items()),
        list(upper_edges)[-1],
    )
    bin_stats = customers.groupBy(bin_label.alias("bin_label")).agg(
        F.count("*").alias("customers"),
        round_half_even(exact_mean(risk), 3).alias("mean_predicted_prob"),
        round_half_even(avg(observed), 3).alias("observed_inactivity_rate"),
        round_half_even(F.abs(exact_mean(_risk_error())), 3).alias(
            "abs_calibration_gap"
        ),
        exact_sum(_risk_error() * _risk_error(), 8).alias("squared_errors"),
    )
    global_window = Window.partitionBy()
    overall_brier = exact_sum("squared_errors", 8, over=global_window) / F.sum(
        "customers"
    ).over(global_window)
    return bin_stats.withColumn("brier_score", round_half_even(overall_brier, 4)).drop(
        "squared_errors"
    )


def sparse_history_errors(
    customers: DataFrame, actual_col: str = "holdout_revenue", max_depth: int = 4
) -> DataFrame:
    """Compute CLV forecast errors grouped by the number of historical purchase days, capped at `max_depth`."""
    abs_error = F.abs(col("clv_expected_90d") - col(actual_col))
    metrics = {
        "actual_mean": exact_mean(actual_col),
        "predicted_mean": exact_mean("clv_expected_90d"),
        "mae": exact_mean(abs_error),
        "rmse": root_mean_square(abs_error),
    }
    history_depth = least(col("frequency") + 1, lit(max_depth)).cast("int")
    return customers.groupBy(history_depth.alias("history_depth")).agg(
        F.count("*").alias("customers"),
        *(round_half_even(metric, 2).alias(name) for name, metric in metrics.items()),
    )


def _risk_error() -> Column:
    return col("inactivity_prob_90d") - col("inactive_90d").cast("double")
