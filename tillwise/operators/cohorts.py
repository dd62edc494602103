"""Monthly acquisition cohorts: retention and revenue by calendar months since the first purchase.

The summary has one row per cohort and period, so derived tables stay small regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    dense_rank,
    first,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    raise_error,
    rint,
    stddev_samp,
    when,
    xxhash64,
)

from tillwise.functions.dates import month_label, month_number, month_start
from tillwise.functions.numeric import exact_mean, exact_sum, round_half_even
from tillwise.operators.joins import look_up
from tillwise.operators.ordering import top_n_per_group
from tillwise.settings import CleaningRules

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

_COHORT_CELL_KEY = ["cohort_month", "cohort_period"]


def compute_cohort_activity(clean_df: DataFrame) -> DataFrame:
    """Compute active customers, revenue and retention for each cohort and period with purchases.

    Lines are pre-aggregated to one row per customer and month before cohorts are assigned.
    """
    monthly_df = (
        _customer_lines_with_month(clean_df)
        .groupBy("customer_id", "month")
        .agg(exact_sum("revenue").alias("revenue"))
    )
    cells = _aggregate_cohort_cells(
        _with_cohort(monthly_df),
        count("*").alias("active_customers"),
        exact_sum("revenue").alias("total_revenue"),
    )
    cohort_size = first("active_customers").over(_cumulative_window())
    cumulative_revenue = exact_sum("total_revenue", over=_cumulative_window())
    return cells.withColumns(
        {
            "cohort_size": cohort_size,
            "retention_rate": round_half_even(col("active_customers") / cohort_size, 4),
            "revenue_per_customer": round_half_even(
                col("total_revenue") / cohort_size, 2
            ),
            "cumulative_revenue": cumulative_revenue,
            "cumulative_clv": round_half_even(cumulative_revenue / cohort_size, 2),
        }
    )


def cohort_summary(clean_df: DataFrame) -> DataFrame:
    """Extend `compute_cohort_activity` with `total_orders`, counting invoices shared by customers only once.

    The input (lines, or preferably receipts) is scanned three times and should be materialised.
    """
    orders = _aggregate_cohort_cells(
        _join_lines_to_cohorts(clean_df),
        count_distinct("invoice_id").alias("total_orders"),
    )
    activity = compute_cohort_activity(clean_df)
    leading_cols = [*_COHORT_CELL_KEY, "active_customers"]
    return activity.join(orders, _COHORT_CELL_KEY).select(
        *leading_cols, "total_orders", *activity.drop(*leading_cols).columns
    )


def approx_cohort_summary(clean_df: DataFrame) -> DataFrame:
    """Summarise cohorts with HyperLogLog estimates of distinct customers, orders and products.

    Line counts and revenue are exact. Cohorts are joined before aggregating, so each task shuffles
    one set of sketches per cohort and period, regardless of the number of customers.
    """

    def estimate_distinct(col_name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(xxhash64(col_name), SKETCH_BITS)
        # Union the sketch with itself so the estimate depends only on its registers, not on insertion order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    cells = _aggregate_cohort_cells(
        _join_lines_to_cohorts(clean_df),
        count("*").alias("line_count"),
        exact_sum("revenue").alias("total_revenue"),
        estimate_distinct("customer_id").alias("active_customers"),
        estimate_distinct("invoice_id").alias("total_orders"),
        estimate_distinct("stock_code").alias("unique_products"),
    )
    cohort_size = first("active_customers").over(_cumulative_window())
    return cells.withColumn(
        "retention_rate", least(col("active_customers") / cohort_size, lit(1.0))
    )


def repeat_progression(clean_df: DataFrame) -> DataFrame:
    """Compute the share of each cohort that has purchased on a second day by the end of each period.

    Returns a row for period 0 and for each later period in which that share increased.
    """
    days = _customer_lines_with_month(clean_df).select(
        "customer_id", "month", col("transaction_date").cast("date").alias("day")
    )
    first_two_visits = top_n_per_group(
        days.distinct(), "visit_no", ["day"], ["customer_id"], 2
    )
    cells = _aggregate_cohort_cells(
        _with_cohort(first_two_visits),
        count_if(col("visit_no") == 1).alias("newcomers"),
        count_if(col("visit_no") == 2).alias("new_repeat_customers"),
    )
    cohort_size, repeat_count = (
        F.sum(name).over(_cumulative_window())
        for name in ("newcomers", "new_repeat_customers")
    )
    metrics = {
        "cohort_size": cohort_size,
        "repeat_customers": repeat_count,
        "repeat_share": repeat_count / cohort_size,
    }
    return cells.withColumns(metrics).drop("newcomers")


def retention_matrix(
    summary: DataFrame, periods: int = CleaningRules().last_period
) -> DataFrame:
    """Pivot retention by cohort (rows) and period 0 to `periods` (columns). Cells without purchases are null."""
    return _build_cohort_matrix(summary, "retention_rate", periods)


def revenue_matrix(
    summary: DataFrame, periods: int = CleaningRules().last_period
) -> DataFrame:
    """Pivot revenue by cohort (rows) and period 0 to `periods` (columns). Cells without purchases are 0."""
    return _build_cohort_matrix(summary, "total_revenue", periods).fillna(0.0)


def cohort_stability(summary: DataFrame) -> DataFrame:
    """Return a single-row summary of how size and period 1 retention vary across cohorts."""
    cohort_size = when(col("cohort_period") == 0, col("cohort_size"))
    retention = when(col("cohort_period") == 1, col("retention_rate"))
    retention_stats = {
        "avg_period_1_retention": exact_mean(retention),
        "std_period_1_retention": stddev_samp(rint(retention * 1e4)) / 1e4,
        "period_1_retention_min": F.min(retention),
        "period_1_retention_max": F.max(retention),
    }
    return summary.agg(
        count(cohort_size).alias("total_cohorts"),
        round_half_even(avg(cohort_size), 1).alias("avg_cohort_size"),
        F.min(cohort_size).alias("min_cohort_size"),
        F.max(cohort_size).alias("max_cohort_size"),
        *(
            coalesce(round_half_even(value, 4), lit(0.0)).alias(name)
            for name, value in retention_stats.items()
        ),
    )


def cohort_curves(
    summary: DataFrame,
    heat_periods: int = 12,
    curve_cohorts: int | Sequence[str] = 6,
    revenue_periods: int = 12,
) -> DataFrame:
    """Return long-format chart data: `heat` and `retention` in percent, and cumulative `revenue` per customer.

    `curve_cohorts` selects the retention curves: either specific cohort months, or a count of the earliest cohorts.
    """
    by_count = isinstance(curve_cohorts, int)
    has_curve = (
        col("cohort_no") <= curve_cohorts
        if by_count
        else col("cohort_month").isin(list(curve_cohorts))
    )
    ranked_df = summary.withColumns(
        {
            "period_no": dense_rank().over(Window.orderBy("cohort_period")),
            "cohort_no": dense_rank().over(Window.orderBy("cohort_month")),
        }
    )
    retention_pct = col("retention_rate") * 100
    charts = {
        "heat": when(
            col("period_no") <= heat_periods, round_half_even(retention_pct, 1)
        ),
        "retention": when(has_curve, round_half_even(retention_pct, 2)),
        "revenue": when(col("cohort_period") <= revenue_periods, col("cumulative_clv")),
    }
    points = ranked_df.withColumns(charts).unpivot(
        ["cohort_month", "cohort_period"], list(charts), "chart", "chart_value"
    )
    return points.dropna().select(
        "chart", "cohort_month", "cohort_period", "chart_value"
    )


def _customer_lines_with_month(clean_df: DataFrame) -> DataFrame:
    return clean_df.filter(col("customer_id").isNotNull()).withColumn(
        "month", month_number("transaction_date")
    )


def _join_lines_to_cohorts(clean_df: DataFrame) -> DataFrame:
    sales = _customer_lines_with_month(clean_df)
    cohorts = sales.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    return look_up(
        sales, cohorts, ["customer_id"], spread_by=["invoice_id", "transaction_date"]
    )


def _with_cohort(customer_months: DataFrame) -> DataFrame:
    return customer_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )


def _cumulative_window() -> WindowSpec:
    return Window.partitionBy("cohort_month").orderBy("cohort_period")


def _aggregate_cohort_cells(df: DataFrame, *measures: Column) -> DataFrame:
    cells = df.groupBy("cohort", "month").agg(*measures)
    return cells.select(
        month_label(month_start(col("cohort"))).alias("cohort_month"),
        (col("month") - col("cohort")).alias("cohort_period"),
        *cells.columns[2:],
    )


def _build_cohort_matrix(summary: DataFrame, measure: str, periods: int) -> DataFrame:
    """Pivot `measure` by cohort and period, failing at execution time if a period exceeds `periods`.

    `CleaningRules.last_period` is large enough to cover every valid line.
    """
    label = format_string("period_%d", "cohort_period")
    range_error = raise_error(concat(lit("the matrix has no column for "), label))
    labelled_df = summary.withColumn(
        "period", when(col("cohort_period") <= periods, label).otherwise(range_error)
    )
    period_cols = [f"period_{period}" for period in range(periods + 1)]
    return labelled_df.groupBy("cohort_month").pivot("period", period_cols).max(measure)
