"""Data quality reports: raw table column profiles, daily counts and alerts, and customer returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    isnan,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tillwise.functions.numeric import finite_or_null, is_true
from tillwise.operators.cleaning import LINE_KEY, has_valid_date, is_cancelled
from tillwise.operators.quantiles import exact_quantiles
from tillwise.settings import CleaningRules

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with missing-value counts and summary statistics of finite numeric values."""
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    quantiles = (
        exact_quantiles(df, dict.fromkeys(numeric_cols, list(QUARTILES.values())))
        if numeric_cols
        else {}
    )

    def build_profile(name: str) -> Column:
        is_numeric = name in numeric_cols
        is_missing = col(name).isNull() | (isnan(name) if is_numeric else lit(False))
        value = finite_or_null((col(name) if is_numeric else lit(None)).cast("double"))
        quartiles = (
            lit(quantiles[name].at[level] if is_numeric else None)
            .cast("double")
            .alias(label)
            for label, level in QUARTILES.items()
        )
        return struct(
            lit(name).alias("column_name"),
            count_if(~is_missing).alias("filled_rows"),
            count_if(is_missing).alias("null_rows"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            *quartiles,
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(build_profile, columns)).alias("profiles")).select(
        inline("profiles")
    )


def daily_quality_counts(
    typed_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count anomalies per sale day, grouping all invalid dates under `invalid`. Also supports streaming input."""
    quantity = col("quantity")
    price = col("unit_price")
    is_outlier = (quantity > rules.max_quantity_outlier) | (
        price > rules.max_price_outlier
    )
    day = when(has_valid_date(rules), col("transaction_date").cast("date"))
    counts = typed_df.groupBy(day.alias("sale_day")).agg(
        count("*").alias("line_count"),
        count_if(col("customer_id").isNull()).alias("missing_customer_rows"),
        count_if(is_cancelled()).alias("cancelled_rows"),
        count_if(quantity <= 0).alias("non_positive_quantity_rows"),
        count_if(price <= 0).alias("non_positive_price_rows"),
        count_if(is_outlier).alias("outlier_rows"),
    )
    return counts.withColumn(
        "sale_day", coalesce(col("sale_day").cast("string"), lit("invalid"))
    )


def daily_quality_alerts(
    typed_df: DataFrame,
    rules: CleaningRules = CleaningRules(),
    lookback_days: int = 28,
    spike_factor: int = 2,
) -> DataFrame:
    """Compare each day's shares of guest lines and negative prices with those of the lookback period.

    An alert is raised when a share exceeds `spike_factor` times its pooled share over the lookback period.
    """
    daily_counts = (
        typed_df.filter(has_valid_date(rules))
        .groupBy(col("transaction_date").cast("date").alias("day"))
        .agg(
            count("*").alias("lines"),
            count_if(col("customer_id").isNull()).alias("guests"),
            count_if(col("unit_price") < 0).alias("negatives"),
        )
    )

    def sum_current(count_col: str) -> Column:
        return F.sum(when(col("age") == 0, col(count_col)))

    def sum_prior(count_col: str) -> Column:
        return F.sum(when(col("age") > 0, col(count_col)))

    def is_spike(count_col: str) -> Column:
        # Cross-multiply as decimals, so that a share of exactly `spike_factor` times the baseline does not alert.
        current_count, prior_count = (
            sum_fn(count_col).cast("decimal(18,0)")
            for sum_fn in (sum_current, sum_prior)
        )
        return is_true(
            current_count * sum_prior("lines")
            > prior_count * (sum_current("lines") * spike_factor)
        )

    return (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("day", "age").alias("sale_day"))
        .agg(
            sum_current("lines").alias("line_count"),
            (sum_current("guests") / sum_current("lines")).alias("guest_share"),
            (sum_current("negatives") / sum_current("lines")).alias(
                "negative_price_share"
            ),
            (sum_prior("guests") / sum_prior("lines")).alias("prior_guest_share"),
            (sum_prior("negatives") / sum_prior("lines")).alias(
                "prior_negative_price_share"
            ),
            is_spike("guests").alias("guest_alert"),
            is_spike("negatives").alias("price_alert"),
        )
        .dropna(subset="line_count")
    )


def customer_returns(
    typed_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute each known customer's return and cancellation rates from deduplicated lines with valid dates."""
    invoices = (
        typed_df.filter(has_valid_date(rules) & col("customer_id").isNotNull())
        .select(*LINE_KEY)
        .distinct()
        .groupBy("customer_id", "invoice_id")
        .agg(
            count("*").alias("lines"),
            count_if(is_cancelled() | (col("quantity") < 0)).alias("returns"),
        )
    )
    return invoices.groupBy("customer_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum("returns").alias("return_lines"),
        count("*").alias("invoices"),
        count_if(is_cancelled()).alias("cancelled_invoices"),
        (F.sum("returns") / F.sum("lines")).alias("return_rate"),
        (count_if(is_cancelled()) / count("*")).alias("cancellation_rate"),
    )
