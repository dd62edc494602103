"""Data quality audit that accounts for every line dropped or retained by cleaning.

Every quality check depends only on the line key. Counts are therefore computed over distinct keys
weighted by `copies`, which avoids joining a duplicate flag back to the lines.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import fields
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillwise.functions.literals import first_match
from tillwise.functions.numeric import exact_sum, is_true, round_half_even, sum_or_zero
from tillwise.operators.cleaning import (
    with_quality_flags,
    quality_checks,
    group_copies,
    has_valid_date,
    is_cancelled,
    line_revenue,
    passes_quality_checks,
)
from tillwise.operators.joins import map_variant_batches
from tillwise.settings import CleaningRules

# The anomalies that each audit step reports as its affected rows.
STEP_CHECKS = {
    "drop_missing_customer_id": ["Missing customer IDs"],
    "exclude_cancellations": ["Cancellations"],
    "filter_non_positive_quantity": ["Non-positive quantity"],
    "filter_non_positive_price": ["Non-positive price"],
    "filter_extreme_outliers": ["Quantity outliers", "Price outliers"],
    "filter_invalid_dates": ["Invalid dates"],
    "deduplicate_records": ["Exact duplicates"],
}
CHECKS = [check for checks in STEP_CHECKS.values() for check in checks]

SETTINGS_PER_PASS = 12


def count_duplicates(typed_lines: DataFrame) -> DataFrame:
    """Return each distinct line key with its row count in `copies`."""
    return group_copies(typed_lines, count("*").alias("copies"))


def count_anomalies(
    typed_lines: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return one row with `initial_rows`, the failure count per check and the rows remaining after each step."""
    return count_duplicates(typed_lines).agg(*anomaly_aggregates(rules))


def anomaly_aggregates(rules: CleaningRules) -> list[Column]:
    """Build the aggregate expressions for `count_anomalies`, over distinct line keys weighted by `copies`."""

    def count_lines(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("copies")))

    quantity = col("quantity")
    price = col("unit_price")
    cumulative_checks = accumulate(quality_checks(rules).values(), operator.and_)
    aggregates = {
        "initial_rows": sum_or_zero("copies"),
        "Missing customer IDs": count_lines(col("customer_id").isNull()),
        "Cancellations": count_lines(is_cancelled()),
        "Non-positive quantity": count_lines(quantity <= 0),
        "Non-positive price": count_lines(price <= 0),
        "Quantity outliers": count_lines(quantity > rules.max_quantity_outlier),
        "Price outliers": count_lines(price > rules.max_price_outlier),
        "Invalid dates": count_lines(~is_true(has_valid_date(rules))),
        "Exact duplicates": sum_or_zero(col("copies") - 1),
        **dict(
            zip(quality_checks(rules), map(count_lines, cumulative_checks), strict=True)
        ),
        "deduplicate_records": count_if(passes_quality_checks(rules)),
    }
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def validation_checks(anomaly_counts: DataFrame) -> DataFrame:
    """Unpivot the output of `count_anomalies` to one row per check. A line can fail several checks."""
    return anomaly_counts.unpivot([], CHECKS, "check_name", "offending_rows")


def audit_steps(
    anomaly_counts: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return one row per enabled cleaning step from the output of `count_anomalies`.

    `rows_affected` counts failures across all lines; `newly_dropped` excludes lines dropped by earlier steps.
    """
    steps = [
        *quality_checks(rules),
        *(["deduplicate_records"] if rules.deduplicate else []),
    ]
    step_structs = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step_name"),
            sum(map(col, STEP_CHECKS[step])).alias("rows_affected"),
            col(step).alias("remaining_rows"),
            (col(previous_step) - col(step)).alias("newly_dropped"),
        )
        for step_no, (previous_step, step) in enumerate(
            zip(["initial_rows", *steps], steps), start=1
        )
    ]
    return anomaly_counts.select(inline(array(*step_structs)))


def get_rejected_lines(
    typed_lines: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the lines dropped by cleaning, each with the `step_name` of its first failed check."""
    failures = [
        (~is_true(condition), step) for step, condition in quality_checks(rules).items()
    ]
    if rules.deduplicate:
        failures.append((col("is_duplicate"), "deduplicate_records"))
    labelled_lines = with_quality_flags(typed_lines, rules).select(
        *typed_lines.columns, first_match(failures).alias("step_name")
    )
    return labelled_lines.dropna(subset="step_name")


def audit_metrics(clean_lines: DataFrame, initial_rows: int) -> DataFrame:
    """Summarise the cleaned data in one row: lines, revenue, customers, invoices, products and date range."""
    retained_pct = count("*") * 100.0 / max(initial_rows, 1)
    return clean_lines.agg(
        lit(initial_rows).cast("bigint").alias("initial_rows"),
        count("*").alias("clean_rows"),
        round_half_even(retained_pct, 2).alias("retention_rate_pct"),
        round_half_even(exact_sum("revenue"), 2).alias("total_revenue"),
        count_distinct("customer_id").alias("unique_customers"),
        count_distinct("invoice_id").alias("unique_invoices"),
        count_distinct("stock_code").alias("unique_products"),
        F.min("transaction_date").cast("date").alias("min_transaction_date"),
        F.max("transaction_date").cast("date").alias("max_transaction_date"),
    )


def compare_cleaning_rules(
    typed_lines: DataFrame, run_settings: DataFrame
) -> DataFrame:
    """Compute the line count, customer count and revenue retained under each row of `run_settings`."""
    line_keys = count_duplicates(typed_lines).withColumn("revenue", line_revenue())
    rule_names = [
        field.name
        for field in fields(CleaningRules)
        if field.name in run_settings.columns
    ]

    def evaluate_batch(batch: Sequence[Row]) -> DataFrame:
        customer_aggregates, result_structs = [], []
        for index, settings in enumerate(batch):
            rules = CleaningRules(**{name: settings[name] for name in rule_names})
            retained_count = when(
                passes_quality_checks(rules),
                lit(1) if rules.deduplicate else col("copies"),
            )
            rows_col = f"rows_{index}"
            revenue_col = f"revenue_{index}"
            customer_aggregates += [
                F.sum(retained_count).alias(rows_col),
                exact_sum(retained_count * col("revenue")).alias(revenue_col),
            ]
            result_structs.append(
                struct(
                    lit(settings.settings_id).cast("bigint").alias("settings_id"),
                    sum_or_zero(rows_col).alias("kept_rows"),
                    count_if(
                        col("customer_id").isNotNull() & (col(rows_col) > 0)
                    ).alias("unique_customers"),
                    round_half_even(exact_sum(revenue_col), 2).alias("total_revenue"),
                )
            )
        totals = (
            line_keys.groupBy("customer_id")
            .agg(*customer_aggregates)
            .agg(array(*result_structs).alias("outcomes"))
        )
        return totals.select(inline("outcomes"))

    schema = "settings_id bigint, kept_rows bigint, unique_customers bigint, total_revenue double"
    return map_variant_batches(run_settings, SETTINGS_PER_PASS, evaluate_batch, schema)
