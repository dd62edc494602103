"""Assign customers to eight action segments by value, risk and purchase history, using population thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    forall,
    inline,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillwise.functions.dates import instant
from tillwise.functions.literals import first_match, local_table
from tillwise.functions.numeric import exact_sum
from tillwise.operators.joins import map_variant_batches
from tillwise.operators.quantiles import Quantiles, exact_quantiles
from tillwise.settings import DECISION_VALUE_COLUMN, SegmentRules

CHAMPIONS = "Champions / High Value Active"
AT_RISK = "High Value At Risk"
GROWING = "Growing Customer"
LOYAL = "Loyal Mid Value"
NEW = "New Customer"
REACTIVATION = "Reactivation Candidate"
LOW_VALUE_ACTIVE = "Low Value Active"
DORMANT = "Dormant"
SEGMENTS = (
    CHAMPIONS,
    AT_RISK,
    GROWING,
    LOYAL,
    NEW,
    REACTIVATION,
    LOW_VALUE_ACTIVE,
    DORMANT,
)

# Segment rule thresholds that are not configurable.
NEW_CUSTOMER_MAX_DAYS = 60
P_ALIVE_ACTIVE_THRESHOLD = 0.50
P_ALIVE_CHURNED_THRESHOLD = 0.35
REACTIVATION_MAX_DAYS = 300

SETTINGS_PER_PASS = 12


class Thresholds(NamedTuple):
    """A population's customer count and segment thresholds. Thresholds are None if there are no customers."""

    customers: int
    low_clv: float | None
    high_clv: float | None
    median_revenue: float | None

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return these fields as a single-row DataFrame."""
        return local_table(
            spark,
            [self],
            "customers bigint, low_clv double, high_clv double, median_revenue double",
        )


THRESHOLD_FIELDS = Thresholds._fields[1:]


def segment_thresholds(
    scored_df: DataFrame,
    rules: SegmentRules = SegmentRules(),
    value: str = DECISION_VALUE_COLUMN,
) -> Thresholds:
    """Compute exact thresholds using `value` as the CLV column. `scored_df` should be materialised."""
    quantiles = exact_quantiles(
        scored_df, {value: _value_quantile_levels(rules), "total_revenue": [0.5]}
    )
    return _build_thresholds(quantiles[value], quantiles["total_revenue"], rules)


def approx_segment_thresholds(
    scored_df: DataFrame,
    rules: SegmentRules = SegmentRules(),
    relative_error: float = 0.0001,
) -> Thresholds:
    """Compute approximate thresholds in a single pass, so `scored_df` need not be materialised."""
    accuracy = round(1 / relative_error)
    customer_count, clv_quantiles, median_revenue = scored_df.agg(
        count("*"),
        percentile_approx("clv_expected_90d", _value_quantile_levels(rules), accuracy),
        percentile_approx("total_revenue", 0.5, accuracy),
    ).first()
    return Thresholds(customer_count, *(clv_quantiles or (None, None)), median_revenue)


def action_segment(
    thresholds: Thresholds,
    rules: SegmentRules = SegmentRules(),
    risk_override: float | None = None,
    value: str = DECISION_VALUE_COLUMN,
) -> Column:
    """Build the segment expression. If set, `risk_override` replaces every customer's scored inactivity risk."""
    p_alive = col("p_alive")
    frequency = col("frequency")
    risk = col("inactivity_prob_90d") if risk_override is None else lit(risk_override)
    is_high_value = col(value) >= thresholds.high_clv
    is_low_value = col(value) < thresholds.low_clv
    is_low_risk = risk < rules.medium_risk_inactivity_prob
    is_active = risk < rules.high_risk_inactivity_prob
    has_high_revenue = col("total_revenue") >= thresholds.median_revenue
    in_reactivation_window = col("days_since_last_purchase") <= REACTIVATION_MAX_DAYS
    ordered_rules = [
        (
            (col("customer_tenure_days") <= NEW_CUSTOMER_MAX_DAYS) & (frequency <= 1),
            NEW,
        ),
        (
            is_high_value,
            when(
                is_active & (p_alive >= P_ALIVE_ACTIVE_THRESHOLD), CHAMPIONS
            ).otherwise(AT_RISK),
        ),
        (~is_low_value & is_low_risk & (frequency >= 2), GROWING),
        (~is_low_value & is_active & (frequency >= 1), LOYAL),
        (
            has_high_revenue
            & in_reactivation_window
            & (~is_active | (p_alive < P_ALIVE_CHURNED_THRESHOLD)),
            REACTIVATION,
        ),
        (is_low_value & is_active, LOW_VALUE_ACTIVE),
    ]
    return first_match(ordered_rules, DORMANT)


def with_action_segments(
    scored_df: DataFrame,
    rules: SegmentRules = SegmentRules(),
    risk_override: float | None = None,
    value: str = DECISION_VALUE_COLUMN,
) -> DataFrame:
    """Add `action_segment` using thresholds computed from `scored_df`, which should be materialised."""
    thresholds = segment_thresholds(scored_df, rules, value)
    return scored_df.withColumn(
        "action_segment", action_segment(thresholds, rules, risk_override, value)
    )


def segment_history(
    snapshots: DataFrame,
    cutoffs: Sequence[datetime],
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """Add `action_segment` and `previous_segment` to scored snapshots, computing thresholds per snapshot date."""
    snapshot_filters = [col("as_of") == instant(cutoff) for cutoff in cutoffs]
    columns, levels = {}, {}
    for index, condition in enumerate(snapshot_filters):
        columns[f"value_{index}"] = when(condition, col("clv_expected_90d"))
        columns[f"revenue_{index}"] = when(condition, col("total_revenue"))
        levels |= {
            f"value_{index}": _value_quantile_levels(rules),
            f"revenue_{index}": [0.5],
        }
    quantiles = exact_quantiles(snapshots.withColumns(columns), levels)
    segment = first_match(
        (
            condition,
            action_segment(
                _build_thresholds(
                    quantiles[f"value_{index}"], quantiles[f"revenue_{index}"], rules
                ),
                rules,
            ),
        )
        for index, condition in enumerate(snapshot_filters)
    )
    previous_segment = lag("action_segment").over(
        Window.partitionBy("customer_id").orderBy("as_of")
    )
    return snapshots.withColumn("action_segment", segment).withColumn(
        "previous_segment", previous_segment
    )


def compare_segment_rules(
    scored_df: DataFrame,
    run_settings: DataFrame,
    current_rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """Return each segment's size, CLV and count of newly assigned customers per valid row of `run_settings`."""
    rule_fields = list(asdict(current_rules))
    valid_settings = run_settings.filter(
        forall(array(*rule_fields), lambda threshold: threshold.between(0, 1))
    )

    def compare_batch(batch: Sequence[Row]) -> DataFrame:
        variants = {
            row.settings_id: SegmentRules(*(row[name] for name in rule_fields))
            for row in batch
        }
        segments = _segment_columns_by_variant(
            scored_df, {None: current_rules, **variants}
        )
        variant_structs = [
            struct(
                lit(key).cast("bigint").alias("settings_id"),
                segments[key].alias("action_segment"),
            )
            for key in variants
        ]
        return (
            scored_df.select(
                "clv_expected_90d",
                segments[None].alias("current"),
                inline(array(*variant_structs)),
            )
            .groupBy("settings_id", "action_segment")
            .agg(
                count("*").alias("customers"),
                exact_sum("clv_expected_90d", 2).alias("total_clv_90d"),
                count_if(col("action_segment") != col("current")).alias("moved_in"),
            )
        )

    schema = "settings_id bigint, action_segment string, customers bigint, total_clv_90d double, moved_in bigint"
    return map_variant_batches(valid_settings, SETTINGS_PER_PASS, compare_batch, schema)


def _segment_columns_by_variant(
    scored_df: DataFrame, variants: Mapping[int | None, SegmentRules]
) -> dict[int | None, Column]:
    """Build a segment expression for each rule variant, sharing the quantile scans across variants."""
    levels = [
        level for rules in variants.values() for level in _value_quantile_levels(rules)
    ]
    value, revenue = exact_quantiles(
        scored_df, {"clv_expected_90d": levels, "total_revenue": [0.5]}
    ).values()
    return {
        key: action_segment(_build_thresholds(value, revenue, rules), rules)
        for key, rules in variants.items()
    }


def _value_quantile_levels(rules: SegmentRules) -> list[float]:
    return [rules.low_value_clv_percentile, rules.high_value_clv_percentile]


def _build_thresholds(
    value: Quantiles, revenue: Quantiles, rules: SegmentRules
) -> Thresholds:
    return Thresholds(
        value.count,
        *(value.at[level] for level in _value_quantile_levels(rules)),
        revenue.at[0.5],
    )
