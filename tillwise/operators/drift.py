"""Measure drift between the training (baseline) population and a later (target) population.

Data is aggregated to counts per bin or segment before comparison, so the window functions in
this module process only a few dozen rows regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    log,
    min_by,
    posexplode,
    try_divide,
    when,
)

from tillwise.functions.dates import instant
from tillwise.functions.literals import first_match, local_table, nested_literal
from tillwise.functions.numeric import round_half_even, sum_or_zero
from tillwise.operators.ordering import (
    number_report_rows,
    sort_into_slices,
    with_running_totals,
)
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.segments import SEGMENTS
from tillwise.settings import DECISION_VALUE_COLUMN

MONITORED_FEATURES = (
    "frequency",
    "customer_tenure_days",
    "total_revenue",
    "average_order_value",
)
MONITORED_RISK = "inactivity_prob_90d"
MONITORED_MEASURES = (*MONITORED_FEATURES, DECISION_VALUE_COLUMN, MONITORED_RISK)

# The margin pads the outer bin edges; the floor is a smoothing term added to every bin's share.
EDGE_MARGIN = 1e-5
SHARE_FLOOR = 1e-4

# Population stability index (PSI) thresholds for moderate and significant drift.
WARNING_PSI, ALERT_PSI = 0.10, 0.25


def compute_quantile_edges(
    baseline: DataFrame, features: Sequence[str], bins: int = 10
) -> dict[str, list[float]]:
    """Compute each feature's distinct quantile bin edges, or an empty list if it has no values.

    `baseline` should be materialised.
    """
    probabilities = [Fraction(step, bins) for step in range(bins + 1)]
    edges = {}
    for feature, quantiles in exact_quantiles(
        baseline, dict.fromkeys(features, probabilities)
    ).items():
        lowest, *inner, highest = quantiles.at.values()
        edges[feature] = (
            sorted({lowest - EDGE_MARGIN, *inner, highest + EDGE_MARGIN})
            if quantiles.count
            else []
        )
    return edges


def compute_drift_histograms(
    baseline: DataFrame,
    target: DataFrame,
    features: Sequence[str],
    dates: Sequence[datetime] = (),
    bins: int = 10,
) -> DataFrame:
    """Compute histograms of both populations over the baseline's quantile bins, including empty bins.

    Bin 0 has no edges and holds out-of-range target values. If the target is a series of
    snapshots, pass their `as_of` values as `dates` to get separate histograms per snapshot.
    """
    edges = compute_quantile_edges(baseline, features, bins)
    all_bins = [
        (index, bin_no)
        for index, name in enumerate(features)
        for bin_no in range(max(len(edges[name]), 1))
    ]
    bin_grid = local_table(
        baseline.sparkSession, all_bins, "feature_no int, bin_no int"
    ).coalesce(1)
    snapshot_keys = ["as_of"] if dates else []
    if dates:
        bin_grid = bin_grid.withColumn("as_of", explode(array(*map(instant, dates))))
        baseline = baseline.withColumn("as_of", instant(dates[0]))
        target = target.filter(col("as_of").isin(*map(instant, dates)))
    feature_bins = posexplode(
        array(*(_bin_number(name, edges[name]) for name in features))
    )
    counts = (
        _union_populations(baseline, target, [*snapshot_keys, *features])
        .select(
            *snapshot_keys, "then", "now", feature_bins.alias("feature_no", "bin_no")
        )
        .dropna(subset="bin_no")
        .unionByName(bin_grid, allowMissingColumns=True)
        .groupBy(*snapshot_keys, "feature_no", "bin_no")
        .agg(
            sum_or_zero("then").alias("baseline_count"),
            sum_or_zero("now").alias("target_count"),
        )
    )
    if dates:
        # The baseline was counted only under the first date, so propagate its counts to every snapshot.
        bin_window = Window.partitionBy("feature_no", "bin_no")
        counts = counts.withColumn(
            "baseline_count", F.sum("baseline_count").over(bin_window)
        )
    feature_edges = get(
        nested_literal(list(edges.values()), "array<array<double>>"), "feature_no"
    )
    return counts.select(
        *snapshot_keys,
        get(lit(list(features)), "feature_no").alias("feature"),
        "bin_no",
        get(feature_edges, col("bin_no") - 1).alias("lower_edge"),
        when(col("bin_no") > 0, get(feature_edges, "bin_no")).alias("upper_edge"),
        "baseline_count",
        "target_count",
    )


def compute_psi(histograms: DataFrame) -> DataFrame:
    """Compute PSI and status per histogram from `compute_drift_histograms`. PSI is 0 if either population is empty."""
    keys = [name for name in ("as_of", "feature") if name in histograms.columns]
    window = Window.partitionBy(*keys)
    is_in_range = col("bin_no") > 0

    def smoothed_share(count_col: str) -> Column:
        return when(
            is_in_range,
            try_divide(count_col, F.sum(count_col).over(window)) + SHARE_FLOOR,
        )

    shares = histograms.withColumns(
        {
            "then": smoothed_share("baseline_count"),
            "now": smoothed_share("target_count"),
        }
    )
    baseline_share, target_share = (
        col(name) / F.sum(name).over(window) for name in ("then", "now")
    )
    psi_df = (
        shares.withColumn(
            "term", (target_share - baseline_share) * log(target_share / baseline_share)
        )
        .groupBy(*keys)
        .agg(
            F.sum("target_count").alias("target_customers"),
            F.sum(when(~is_in_range, col("target_count"))).alias("outside_edges"),
            round_half_even(coalesce(F.sum("term"), lit(0.0)), 4, has_ties=False).alias(
                "psi"
            ),
        )
    )
    return psi_df.withColumn(
        "status",
        _classify_psi(col("psi"), "STABLE", "MODERATE_DRIFT", "SIGNIFICANT_DRIFT"),
    )


def build_drift_table(
    baseline: DataFrame, target: DataFrame, features: Sequence[str] = MONITORED_MEASURES
) -> DataFrame:
    """Return each feature's PSI and drift status, ranked by descending PSI."""
    psi_df = compute_psi(compute_drift_histograms(baseline, target, features)).select(
        "feature", "psi", "status"
    )
    return number_report_rows(psi_df, "drift_rank", [desc("psi"), "feature"])


def assess_overall_health(drift_df: DataFrame) -> DataFrame:
    """Summarise `build_drift_table` output in one row, with status set by the highest PSI. Ignores `MONITORED_RISK`."""
    return drift_df.filter(col("feature") != MONITORED_RISK).agg(
        F.max("psi").alias("max_psi"),
        min_by("feature", "drift_rank").alias("worst_feature"),
        count_if(col("status") != "STABLE").cast("int").alias("drifting_features"),
        _classify_psi(F.max("psi"), "HEALTHY", "WARNING", "ALERT").alias(
            "overall_status"
        ),
    )


def compute_wasserstein_distances(
    baseline: DataFrame, target: DataFrame, features: Sequence[str] = MONITORED_MEASURES
) -> DataFrame:
    """Compute the exact Wasserstein distance per feature between two materialised populations.

    The distance is the area between the empirical CDFs. Summation by parts rewrites it as
    sum(value * (CDF gap just before value - CDF gap just after value)), which needs only running
    counts over the distinct values and avoids lag/lead.
    """
    sizes = {"then": baseline.count(), "now": target.count()}
    value_counts = (
        _unpivot_features(
            _union_populations(baseline, target, features), features, list(sizes)
        )
        .groupBy("feature", "value")
        .agg(*(F.sum(name).alias(name) for name in sizes))
    )
    running_cols = {f"{name}_so_far": col(name) for name in sizes}
    cumulative_df = with_running_totals(
        sort_into_slices(value_counts, ["feature", "value"]),
        running_cols,
        within=["feature"],
    )

    def cdf_gap(baseline_count: Column, target_count: Column) -> Column:
        return F.abs(
            try_divide(baseline_count, lit(sizes["then"]))
            - try_divide(target_count, lit(sizes["now"]))
        )

    def weighted_mean(weight_col: str) -> Column:
        return try_divide(F.sum(col("value") * col(weight_col)), F.sum(weight_col))

    gap_decrease = cdf_gap(
        *(col(name) - count for name, count in running_cols.items())
    ) - cdf_gap(*map(col, running_cols))
    area = F.sum(col("value") * gap_decrease)
    distances = cumulative_df.groupBy("feature").agg(
        # The absolute difference in means is a lower bound; clamp to it to guard against rounding errors.
        greatest(area, F.abs(weighted_mean("now") - weighted_mean("then"))).alias(
            "distance"
        ),
        weighted_mean("then").alias("baseline_mean"),
        weighted_mean("now").alias("target_mean"),
    )
    return local_table(baseline.sparkSession, zip(features), "feature string").join(
        distances, "feature", "left"
    )


def segment_share_drift(baseline: DataFrame, target: DataFrame) -> DataFrame:
    """Compute each segment's percentage of both populations and the change in percentage points."""
    segment_counts = (
        _union_populations(baseline, target, ["action_segment"])
        .groupBy("action_segment")
        .agg(*(F.sum(name).cast("double").alias(name) for name in ("then", "now")))
    )
    baseline_count = col("then")
    target_count = col("now")
    baseline_total, target_total = (
        greatest(F.sum(count).over(Window.partitionBy()), lit(1.0))
        for count in (baseline_count, target_count)
    )
    return segment_counts.select(
        "action_segment",
        round_half_even(100 * baseline_count / baseline_total, 2).alias("baseline_pct"),
        round_half_even(100 * target_count / target_total, 2).alias("target_pct"),
        round_half_even(
            100
            * (target_count * baseline_total - baseline_count * target_total)
            / (baseline_total * target_total),
            2,
        ).alias("drift_pct_points"),
    )


def segment_transitions(baseline: DataFrame, target: DataFrame) -> DataFrame:
    """Count segment transitions for customers present in both populations, with the share that did not change."""
    transitions = (
        baseline.select("customer_id", col("action_segment").alias("baseline_segment"))
        .join(
            target.select("customer_id", col("action_segment").alias("target_segment")),
            "customer_id",
        )
        .groupBy("baseline_segment", "target_segment")
        .agg(F.count("*").alias("customers"))
    )
    count = col("customers")
    unchanged_count = when(
        col("baseline_segment") == col("target_segment"), count
    ).otherwise(0)
    global_window = Window.partitionBy()
    baseline_segment_window = Window.partitionBy("baseline_segment")
    return transitions.withColumns(
        {
            "row_share": round_half_even(
                count / F.sum(count).over(baseline_segment_window), 4
            ),
            "evaluated_customers": F.sum(count).over(global_window),
            "agreement_rate": round_half_even(
                F.sum(unchanged_count).over(global_window)
                / F.sum(count).over(global_window),
                4,
            ),
        }
    )


def build_transition_matrix(transitions: DataFrame, measure: str) -> DataFrame:
    """Pivot `customers` or `row_share` from `segment_transitions` by baseline (rows) and target segment (columns)."""
    return (
        transitions.groupBy("baseline_segment")
        .pivot("target_segment", list(SEGMENTS))
        .max(measure)
        .fillna(0)
    )


def _bin_number(feature: str, edges: Sequence[float]) -> Column:
    """Return a value's 1-based bin number, 0 if it is out of range, or null if it is null.

    Only the last bin includes its upper edge.
    """
    value = f"double(`{feature}`)"
    overflow_cases = [f"when {value} > {edge}D then 0" for edge in edges[-1:]]
    bin_cases = [
        f"when {value} >= {edge}D then {bin_no}"
        for bin_no, edge in enumerate(edges[:-1], start=1)
    ]
    return expr(
        " ".join(
            [
                f"case when {value} is null then null",
                *overflow_cases,
                *reversed(bin_cases),
                "else 0 end",
            ]
        )
    )


def _classify_psi(
    psi: Column, stable_label: str, warning_label: str, alert_label: str
) -> Column:
    return first_match(
        [(psi < WARNING_PSI, stable_label), (psi < ALERT_PSI, warning_label)],
        alert_label,
    )


def _unpivot_features(
    population: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    numeric_df = population.select(
        *id_cols, *(col(name).cast("double") for name in features)
    )
    return numeric_df.unpivot(list(id_cols), list(features), "feature", "value").dropna(
        subset="value"
    )


def _union_populations(
    baseline: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both populations, adding the 0/1 indicator columns `then` (baseline) and `now` (target)."""
    return baseline.selectExpr(*columns, "1 as then", "0 as now").union(
        target.selectExpr(*columns, "0", "1")
    )
