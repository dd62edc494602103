"""Time to inactivity: survival targets, the Kaplan-Meier estimate and the Weibull model."""

from __future__ import annotations

import math
from datetime import datetime
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    when,
)

from tillwise.functions.dates import days_between, instant
from tillwise.functions.numeric import clamp, round_half_even, sum_or_zero
from tillwise.models.newton import Derivatives, FitError, minimise_one
from tillwise.operators.gaps import (
    lapse_time,
    compute_purchase_spans,
    with_next_purchase,
)
from tillwise.operators.ordering import sort_into_slices, with_running_totals
from tillwise.operators.split import filter_up_to_cutoff
from tillwise.settings import DECISION_DAYS

# Lower bound on survival probability at a customer's current tenure, to avoid division by zero in `risk`.
MIN_SURVIVAL_PROBABILITY = 1e-8


class InactivityModel(NamedTuple):
    """Weibull scale (in days) and shape. Each is a scalar, or a column if it varies by row."""

    scale: float | Column
    shape: float | Column

    def survival(self, days: Column) -> Column:
        """Return the probability of remaining active for `days` after the first purchase."""
        return exp(-F.pow(days / self.scale, lit(self.shape)))

    def risk(self, days: float, inactive_after_days: float) -> Column:
        """Return the probability of becoming inactive within `days`, or 1 if already inactive."""
        tenure = col("customer_tenure_days")
        conditional_survival = self.survival(tenure + days) / greatest(
            self.survival(tenure), lit(MIN_SURVIVAL_PROBABILITY)
        )
        is_inactive = col("days_since_last_purchase") >= inactive_after_days
        return when(is_inactive, 1.0).otherwise(
            clamp(1 - conditional_survival, 0.0, 1.0)
        )


class WeibullFit(NamedTuple):
    """A fitted Weibull model with its log-likelihood, customer count and event count."""

    model: InactivityModel
    log_likelihood: float
    customers: int
    events: int


def build_survival_targets(
    transactions: DataFrame,
    cutoff: datetime,
    gap_days: int = DECISION_DAYS,
    count_open_gap: bool = False,
) -> DataFrame:
    """Compute each customer's days from first purchase to inactivity, or to the cutoff if censored.

    Inactivity begins `gap_days` into the first gap of at least that length between two purchases. The
    open gap between the last purchase and the cutoff counts only if `count_open_gap` is set.
    """
    spans = with_next_purchase(
        compute_purchase_spans(filter_up_to_cutoff(transactions, cutoff))
    )
    event_at = F.min(lapse_time(gap_days, cutoff if count_open_gap else None))
    duration = days_between(F.min("first_at"), coalesce(event_at, instant(cutoff)))
    return spans.groupBy("customer_id").agg(
        greatest(duration, lit(1.0)).alias("duration_days"),
        event_at.isNotNull().alias("event_observed"),
    )


def build_survival_targets_from_features(
    customers: DataFrame, gap_days: int = DECISION_DAYS
) -> DataFrame:
    """Approximate survival targets from days since the last purchase, for when transactions are unavailable."""
    days_since_purchase = col("days_since_last_purchase")
    return customers.select(
        "customer_id",
        least(
            "customer_tenure_days", round_half_even(days_since_purchase + 1, 2)
        ).alias("duration_days"),
        (days_since_purchase >= gap_days).alias("event_observed"),
    )


def kaplan_meier(targets: DataFrame) -> DataFrame:
    """Build the Kaplan-Meier table from materialised targets, with one row per distinct duration."""
    steps = targets.groupBy("duration_days").agg(
        count_if("event_observed").alias("event_count"),
        count_if(~col("event_observed")).alias("censored_count"),
    )
    removed_count = col("event_count") + col("censored_count")
    risk_table = with_running_totals(
        sort_into_slices(steps, ["duration_days"]),
        {"step_no": lit(1), "left_so_far": removed_count},
    ).withColumn("at_risk", targets.count() - col("left_so_far") + removed_count)
    hazard = col("event_count") / col("at_risk")
    # log(1 - hazard) is undefined when the hazard is 1, which can only occur in the last step.
    with_log_survival = with_running_totals(
        risk_table, {"log_survival": log1p(-hazard)}
    )
    survival = when(hazard < 1, exp("log_survival")).otherwise(0.0)
    return with_log_survival.select(
        "step_no",
        "duration_days",
        "at_risk",
        "event_count",
        "censored_count",
        survival.alias("survival"),
    )


def survival_curve(
    steps: DataFrame, model: InactivityModel, num_points: int = 100, last_day: int = 365
) -> DataFrame:
    """Evaluate a `kaplan_meier` table and the Weibull curve at evenly spaced days from 1 to `last_day`."""
    num_intervals = num_points - 1
    span_days = last_day - 1

    def index_to_day(index: Column) -> Column:
        return (num_intervals + span_days * index) / num_intervals

    nearest = rint((col("duration_days") - 1) * num_intervals / span_days).cast("int")
    ceiling_index = greatest(
        nearest + (index_to_day(nearest) < col("duration_days")).cast("int"), lit(0)
    )
    grid = steps.sparkSession.range(num_points, numPartitions=1).selectExpr(
        "int(id) as point_no", "1d as survival"
    )
    min_survival = (
        steps.select(ceiling_index.alias("point_no"), "survival")
        .filter(col("point_no") < num_points)
        .unionByName(grid)
        .groupBy("point_no")
        .agg(F.min("survival").alias("survival"))
    )
    day = index_to_day(col("point_no"))
    return min_survival.select(
        "point_no",
        day.alias("timeline_days"),
        round_half_even(F.min("survival").over(Window.orderBy("point_no")), 4).alias(
            "kaplan_meier_survival"
        ),
        round_half_even(model.survival(day), 4).alias("weibull_survival"),
    )


def fit_weibull(targets: DataFrame) -> WeibullFit:
    """Fit a Weibull model to materialised, right-censored targets by maximum likelihood.

    The optimal scale for a given shape has a closed form, so only the shape is optimised (profile likelihood).
    """
    event_time = when(col("event_observed"), col("duration_days"))
    customer_count, event_count, max_duration, min_event_time, sum_log_event_time = (
        targets.agg(
            count("*"),
            count(event_time),
            F.max("duration_days"),
            F.min(event_time),
            sum_or_zero(log(event_time)),
        ).first()
    )
    if not event_count:
        raise FitError(
            "the inactivity model needs at least one customer who turned inactive"
        )
    if min_event_time == max_duration:
        raise FitError(
            "the inactivity model has no finite maximum: every event falls at the longest duration"
        )
    # Normalise durations by the maximum to avoid overflow when raising them to a power.
    log_time = log(col("duration_days") / max_duration)
    mean_log_event_time = sum_log_event_time / event_count - math.log(max_duration)

    def evaluate_profile_objective(point: np.ndarray) -> Derivatives:
        shape = math.exp(point[0])
        power = exp(log_time * shape)
        total, moment1, moment2 = targets.agg(
            F.sum(power), F.sum(power * log_time), F.sum(power * log_time**2)
        ).first()
        gradient_term = shape * (moment1 / total - mean_log_event_time)
        curvature = gradient_term + shape**2 * (
            moment2 / total - (moment1 / total) ** 2
        )
        value = math.log(total / event_count) - point[0] - shape * mean_log_event_time
        return Derivatives(
            value, np.array([gradient_term - 1]), np.array([[curvature]])
        )

    minimum = minimise_one(
        evaluate_profile_objective,
        [math.log(-1.5 / mean_log_event_time)],
        tolerance=1e-7,
    )
    if minimum is None:
        raise FitError("the inactivity model does not converge")
    log_shape = float(minimum.point[0])
    value = float(minimum.objective.value)
    shape = math.exp(log_shape)
    scale = max_duration * math.exp((value + log_shape) / shape + mean_log_event_time)
    return WeibullFit(
        InactivityModel(scale, shape),
        -event_count * (value + 1) - sum_log_event_time,
        customer_count,
        event_count,
    )
