"""Arithmetic on doubles that represent decimals, such as prices and rounded probabilities.

Together, `exact_sum` and `round_half_even` match decimal arithmetic regardless of row order,
with the performance of primitive doubles.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    rint,
    signum,
    sqrt,
    try_divide,
    try_sum,
    var_pop,
    when,
)

# Number of decimal places for line revenue and its sums.
REVENUE_PLACES = 4

# Relative error that can accumulate over a few floating-point operations.
_TIE_TOLERANCE = 1e-15


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def round_half_even(
    value: Column | str, decimal_places: int, has_ties: bool = True
) -> Column:
    """Apply banker's rounding, allowing for floating-point error when detecting ties.

    0.15 * 0.1 is not exactly 0.015 in binary, so the value is rounded twice, perturbed up and down
    by a small tolerance. The results differ only at a tie, where their mean is an exact half. Irrational
    values have no ties, so pass `has_ties=False` to evaluate an expensive expression only once.
    """
    value, scale = as_column(value), 10.0**decimal_places
    if not has_ties:
        return rint(value * scale) / scale + 0.0
    upper, lower = (
        rint(value * (scale * (1 + epsilon)))
        for epsilon in (_TIE_TOLERANCE, -_TIE_TOLERANCE)
    )
    # Small negative values round to -0.0. Adding zero normalises that to 0.0.
    return rint((upper + lower) * 0.5) / scale + 0.0


def exact_sum(
    value: Column | str,
    decimal_places: int = REVENUE_PLACES,
    over: WindowSpec | None = None,
) -> Column:
    """Return the exact sum of values with at most `decimal_places` decimals, or 0 if there are no values.

    Values are scaled to integers, which doubles sum exactly up to 2^53 (900 billion pounds of revenue).
    Larger scales would reach that limit too soon, so they are summed as decimals. Totals beyond either
    range have the usual floating-point relative error but never overflow.
    """

    def apply_window(agg_expr: Column) -> Column:
        return agg_expr if over is None else agg_expr.over(over)

    scale = 10.0**decimal_places
    scaled = rint(as_column(value) * scale)
    total = apply_window(F.sum(scaled))
    if decimal_places > REVENUE_PLACES:
        scaled_decimal = scaled.try_cast("decimal(38,0)")
        all_in_range = apply_window(count(scaled_decimal)) == apply_window(
            count(scaled)
        )
        total = coalesce(
            when(all_in_range, apply_window(try_sum(scaled_decimal)).cast("double")),
            total,
        )
    return coalesce(total, lit(0.0)) / scale


def exact_mean(value: Column | str, decimal_places: int = REVENUE_PLACES) -> Column:
    """Return `exact_sum` divided by the non-null count, or null if there are no values."""
    return try_divide(exact_sum(value, decimal_places), count(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(value), lit(0))


def correlation(left: Column | str, right: Column | str) -> Column:
    """Compute the Pearson correlation, returning null instead of raising if either column is constant."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    corr = try_divide(covar_pop(left, right), sqrt(var_pop(left) * var_pop(right)))
    return when(
        both_vary,
        when(F.abs(corr) > 1 - 10 * _TIE_TOLERANCE, signum(corr)).otherwise(corr),
    )


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the given inclusive bounds."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) <= sys.float_info.max, value)


def is_true(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((condition.cast("int") for condition in conditions), lit(0))
