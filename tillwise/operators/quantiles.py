"""Exact quantiles for large datasets, computed by iterative histogram refinement.

Spark's `percentile` collects every distinct value in one task. Here the first scan counts values
in logarithmic buckets, and each later scan subdivides only the buckets containing a target rank.
Input rows are never shuffled, duplicates add no cost, and monetary columns usually need two scans.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, greatest, inline, least, lit, when

from tillwise.functions.literals import nested_literal

# These bound the histogram size: doubles span about 2,100 powers of two, and each target rank is in one bucket.
CELLS_PER_DOUBLING = 16
SUBDIVISIONS = 2048

Level = float | Fraction

# A histogram bin as (min value, max value, count).
_HistogramBin = tuple[float, float, int]


@dataclass(frozen=True)
class Quantiles:
    """A column's count of finite values and its quantile at each level (None if the count is zero)."""

    count: int
    at: Mapping[Level, float | None]


@dataclass(frozen=True)
class Neighbourhood:
    """The order statistics around a quantile of `count` values, keyed by rank in `values`."""

    count: int
    level: Fraction
    values: Mapping[int, float]


@dataclass(frozen=True)
class _ValueBucket:
    """The values from `low` to `high` of the column at index `measure`, and the `ranks` they occupy."""

    measure: int
    low: float
    high: float
    ranks: range

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bucket, or None if the bounds do not determine it."""
        if rank == self.ranks[0] or self.low == self.high:
            return self.low
        return self.high if rank == self.ranks[-1] else None


def exact_quantiles(
    df: DataFrame, levels: Mapping[str, Sequence[Level]]
) -> dict[str, Quantiles]:
    """Compute quantiles of the given columns, interpolating linearly at position (n - 1) * level.

    Nulls, NaN and infinities are ignored. Levels and values are interpreted by their decimal string
    representation. `df` is scanned several times, so materialise it if it is expensive to compute.
    """
    casts_sql = ", ".join(f"double(`{name}`)" for name in levels)
    values_df = df.selectExpr(f"posexplode(array({casts_sql})) as (measure, value)")
    values_df = values_df.filter(f"abs(value) <= {sys.float_info.max}")
    buckets = _build_log_buckets(values_df)
    counts = [
        sum(len(bucket.ranks) for bucket in buckets if bucket.measure == measure)
        for measure in range(len(levels))
    ]
    positions = {
        (measure, level): (counts[measure] - 1) * Fraction(str(level))
        for measure, name in enumerate(levels)
        for level in levels[name]
        if counts[measure]
    }
    target_ranks = {
        (measure, round_fn(pos))
        for (measure, _), pos in positions.items()
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _find_values_at_ranks(values_df, buckets, target_ranks)

    def interpolate(measure: int, level: Level) -> float | None:
        if not counts[measure]:
            return None
        pos = positions[measure, level]
        lower, upper = (
            Fraction(str(values_by_rank[measure, round_fn(pos)]))
            for round_fn in (math.floor, math.ceil)
        )
        return float(lower + (upper - lower) * (pos % 1))

    return {
        name: Quantiles(
            counts[measure],
            {level: interpolate(measure, level) for level in levels[name]},
        )
        for measure, name in enumerate(levels)
    }


def compute_neighbourhoods(
    df: DataFrame, quantile_specs: Sequence[tuple[str, Level]]
) -> list[Neighbourhood]:
    """Compute the order statistics `quantile_after_edit` needs per (column, level). All values must be finite."""
    count = df.count()
    levels = defaultdict(list)
    rank_windows = []
    for name, level in quantile_specs:
        pos = math.floor((count - 1) * Fraction(str(level)))
        rank_windows.append(
            {
                rank: Fraction(rank, max(count - 1, 1))
                for rank in range(max(pos - 1, 0), min(pos + 3, count))
            }
        )
        levels[name] += rank_windows[-1].values()
    quantiles = exact_quantiles(df, levels)
    return [
        Neighbourhood(
            count,
            Fraction(str(level)),
            {
                rank: quantiles[name].at[rank_level]
                for rank, rank_level in window.items()
            },
        )
        for (name, level), window in zip(quantile_specs, rank_windows, strict=True)
    ]


def quantile_after_edit(
    neighbourhood: Neighbourhood, old: Column, new: Column
) -> Column:
    """Return the exact quantile after replacing `old` with `new`, or inserting `new` if `old` is null."""

    def value_at(rank: int) -> Column:
        return lit(neighbourhood.values.get(rank)).cast("double")

    def value_after_removal(rank: int) -> Column:
        return when(value_at(rank) >= old, value_at(rank + 1)).otherwise(value_at(rank))

    def quantile_after_insert(get_value: Callable[[int], Column], count: int) -> Column:
        pos = count * neighbourhood.level
        # The new value takes a rank if it lies between the adjacent values. Null neighbours are ignored.
        lower, upper = (
            greatest(get_value(i - 1), least(new, get_value(i)))
            for i in (math.floor(pos), math.ceil(pos))
        )
        return lower + (upper - lower) * float(pos % 1)

    return when(
        old.isNull(), quantile_after_insert(value_at, neighbourhood.count)
    ).otherwise(quantile_after_insert(value_after_removal, neighbourhood.count - 1))


def _find_values_at_ranks(
    values_df: DataFrame,
    buckets: list[_ValueBucket],
    target_ranks: set[tuple[int, int]],
) -> dict[tuple[int, int], float]:
    """Subdivide the buckets until the value at every target (measure, rank) is resolved."""
    values_by_rank = {}
    while True:
        unresolved = set()
        for measure, rank in target_ranks - values_by_rank.keys():
            bucket = next(
                bucket
                for bucket in buckets
                if bucket.measure == measure and rank in bucket.ranks
            )
            value = bucket.value_at(rank)
            if value is None:
                unresolved.add(bucket)
            else:
                values_by_rank[measure, rank] = value
        if not unresolved:
            return values_by_rank
        buckets = _subdivide_buckets(values_df, list(unresolved))


def _build_log_buckets(values_df: DataFrame) -> list[_ValueBucket]:
    histograms = _collect_histograms(
        values_df,
        "measure",
        "signum(value)",
        f"floor(log2(abs(value)) * {CELLS_PER_DOUBLING})",
    )
    return [
        bucket
        for measure, bins in histograms.items()
        for bucket in _bins_to_ranked_buckets(measure, 0, bins)
    ]


def _subdivide_buckets(
    values_df: DataFrame, buckets: list[_ValueBucket]
) -> list[_ValueBucket]:
    bounds = [[] for _ in range(max(bucket.measure for bucket in buckets) + 1)]
    for index, bucket in enumerate(buckets):
        bounds[bucket.measure].append(
            {"parent": index, "low": bucket.low, "high": bucket.high}
        )
    measure_bounds = get(
        nested_literal(
            bounds, "array<array<struct<parent: int, low: double, high: double>>>"
        ),
        "measure",
    )
    in_range_df = values_df.select("value", inline(measure_bounds)).filter(
        "value between low and high"
    )
    histograms = _collect_histograms(
        in_range_df, "parent", f"floor((value - low) / (high - low) * {SUBDIVISIONS})"
    )
    return [
        bucket
        for parent, bins in histograms.items()
        for bucket in _bins_to_ranked_buckets(
            buckets[parent].measure, buckets[parent].ranks.start, bins
        )
    ]


def _collect_histograms(
    values_df: DataFrame, group_column: str, *bin_exprs: str
) -> dict[int, list[_HistogramBin]]:
    """Collect the non-empty bins for each value of `group_column`, binning by the given SQL expressions."""
    bins_df = values_df.groupBy(group_column, *map(expr, bin_exprs)).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for row in bins_df.collect():
        histograms[row[0]].append(row[-3:])
    return histograms


def _bins_to_ranked_buckets(
    measure: int, first_rank: int, bins: list[_HistogramBin]
) -> list[_ValueBucket]:
    buckets = []
    for low, high, count in sorted(bins):
        buckets.append(
            _ValueBucket(measure, low, high, range(first_rank, first_rank + count))
        )
        first_rank += count
    return buckets
