"""Distributed ranks and running totals over a total order, without sorting a whole group in one task.

A window partitioned by group would put a large group on one core. Instead, rows are range-partitioned
into slices that are scanned independently, and only one carry-over total per slice is exchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tillwise.functions.literals import nested_literal
from tillwise.operators.joins import look_up
from tillwise.sources.storage import materialise

SLICE_COLUMNS = ("_slice", "_place")


def sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding a partition id and an increasing row id as `SLICE_COLUMNS`.

    `order_by` must be unique per row, so that ties cannot skew a partition. Range bounds come from
    a sample; the result is materialised so that all downstream readers see the same partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialise(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )


class Ranking:
    """A 1-based ranking over a total order. Ranks are derived from slice sizes, so no further shuffle is needed."""

    def __init__(self, df: DataFrame, order_by: Sequence[Column | str]) -> None:
        self._sliced = sort_into_slices(df, order_by)
        self.count = 0
        # For each slice, its rank range and the offset that converts its row ids to ranks.
        self._ranks: dict[int, range] = {}
        self._shifts: dict[int, int] = {}
        slice_stats = self._sliced.groupBy("_slice").agg(count("*"), F.max("_place"))
        for slice_id, row_count, max_row_id in sorted(slice_stats.collect()):
            self._ranks[slice_id] = range(self.count + 1, self.count + row_count + 1)
            self.count += row_count
            self._shifts[slice_id] = self.count - max_row_id

    def numbered(self, rank_col: str) -> DataFrame:
        """Return all rows with their rank (bigint) in `rank_col`."""
        offsets = [
            self._shifts.get(slice_id)
            for slice_id in range(max(self._shifts, default=0) + 1)
        ]
        rank = col("_place") + nested_literal(offsets, "array<bigint>")[col("_slice")]
        return self._sliced.withColumn(rank_col, rank).drop(*SLICE_COLUMNS)

    def rows_at(self, ranks: Iterable[int]) -> dict[int, Row]:
        """Collect the rows at a small set of ranks, keyed by rank."""
        rank_by_row_id = {
            rank - self._shifts[slice_id]: rank
            for rank in ranks
            for slice_id, rank_range in self._ranks.items()
            if rank in rank_range
        }
        matched_df = self._sliced.filter(col("_place").isin(list(rank_by_row_id)))
        return {rank_by_row_id[row["_place"]]: row for row in matched_df.collect()}


def with_running_totals(
    sliced_df: DataFrame, amounts: Mapping[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add a running total of each amount, including the current row, to the output of `sort_into_slices`.

    Totals reset for each `within` group. Those columns must be non-null and a prefix of the sort order.
    """
    partition_keys = ["_slice", *within]
    totals = sliced_df.groupBy(*partition_keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in amounts}
    # Only a slice's first group can continue from earlier slices, so at most one row per slice remains.
    offsets = totals.select(
        *partition_keys,
        *(
            F.sum(name).over(preceding_window).alias(offset_col)
            for name, offset_col in offset_cols.items()
        ),
    ).dropna(how="all", subset=list(offset_cols.values()))
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(amount).over(running_window) + coalesce(offset_cols[name], lit(0))
        for name, amount in amounts.items()
    }
    return (
        sliced_df.join(broadcast(offsets), partition_keys, "left")
        .withColumns(running_totals)
        .drop(*offset_cols.values())
    )


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based rank (bigint) over a total order, restarting for each `within` group."""
    if not within:
        return Ranking(df, order_by).numbered(rank_col)
    sliced_df = sort_into_slices(df, [*within, *order_by])
    return with_running_totals(sliced_df, {rank_col: lit(1)}, within).select(
        *df.columns, rank_col
    )


def compute_average_ranks(
    df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Return the unique `key` with each measure replaced by its rank; ties get their average rank.

    Only distinct values are sorted, so even a very frequent value adds just one row to the sort.
    """
    unpivoted_df = df.unpivot(key, list(measures), "measure", "value")
    value_counts = sort_into_slices(
        unpivoted_df.groupBy("measure", "value").count(), ["measure", "value"]
    )
    ranks = with_running_totals(
        value_counts, {"last_rank": col("count")}, ["measure"]
    ).select(
        "measure", "value", (col("last_rank") - (col("count") - 1) / 2).alias("rank")
    )
    return (
        look_up(unpivoted_df, ranks, ["measure", "value"], spread_by=[key])
        .groupBy(key)
        .agg(
            *(
                F.max(when(col("measure") == name, col("rank"))).alias(name)
                for name in measures
            )
        )
    )


def top_n_per_group(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based rank (int).

    Up to its window group limit threshold, Spark also applies the rank filter before the shuffle, so
    even the largest group shuffles only `n` rows per task. A larger `n` falls back to `with_rank`.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        )
    else:
        ranked_df = with_rank(df, rank_col, order_by, within)
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def top_n_overall(
    df: DataFrame, rank_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows with a 1-based rank (int). Each task keeps only its local top `n`."""
    return number_report_rows(df.orderBy(*order_by).limit(n), rank_col, order_by)


def number_report_rows(
    report: DataFrame, rank_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number (int) to a report whose row count does not grow with the data."""
    return report.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
