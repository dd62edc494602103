"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillwise.llm.frames import skew_join_aggregate, materialise


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the minimum ID in its component.

    Converges in O(log^2 n) iterations for a component of n nodes. Neighbours are only aggregated
    or joined, so a high-degree node's neighbours never need to be collected in a single task.
    """
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("node != root")
    edges_df = materialise(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialise(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum ID in its neighbourhood."""
    min_neighbour_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    new_root = coalesce("least", "root").alias("root")
    return (
        skew_join_aggregate(edges_df, min_neighbour_df, "root", "left")
        .select("node", new_root)
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum ID among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        skew_join_aggregate(edges_df, min_neighbour_df, "node")
        .select(new_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees_df.filter("points = 1 and degree > 1").isEmpty()
