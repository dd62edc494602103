"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.storage import materialise_as_table

# Half-open spans of zero-based UTF-8 byte offsets.
SPANS_TYPE = "array<struct<start: long, end: long>>"

RELEASE_SHUFFLES_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a compressed table in shared storage, so it survives executor loss.

    Upstream shuffle files are cleaned up as soon as the table is written, so a multi-step job only
    needs enough disk for its largest step. Concurrent queries in other threads may see the cleanup
    option, but it does not affect their results.
    """
    with overriding(df.sparkSession, RELEASE_SHUFFLES_OPTION, True):
        return materialise_as_table(df, compression="zstd")


@contextmanager
def overriding(spark: SparkSession, option: str, value: bool | int) -> Iterator[None]:
    """Temporarily override a Spark config option. Other threads see it too, so results must not depend on it."""
    previous_value = spark.conf.get(option)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        spark.conf.set(option, previous_value)


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate on its grouping key, letting Spark split skewed keys across tasks.

    Adaptive query execution only splits a skewed join if both sides read directly from a shuffle,
    so the aggregate has to be rebalanced first.
    """
    return df.join(agg_df.hint("rebalance"), join_key, how)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Parsing needs the session, so pass tasks the result from the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_arrow_table(rows: Sequence[Sequence[Any]], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from Python rows. String columns also accept bytes, without UTF-8 validation."""

    def to_array(values: list[Any], dtype: pa.DataType) -> pa.Array:
        return (
            pa.array(values, pa.binary()).view(dtype)
            if dtype == pa.string()
            else pa.array(values, dtype)
        )

    return pa.table(
        [
            to_array([row[i] for row in rows], field.type)
            for i, field in enumerate(schema)
        ],
        schema=schema,
    )
