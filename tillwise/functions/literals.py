"""Helpers for embedding small Python values in a query plan: rule lists, lookup tables and parameter rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching (condition, value) rule."""
    (condition, value), *remaining_rules = rules
    case_expr = when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def map_lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up `key` in `mapping`, falling back to `default`. Values may be literals or columns."""
    if not mapping:
        return lit(default)
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def nested_literal(value: Sequence[Any] | Mapping[str, Any], data_type: str) -> Column:
    """Convert a list or mapping to one literal. Codegen holds it by reference, so new values need no recompilation."""
    return from_json(lit(json.dumps(value)), data_type)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimiser. Using Arrow avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
