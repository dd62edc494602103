"""Optimisation barriers that prevent Catalyst from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def add_optimisation_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Force the given columns to be evaluated once at this point in the plan, without changing the data.

    Predicate pushdown inlines projected expressions into filters, and whole-stage codegen fuses
    operators into one method, which the JVM does not JIT-compile above 8,000 bytes. A single-row
    generator prevents both. Filters on other columns are still pushed down to the scan.
    """
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, inline(array(struct(*cols)))).select(*df.columns)
