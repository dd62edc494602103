"""Test data builders and helpers for comparing results with the SQL definitions."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tillwise.functions.literals import local_table
from tillwise.models.inactivity import InactivityModel
from tillwise.models.purchase import PurchaseModel
from tillwise.models.spend import SpendModel
from tillwise.models.value import ValueModel
from tillwise.operators.cleaning import clean_lines, normalise_lines
from tillwise.queries.definitions import render_rule_sql, resolve_dependencies
from tillwise.settings import Calendar
from tillwise.sources.tables import SCHEMAS

CUTOFF = Calendar().training_cutoff

MODEL = ValueModel(
    PurchaseModel(0.5, 30.0, 0.4, 3.0),
    SpendModel(4.0, 2.0, 15.0, 70.0),
    InactivityModel(300.0, 2.0),
)

DEFAULT_RAW_LINE = {
    "line_id": None,
    "sheet_source": "Year 2009-2010",
    "invoice": "100",
    "stockcode": "MUG",
    "description": "TIN MUG",
    "quantity": 1,
    "invoicedate": datetime(2010, 1, 5, 10),
    "price": 10.0,
    "customer_id": "1",
    "country": "Norvask",
}

DEFAULT_CUSTOMER_FEATURES = {
    "customer_id": None,
    "frequency": 2,
    "recency_days": 100.0,
    "customer_tenure_days": 120.0,
    "days_since_last_purchase": 20.0,
    "monetary_value": 50.0,
    "average_order_value": 50.0,
    "total_revenue": 150.0,
}

_SQL_TYPES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
    datetime: "timestamp_ntz",
}


def days_before_cutoff(days: float) -> datetime:
    return CUTOFF - timedelta(days=days)


def make_raw_lines(spark: SparkSession, *overrides: Mapping[str, Any]) -> DataFrame:
    """Build one raw line per mapping, overriding valid defaults. Line IDs start at 1."""
    rows = [
        tuple((DEFAULT_RAW_LINE | {"line_id": line_id} | override).values())
        for line_id, override in enumerate(overrides, 1)
    ]
    return local_table(spark, rows, SCHEMAS["invoice_lines"])


def purchases(spark: SparkSession, *overrides: Mapping[str, Any]) -> DataFrame:
    """Build lines with `make_raw_lines`, then normalise and clean them."""
    return clean_lines(normalise_lines(make_raw_lines(spark, *overrides)))


def table(spark: SparkSession, records: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build a DataFrame from records with the same keys, inferring column types from the first non-null values."""
    records = list(records)
    column_types = {
        name: next(type(r[name]) for r in records if r[name] is not None)
        for name in records[0]
    }
    schema = ", ".join(
        f"`{name}` {_SQL_TYPES[python_type]}"
        for name, python_type in column_types.items()
    )
    return local_table(
        spark, [[record[name] for name in column_types] for record in records], schema
    )


def customers(
    spark: SparkSession, *overrides: Mapping[str, Any], **shared_overrides: Any
) -> DataFrame:
    """Build one customer per mapping, overriding or extending the defaults. IDs are `c0000`, `c0001`, etc."""
    records = (
        {"customer_id": f"c{i:04d}"} | shared_overrides | override
        for i, override in enumerate(overrides)
    )
    return table(spark, (DEFAULT_CUSTOMER_FEATURES | record for record in records))


def collect_column(
    df: DataFrame, column: str, order_by: str | Sequence[str]
) -> list[Any]:
    return [row[column] for row in df.orderBy(order_by).collect()]


def collect_by_key(df: DataFrame, key: str) -> dict[Any, Row]:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def frame(df: DataFrame, key: str) -> pd.DataFrame:
    return (
        pd.DataFrame(df.collect(), columns=df.columns)
        .set_index(key, verify_integrity=True)
        .sort_index()
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `folder`."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def read_csv_file(output_dir: Path) -> list[dict[str, str]]:
    """Read the records from an output directory, which must contain exactly one CSV part file."""
    (part_file,) = output_dir.glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as lines:
        return list(csv.DictReader(lines))


def read_json_file(output_dir: Path) -> dict[str, list[dict[str, Any]]]:
    """Read the sections of a report, which must consist of a single JSON document."""
    (part_file,) = output_dir.glob("part-*")
    return json.loads(part_file.read_text(encoding="utf-8"))


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match in any order, comparing doubles within floating-point tolerance."""

    def sort_key(row: Sequence[Any]) -> tuple:
        exact_values = [str(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return type(left) is type(right) and left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def recorded_plans(plans: list[str]) -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame checkpointed, written or collected within the context."""

    def with_plan_recording(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: Any) -> Any:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect"):
            patch.setattr(
                ClassicDataFrame,
                name,
                with_plan_recording(getattr(ClassicDataFrame, name)),
            )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_plan_recording(ClassicDataFrame.write.fget)),
        )
        yield plans


class DuckDBReference:
    """Computes reference results by running the SQL definitions in DuckDB over a directory of tables."""

    def __init__(self, data_dir: str, **path_overrides: str) -> None:
        """Load the tables from `data_dir`. `path_overrides` maps table names to alternative Parquet paths."""
        self.data_dir = data_dir
        self._database = duckdb.connect()
        for name in SCHEMAS:
            path = path_overrides.get(name, f"{data_dir}/{name}.parquet")
            self._database.execute(f"CREATE TABLE {name} AS SELECT * FROM '{path}'")

    def rows(self, name: str) -> list[tuple]:
        return self._relation(name).fetchall()

    def columns(self, name: str) -> list[str]:
        return list(self._relation(name).columns)

    def frame(self, name: str, key: str | None = None) -> pd.DataFrame:
        result = pd.DataFrame(self.rows(name), columns=self.columns(name))
        return result.set_index(key).sort_index() if key else result

    def applied(
        self, rules: Sequence[str], statement: str, dependency: str, key: str
    ) -> pd.DataFrame:
        """Run `statement` over the definition `dependency`, then apply each rule with the previous result as `{input}`."""
        self._relation(dependency)
        for rule in rules:
            statement = f"WITH given AS ({statement})\nSELECT * FROM (\n{render_rule_sql(rule, 'given')})"
        result = self._database.sql(statement)
        return (
            pd.DataFrame(result.fetchall(), columns=result.columns)
            .set_index(key)
            .sort_index()
        )

    def _relation(self, name: str) -> Any:
        for table_name, statement in (
            {} if name in SCHEMAS else resolve_dependencies(name)
        ).items():
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS {statement}"
            )
        return self._database.sql(f"SELECT * FROM {name}")
