"""Run small queries concurrently, since a single query leaves most cores idle."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from tillwise.queries.catalogue import discover_queries

MAX_CONCURRENT_QUERIES = 5


class QueryResult(NamedTuple):
    table: DataFrame
    rows: list[Row]


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future[QueryResult]]:
    """Run the query given by the `name` parameter of each selected test that uses the requesting fixture.

    Query errors are raised only when `result()` is called on the corresponding future.
    """

    def run_query(name: str) -> QueryResult:
        df = discover_queries()[name](spark, data_dir)
        return QueryResult(df, df.collect())

    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}
