"""Check that every query with a SQL definition returns the same rows as that SQL."""

import duckdb
import pytest

from tests.queries.running import run_selected_queries
from tests.support import assert_same_rows, recorded_plans
from tillwise.operators.joins import BROADCAST_OPTION
from tillwise.queries.catalogue import discover_queries
from tillwise.queries.definitions import (
    list_statement_names,
    build_sql,
    resolve_dependencies,
)
from tillwise.sources.tables import SCHEMAS

QUERIES_WITH_SQL = [
    name for name in discover_queries() if name in list_statement_names()
]

UNSCALABLE_NODES = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def executed_plans():
    return []


@pytest.fixture(scope="module")
def on_small_tables(request, spark, small_dir, executed_plans):
    with recorded_plans(executed_plans):
        return run_selected_queries(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    """Run the queries on the edge-case tables in a time zone with daylight saving time.

    Partition coalescing and broadcast joins are disabled to mimic execution on large tables.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_OPTION, 0)
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return run_selected_queries(request, session, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(on_small_tables, small, name):
    df, rows = on_small_tables[name].result()
    assert df.columns == small.columns(name)
    assert_same_rows(rows, small.rows(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition_on_edge_cases(on_awkward_tables, awkward, name):
    assert awkward.rows(name), "the awkward tables must exercise the query"
    assert_same_rows(on_awkward_tables[name].result().rows, awkward.rows(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_plans_have_no_cross_join_or_row_wise_python_udf(
    on_small_tables, executed_plans, name
):
    on_small_tables[name].result()
    assert len(executed_plans) >= len(on_small_tables)
    assert not [
        plan
        for plan in executed_plans
        if any(node in plan for node in UNSCALABLE_NODES)
    ]


def test_generated_sql_is_self_contained(small):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{small.data_dir}/{name}.parquet'"
        )
    assert_same_rows(
        connection.sql(build_sql("what_if_rescoring")).fetchall(),
        small.rows("what_if_rescoring"),
    )


def test_no_unused_sql_statements():
    used_statements = {
        step.partition("_of_")[0]
        for name in QUERIES_WITH_SQL
        for step in resolve_dependencies(name)
    }
    assert used_statements == set(list_statement_names())
