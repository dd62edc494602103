"""SparkSession setup for the CLI, and concurrent execution of independent Spark actions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results do not depend on these options, so the library also works with an externally created session.
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run compiles several hundred stages, and model fitting executes the same ones repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def copy_session(spark: SparkSession, options: Mapping[str, str | int]) -> SparkSession:
    """Return a copy of the session with config overrides that do not affect other queries."""
    isolated_session = spark.newSession()
    for option in (
        *(spark.conf.getAll.items() - isolated_session.conf.getAll.items()),
        *options.items(),
    ):
        isolated_session.conf.set(*option)
    return isolated_session


def with_session_option(df: DataFrame, option: str, value: str | int) -> DataFrame:
    """Rebind `df` to a copy of its session with one config override that does not affect other queries."""
    isolated_session = copy_session(df.sparkSession, {option: value})
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        isolated_session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    This lets small stages of one action use the cores that another leaves idle. All actions finish
    before the first failure is raised, and all of them inherit the caller's job group.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
