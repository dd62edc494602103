"""Validation job: clean raw transaction lines and publish the clean table with its audit trail."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from tillwise import __version__
from tillwise.functions.literals import local_table
from tillwise.operators.audit import (
    anomaly_aggregates,
    audit_metrics,
    audit_steps,
    count_anomalies,
    validation_checks,
)
from tillwise.operators.cleaning import (
    CLEAN_SCHEMA,
    LINE_COLUMNS,
    clean_lines,
    deduplicate_lines_with_counts,
    reduce_invalid_lines_to_keys,
    passes_quality_checks,
    pseudonymise,
    normalise_lines,
    with_revenue,
)
from tillwise.session import run_concurrently
from tillwise.settings import CleaningRules, Settings, as_json
from tillwise.sources.outputs import (
    is_complete,
    read_published,
    read_report,
    write_csv,
    write_parquet,
    write_report,
)
from tillwise.sources.storage import exists, materialise, materialise_as_table

CLEAN_TABLE = "clean_transactions"
AUDIT_TRAIL = "audit_trail"
TRANSACTION_TABLE_FOLDER = "ledger"


def build_run_metadata(
    spark: SparkSession, settings: Settings | CleaningRules, finished: bool = True
) -> DataFrame:
    """Build a report's `run` section: timestamp, package version, settings and completion flag."""
    record = (datetime.now(UTC).isoformat(), __version__, as_json(settings), finished)
    return local_table(
        spark,
        [record],
        "run_at string, version string, settings string, finished boolean",
    )


def has_finished(
    spark: SparkSession,
    folder: str,
    report_name: str,
    settings: Settings | CleaningRules,
) -> bool:
    """Return whether the report records a completed run with identical settings."""
    report = read_report(spark, folder, report_name)
    if report is None:
        return False
    (run,) = report.first().run
    return run.finished and run.settings == as_json(settings)


def validate(
    raw_lines: DataFrame, folder: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Publish the clean table as Parquet and gzipped CSV, then write the audit trail and return the stored table."""
    spark = raw_lines.sparkSession
    normalised = normalise_lines(raw_lines)
    if exists(spark, f"{folder}/{TRANSACTION_TABLE_FOLDER}"):
        raise FileExistsError(
            f"deliveries have been merged into the clean table of {folder}; use a new folder"
        )
    if is_complete(spark, f"{folder}/{AUDIT_TRAIL}.json"):
        # Invalidate the previous audit trail so it cannot mark the table as complete during the overwrite.
        write_report(
            {"run": build_run_metadata(spark, rules, finished=False)},
            folder,
            AUDIT_TRAIL,
        )

    def write_clean_table(transactions: DataFrame) -> DataFrame:
        if rules.pseudonymise_customers:
            transactions = pseudonymise(materialise_as_table(transactions))
        return write_parquet(transactions, folder, CLEAN_TABLE)

    stored, anomaly_counts = _clean_and_count_anomalies(
        normalised, rules, write_clean_table
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: materialise(audit_metrics(stored, anomaly_counts.first().initial_rows)),
        lambda: write_csv(stored, folder, CLEAN_TABLE, compressed=True),
    )
    sections = {
        "run": build_run_metadata(spark, rules),
        "audit_steps": audit_steps(anomaly_counts, rules),
        "validation_checks": validation_checks(anomaly_counts),
        "audit_metrics": metrics,
    }
    write_report(sections, folder, AUDIT_TRAIL)
    return stored


def get_or_build_clean_table(
    spark: SparkSession,
    read_raw: Callable[[], DataFrame],
    folder: str,
    rules: CleaningRules = CleaningRules(),
) -> tuple[DataFrame, bool]:
    """Return the clean table and whether it was reused. `read_raw` is called only if the table must be built."""
    if has_finished(spark, folder, AUDIT_TRAIL, rules) and is_complete(
        spark, f"{folder}/{CLEAN_TABLE}.parquet"
    ):
        return read_published(spark, folder, CLEAN_TABLE, CLEAN_SCHEMA), True
    return validate(read_raw(), folder, rules), False


def _clean_and_count_anomalies(
    normalised: DataFrame,
    rules: CleaningRules,
    write_table: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Write the clean table and return it with the `count_anomalies` metrics, shuffling the raw lines only once."""
    # Spark optimises away an empty input along with its observed metrics, so count those separately.
    if not rules.deduplicate or normalised.isEmpty():
        return write_table(clean_lines(normalised, rules)), materialise(
            count_anomalies(normalised, rules)
        )
    # The write tasks collect the metrics, and each task is counted only once even if it is retried.
    observation = Observation()
    lines = reduce_invalid_lines_to_keys(
        normalised.select("line_id", *LINE_COLUMNS), rules
    )
    deduplicated = deduplicate_lines_with_counts(
        lines, col("line_id"), drawn_from=normalised
    )
    observed = deduplicated.observe(observation, *anomaly_aggregates(rules))
    stored = write_table(
        with_revenue(observed.filter(passes_quality_checks(rules)).drop("copies"))
    )
    counts = observation.get
    return stored, local_table(
        normalised.sparkSession,
        [counts.values()],
        ", ".join(f"`{name}` bigint" for name in counts),
    )
