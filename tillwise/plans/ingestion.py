"""Ingestion jobs: parse delivered CSV lines and merge them into the stored clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tillwise.functions.literals import local_table
from tillwise.operators.cleaning import (
    deduplicate_lines,
    passes_quality_checks,
    with_revenue,
)
from tillwise.operators.extracts import ParsedExtracts, parse_extracts
from tillwise.session import run_concurrently
from tillwise.settings import CleaningRules
from tillwise.sources.ledger import TransactionTable, arrival_order
from tillwise.sources.outputs import write_parquet, write_report

DELIVERED_TABLE = "delivered_lines"
QUARANTINE = "quarantine"
MERGE_REPORT = "merge_report"


def ingest(raw_lines: DataFrame, folder: str) -> ParsedExtracts:
    """Parse numbered text lines, publish the typed and quarantined rows, and return both stored tables."""
    parsed = parse_extracts(raw_lines)
    return ParsedExtracts(
        *run_concurrently(
            raw_lines.sparkSession,
            lambda: write_parquet(parsed.typed, folder, DELIVERED_TABLE),
            lambda: write_parquet(parsed.quarantined, folder, QUARANTINE),
        )
    )


def merge_delivery(
    raw_lines: DataFrame,
    ledger: TransactionTable,
    folder: str,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Ingest numbered text lines, insert new purchases into the ledger, and return the reported counts.

    Each line is counted exactly once: as inserted, duplicate, rejected by a quality check, or
    quarantined. The merge is idempotent, so merging the same lines again inserts nothing.
    """
    rules.require_mergeable()
    spark = raw_lines.sparkSession
    typed, quarantined = ingest(raw_lines, folder)
    purchases = deduplicate_lines(
        typed.filter(passes_quality_checks(rules)), arrival_order()
    )
    inserted_count, (parsed_count, valid_count), quarantined_count = run_concurrently(
        spark,
        lambda: ledger.lines(
            after=ledger.insert_new(with_revenue(purchases)) - 1
        ).count(),
        lambda: typed.agg(count("*"), count_if(passes_quality_checks(rules))).first(),
        quarantined.count,
    )
    counts = local_table(
        spark,
        [
            (
                inserted_count,
                valid_count - inserted_count,
                parsed_count - valid_count,
                quarantined_count,
            )
        ],
        "inserted_lines bigint, known_lines bigint, refused_lines bigint, quarantined_lines bigint",
    )
    write_report({"counts": counts}, folder, MERGE_REPORT)
    return counts
