"""Queries that load the yearly sheets and validate, parse and merge extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.extracts import check_headers, parse_extracts
from tillwise.plans.ingestion import ingest, merge_delivery
from tillwise.queries import inputs
from tillwise.sources.archive import land_files, restore_line_numbers
from tillwise.sources.deliveries import read_files
from tillwise.sources.ledger import TransactionTable
from tillwise.sources.sheets import export_sheets, load_sheets
from tillwise.sources.storage import new_workspace_path
from tillwise.sources.tables import read_table


def load_yearly_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expected sheets from their folders, then reload them from the cache and return the lines unchanged."""
    folder = new_workspace_path(spark, "sheets")
    export_sheets(read_table(spark, data_dir, "invoice_lines"), f"{folder}/sheets")
    load_sheets(spark, f"{folder}/sheets", folder)
    return load_sheets(spark, f"{folder}/sheets", folder)


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each extract file's header contains all required columns."""
    headers = check_headers(read_table(spark, data_dir, "extract_lines"))
    return headers.select(
        "file_id", "accepted", "missing_columns", "extra_columns", "data_lines"
    )


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracts as CSV files, ingest them and return the well-formed lines with typed columns."""
    folder = new_workspace_path(spark, "ingestion")
    line_number_mapping = land_files(
        read_table(spark, data_dir, "extract_lines"), f"{folder}/inbox"
    )
    return ingest(
        restore_line_numbers(read_files(spark, f"{folder}/inbox"), line_number_mapping),
        folder,
    ).typed


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined extract lines, each with a rejection reason to report to the sender."""
    return parse_extracts(read_table(spark, data_dir, "extract_lines")).quarantined


def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new purchases from the extracts into the clean table and return the merged table."""
    folder = new_workspace_path(spark, "merge")
    ledger = TransactionTable(spark, f"{folder}/ledger")
    ledger.start_with(inputs.clean(spark, data_dir))
    merge_delivery(read_table(spark, data_dir, "extract_lines"), ledger, folder)
    return ledger.lines().drop("line_no")
