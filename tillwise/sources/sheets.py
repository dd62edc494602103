"""Read and export the yearly sheets of raw invoice lines, each stored as Parquet or CSV."""

from __future__ import annotations

import logging
import warnings
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillwise.functions.literals import local_table
from tillwise.functions.text import (
    parse_number,
    parse_timestamp,
    parse_timestamp_as,
    parse_whole_number,
    strip,
)
from tillwise.operators.cleaning import cast_values, standardise_names
from tillwise.operators.extracts import check_headers, split_records
from tillwise.operators.joins import look_up, union_all
from tillwise.session import run_concurrently
from tillwise.settings import SheetSettings
from tillwise.sources.deliveries import scan_files, with_file_metadata, with_positions
from tillwise.sources.outputs import (
    MissingTableError,
    with_concurrent_writers,
    is_complete,
    read_csv,
    write_parquet,
)
from tillwise.sources.storage import exists, is_file, materialise
from tillwise.sources.tables import SCHEMAS, MissingColumnsError, conform_to_schema

_log = logging.getLogger(__name__)

RAW_CACHE = "invoice_lines"
SHEET_QUARANTINE = "sheet_quarantine"

QUARANTINE_SCHEMA = "line_id bigint, sheet_source string, file_name string, position bigint, line_text string, reason string"

# Maps standardised column names to the raw table's names, where they differ.
_RAW_NAMES = {
    "invoice_id": "invoice",
    "stock_code": "stockcode",
    "transaction_date": "invoicedate",
    "unit_price": "price",
}


class Sheets(NamedTuple):
    """The raw invoice lines and the quarantined malformed lines, which follow `QUARANTINE_SCHEMA`."""

    lines: DataFrame
    quarantined: DataFrame


class _Sheet(NamedTuple):
    """The rows of one sheet. If the source has no IDs, the generated `line_id` runs from 1 to `numbered`."""

    lines: DataFrame
    quarantined: DataFrame | None = None
    numbered: int = 0


def export_sheets(lines_df: DataFrame, sheets_dir: str) -> None:
    """Write raw lines to the new directory `sheets_dir` as Parquet, partitioned by `sheet_source`."""
    with_concurrent_writers(lines_df).write.partitionBy("sheet_source").parquet(
        sheets_dir
    )


def read_sheets(
    spark: SparkSession, sheets_dir: str, settings: SheetSettings = SheetSettings()
) -> Sheets:
    """Read the configured sheets without cleaning them, tagging each line with `sheet_source`.

    A sheet is either a Parquet directory (`<name>` or `sheet_source=<name>`) or `<name>.csv`, a file or
    a directory of files that each have a header. All known column aliases are accepted. Unless the Parquet
    source has a `line_id`, consecutive IDs are assigned from 1, ordered by sheet, file name and position.
    A malformed CSV line keeps its ID and does not affect other lines. A missing sheet emits a warning;
    an error is raised if a column is missing or no sheets are found.
    """
    sheets = run_concurrently(
        spark,
        *(
            partial(_read_sheet, spark, sheets_dir, name, settings)
            for name in settings.names
        ),
    )
    line_dfs = []
    quarantine_dfs = [local_table(spark, [], QUARANTINE_SCHEMA)]
    id_offset = 0
    for name, sheet in zip(settings.names, sheets, strict=True):
        if sheet is None:
            warnings.warn(f"sheet {name!r} is not in {sheets_dir}", stacklevel=2)
            continue
        metadata = {
            "sheet_source": lit(name),
            "line_id": col("line_id") + (id_offset if sheet.numbered else 0),
        }
        line_dfs.append(
            conform_to_schema(
                sheet.lines.withColumnsRenamed(_RAW_NAMES).withColumns(metadata),
                SCHEMAS[RAW_CACHE],
                name,
            )
        )
        if sheet.quarantined is not None:
            quarantine_dfs.append(
                conform_to_schema(
                    sheet.quarantined.withColumns(metadata), QUARANTINE_SCHEMA, name
                )
            )
        id_offset += sheet.numbered
    if not line_dfs:
        raise MissingTableError(
            f"none of the sheets {list(settings.names)} is in {sheets_dir}"
        )
    return Sheets(union_all(line_dfs), union_all(quarantine_dfs))


def load_sheets(
    spark: SparkSession,
    sheets_dir: str,
    folder: str,
    settings: SheetSettings = SheetSettings(),
    use_cache: bool = True,
) -> DataFrame:
    """Load the raw table from its cache in `folder`, rebuilding it and `SHEET_QUARANTINE` on a cache miss."""
    cache_path = f"{folder}/{RAW_CACHE}.parquet"
    if use_cache and is_complete(spark, cache_path):
        return spark.read.schema(SCHEMAS[RAW_CACHE]).parquet(cache_path)
    if is_file(spark, cache_path):
        raise FileExistsError(
            f"{cache_path} is not a cache that this job wrote, so it is left alone"
        )
    sheets = read_sheets(spark, sheets_dir, settings)
    if malformed_count := write_parquet(
        sheets.quarantined, folder, SHEET_QUARANTINE
    ).count():
        _log.warning(
            "%d malformed lines are set aside in %s/%s.parquet",
            malformed_count,
            folder,
            SHEET_QUARANTINE,
        )
    return write_parquet(sheets.lines, folder, RAW_CACHE)


def _read_sheet(
    spark: SparkSession, sheets_dir: str, name: str, settings: SheetSettings
) -> _Sheet | None:
    for parquet_dir in (f"{sheets_dir}/{name}", f"{sheets_dir}/sheet_source={name}"):
        if exists(spark, parquet_dir):
            parquet_df = spark.read.parquet(parquet_dir)
            sheet = (
                _Sheet(parquet_df)
                if "line_id" in parquet_df.columns
                else _number_records(parquet_df)
            )
            return sheet._replace(lines=cast_values(sheet.lines))
    csv_path = f"{sheets_dir}/{name}.csv"
    if not exists(spark, csv_path):
        return None
    sheet = (
        _number_records(read_csv(spark, csv_path))
        if settings.multi_line
        else _read_by_line(spark, csv_path)
    )
    return sheet._replace(
        lines=_cast_raw_columns(sheet.lines, settings.date_formats.get(name))
    )


def _number_records(scan_df: DataFrame) -> _Sheet:
    records_df = with_positions(with_file_metadata(scan_df))
    return _assign_line_ids(
        _Sheet(records_df),
        materialise(records_df.groupBy("file_name").count()),
        header_lines=0,
    )


def _read_by_line(spark: SparkSession, path: str) -> _Sheet:
    """Read CSV with one record per line, which allows a file to be split across tasks."""
    renames = {"file_id": "file_name", "line_no": "position"}
    lines_df = with_positions(scan_files(spark.read, path)).withColumnsRenamed(
        {new: old for old, new in renames.items()}
    )
    # Pass only the header lines; otherwise the check would sort all lines by file to find them.
    headers_df = materialise(check_headers(lines_df.filter(col("line_no") == 1)))
    if invalid_header := headers_df.filter(~col("accepted")).first():
        raise MissingColumnsError(
            f"{invalid_header.file_id} of {path} lacks required columns: {invalid_header.missing_columns}"
        )
    sheet = _Sheet(
        *(df.withColumnsRenamed(renames) for df in split_records(lines_df, headers_df))
    )
    record_counts_df = lines_df.groupBy(col("file_id").alias("file_name")).agg(
        (count("*") - 1).alias("count")
    )
    return _assign_line_ids(sheet, materialise(record_counts_df), header_lines=1)


def _assign_line_ids(
    sheet: _Sheet, record_counts_df: DataFrame, header_lines: int
) -> _Sheet:
    """Assign consecutive line IDs ordered by `file_name` and `position`, using each file's record `count`."""
    preceding_count = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    offsets_df = record_counts_df.select(
        "file_name", (preceding_count - header_lines).alias("shift")
    )

    def with_line_id(df: DataFrame) -> DataFrame:
        joined_df = look_up(df, offsets_df, ["file_name"], spread_by=["position"])
        return joined_df.withColumn("line_id", col("position") + col("shift"))

    quarantine_df = (
        None if sheet.quarantined is None else with_line_id(sheet.quarantined)
    )
    return _Sheet(
        with_line_id(sheet.lines),
        quarantine_df,
        record_counts_df.agg(F.sum("count")).first()[0] or 0,
    )


def _cast_raw_columns(records_df: DataFrame, date_format: str | None) -> DataFrame:
    """Cast the quantity, date and price columns. Non-finite prices are preserved because this is the raw table."""
    quantity, date, price = (
        strip(col(name)) for name in ("quantity", "transaction_date", "unit_price")
    )
    custom_format_date = (
        parse_timestamp_as(date, date_format) if date_format else lit(None)
    )
    non_finite_price = when(
        price.isin("NaN", "Infinity", "-Infinity"), price.try_cast("double")
    )
    return standardise_names(records_df).withColumns(
        {
            "quantity": coalesce(
                quantity.try_cast("bigint"), parse_whole_number(quantity)
            ),
            "transaction_date": coalesce(
                custom_format_date, parse_timestamp(date, seconds_optional=True)
            ),
            "unit_price": coalesce(parse_number(price), non_finite_price),
        }
    )
