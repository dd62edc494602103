"""Parse the numbered text lines of source CSV files into typed invoice lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    count,
    element_at,
    lit,
    min_by,
    size,
    transform,
    when,
)

from tillwise.functions.barriers import add_optimisation_barrier
from tillwise.functions.csv_fields import field_value, split_fields
from tillwise.functions.literals import first_match
from tillwise.operators.cleaning import COLUMN_ALIASES, LINE_COLUMNS, normalise_lines
from tillwise.operators.joins import look_up


class ParsedExtracts(NamedTuple):
    """Typed well-formed lines, and quarantined lines with their rejection `reason`."""

    typed: DataFrame
    quarantined: DataFrame


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line (`header_no`, `header`) and its data line count."""
    return lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
        (count("*") - 1).alias("data_lines"),
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Check each file's header for the required columns and record their 1-based positions in `places`."""

    def find_first_position(aliases: tuple[str, ...]) -> Column:
        return array_min(
            transform("names", lambda name, index: when(name.isin(*aliases), index + 1))
        )

    header_names = coalesce(
        transform(split_fields(col("header")), field_value), array()
    )
    positions = array(
        *(
            find_first_position((column, *aliases))
            for column, aliases in COLUMN_ALIASES.items()
        )
    )
    missing_cols = F.filter(
        lit(list(LINE_COLUMNS)), lambda _, index: col("places")[index].isNull()
    )
    return (
        extract_file_headers(lines)
        .withColumn("names", header_names)
        .withColumn("places", positions)
        .select(
            "file_id",
            (size(missing_cols) == 0).alias("accepted"),
            array_join(missing_cols, ",").alias("missing_columns"),
            (size("names") - len(LINE_COLUMNS) + size(missing_cols)).alias(
                "extra_columns"
            ),
            "data_lines",
            "header_no",
            size("names").alias("width"),
            "places",
        )
    )


def parse_extracts(lines: DataFrame) -> ParsedExtracts:
    """Parse each line using its file's header, normalising well-formed lines and quarantining the rest."""
    raw_df, quarantined_df = split_records(lines, check_headers(lines))
    return ParsedExtracts(normalise_lines(raw_df), quarantined_df)


def split_records(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into well-formed records (required columns as strings) and quarantined lines with a `reason`.

    The same validation applies to every delivery and sheet. `headers` is the output of `check_headers`.
    `lines` is scanned more than once.
    """
    joined_df = look_up(lines, headers, ["file_id"], spread_by=["line_no"])
    records = joined_df.filter((col("line_no") > col("header_no")) | ~col("accepted"))
    is_multiline = col("line_text").contains("\n")
    fields = when(~is_multiline, split_fields(col("line_text")))
    records = add_optimisation_barrier(records.withColumn("fields", fields), "fields")
    field_count = array_size("fields")
    expected_count = col("width")
    reason = first_match(
        [
            (~col("accepted"), concat(lit("file lacks columns: "), "missing_columns")),
            (coalesce("line_text", lit("")) == "", "empty line"),
            (is_multiline, "line break in the record"),
            (field_count.isNull(), "bad quoting"),
            (field_count < expected_count, "too few fields"),
            (field_count > expected_count, "too many fields"),
        ]
    )
    well_formed_df = records.filter(col("accepted") & (field_count == expected_count))
    quarantined_df = records.select(
        "file_id", "line_no", "line_text", reason.alias("reason")
    ).dropna(subset="reason")
    return _extract_required_fields(well_formed_df), quarantined_df


def _extract_required_fields(records: DataFrame) -> DataFrame:
    """Extract the required columns as strings, using their positions in each record's source file."""
    raw_fields = (
        element_at("fields", col("places")[index]).alias(name)
        for index, name in enumerate(LINE_COLUMNS)
    )
    values = {name: field_value(col(name)) for name in LINE_COLUMNS}
    return add_optimisation_barrier(
        records.select("file_id", "line_no", *raw_fields).withColumns(values),
        *LINE_COLUMNS,
    )
