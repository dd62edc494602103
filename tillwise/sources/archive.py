"""Reconstruct the delivered CSV files from an archive of numbered text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    row_number,
    when,
)

from tillwise.operators.extracts import extract_file_headers
from tillwise.operators.joins import look_up
from tillwise.sources.deliveries import escape_line
from tillwise.sources.storage import (
    glob_paths,
    materialise,
    move_files,
    new_workspace_path,
)

LINES_PER_PART = 250_000

_LINE_END = "\r\n"


def land_files(
    lines: DataFrame, landing_dir: str, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Write archived lines as CSV files, splitting large files into parts to limit each task's output.

    Null lines are written as empty lines, and lines containing a line feed are escaped. Returns a mapping
    from the number assigned on read (`line_no`) to `archived_no`, for the lines where these differ.
    """
    spark = lines.sparkSession
    parts = _split_into_parts(lines, lines_per_part)
    # Prepend the header to every part after the first.
    first_line = concat_ws(
        _LINE_END, when(col("skipped") > 0, col("header")), "line_text"
    )
    # Readers strip a file's leading byte order mark (BOM), so double one that is part of the data.
    content = when(
        col("row") == 1, regexp_replace(first_line, "^\ufeff", "$0$0")
    ).otherwise(col("line_text"))
    output_lines = parts.sortWithinPartitions("file_name", "line_no").select(
        "file_name", content.alias("content")
    )

    staging_dir = new_workspace_path(spark, "landing")
    writer = output_lines.write.option("maxRecordsPerFile", 0).partitionBy("file_name")
    writer.text(staging_dir, compression="none", lineSep=_LINE_END)
    staged_paths = glob_paths(spark, f"{staging_dir}/file_name=*/part-*")
    move_files(
        spark,
        landing_dir,
        {path.split("/")[-2].removeprefix("file_name="): path for path in staged_paths},
    )

    line_no_mapping = parts.selectExpr(
        "file_id", "skipped + row as line_no", "line_no as archived_no"
    )
    return line_no_mapping.filter("line_no != archived_no")


def restore_line_numbers(lines: DataFrame, line_no_mapping: DataFrame) -> DataFrame:
    """Restore the archived line numbers of lines read from landed files."""
    line_no_mapping = materialise(line_no_mapping)
    if line_no_mapping.isEmpty():
        return lines
    joined = lines.join(line_no_mapping, ["file_id", "line_no"], "left")
    return materialise(
        joined.withColumn("line_no", coalesce("archived_no", "line_no")).drop(
            "archived_no"
        )
    )


def _split_into_parts(lines: DataFrame, lines_per_part: int) -> DataFrame:
    """Assign each line to a part, adding the part's `file_name` and line offset (`skipped`), and the `row` within it."""
    part_offset = col("skipped")
    escaped_lines = lines.withColumn("line_text", escape_line(col("line_text")))
    line_offset = col("line_no") - col("header_no")
    suffix = when(
        part_offset > 0, concat(lit(".from-"), (part_offset + 1).cast("string"))
    ).otherwise("")
    return (
        look_up(
            escaped_lines,
            extract_file_headers(escaped_lines),
            ["file_id"],
            spread_by=["line_no"],
        )
        .withColumn("skipped", line_offset - line_offset % lines_per_part)
        .withColumn(
            "file_name", concat(col("file_id").cast("string"), suffix, lit(".csv"))
        )
        .withColumn(
            "row", row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
        )
    )
