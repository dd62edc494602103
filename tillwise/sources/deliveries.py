"""Read delivered CSV files as numbered text lines: `file_id`, `line_no` and `line_text`.

Every file in the landing directory is read, compressed or not, unless its name starts with `.` or `_`.
The id of `735.csv` is 735. Any other name gets a derived id that increases with its numeric
suffix (`north-20111201.csv`). A large delivery may be split into parts that each repeat the header:
`735.from-500001.csv` continues `735.csv` at line 500,001.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    crc32,
    format_string,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    shiftleft,
    substr,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillwise.operators.joins import look_up
from tillwise.sources.storage import materialise_as_table

# A line prefixed with this control character is percent-encoded, so it can contain a line feed.
ESCAPE_MARK = "\x1e"

_PART_SUFFIX = r"(?i)[.]from-([0-9]+)(?=[.]csv)"


def escape_line(text: Column) -> Column:
    """Encode text as a single line that `number_lines` can decode. A null becomes an empty line."""
    needs_escape = text.contains("\n") | text.startswith(ESCAPE_MARK)
    return when(needs_escape, concat(lit(ESCAPE_MARK), url_encode(text))).otherwise(
        coalesce(text, lit(""))
    )


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each row's source `file_name` and the start offset of its input split (`block`)."""
    return df.selectExpr(
        "*", "_metadata.file_name", "_metadata.file_block_start as block"
    )


def scan_files(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    """Read a directory's files as text lines, in batch or streaming mode. Large files are split into blocks."""
    text = col("value")
    without_line_end = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return (
        with_file_metadata(reader.text(landing_dir, lineSep="\n"))
        .withColumn("line_text", without_line_end)
        .drop("value")
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Replace the `block` column from `with_file_metadata` with each row's 1-based `position` in its file."""
    indexed_rows, block_offsets = _place(df)
    joined = look_up(
        indexed_rows, block_offsets, ["file_name", "block"], spread_by=["place"]
    )
    return joined.withColumn("position", col("place") + col("shift")).drop(
        "block", "place", "shift"
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Assign each line from `scan_files` a file id and a line number within its delivery, and unescape its text."""
    indexed_rows, block_offsets = _place(df)
    base_name = regexp_replace("file_name", _PART_SUFFIX, "")
    min_name_for_id = F.min(base_name).over(Window.partitionBy(_file_id(base_name)))
    collision_error = raise_error(
        format_string(
            "%s and %s get the same id; rename one of them", min_name_for_id, base_name
        )
    )
    first_line_no = regexp_extract("file_name", _PART_SUFFIX, 1).try_cast("bigint")
    block_metadata = block_offsets.withColumns(
        {
            "file_id": when(
                min_name_for_id == base_name, _file_id(base_name)
            ).otherwise(collision_error),
            "skipped": coalesce(first_line_no - 2, lit(0)),
        }
    )
    position = col("place") + col("shift")
    text = col("line_text")
    unescaped = when(text.startswith(ESCAPE_MARK), try_url_decode(substr(text, lit(2))))
    return look_up(
        indexed_rows, block_metadata, ["file_name", "block"], spread_by=["place"]
    ).select(
        "file_id",
        when(position == 1, position)
        .otherwise(position + col("skipped"))
        .alias("line_no"),
        coalesce(unescaped, text).alias("line_text"),
    )


def read_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every file in a directory as numbered lines."""
    return number_lines(scan_files(spark.read, landing_dir))


def _place(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with an id (`place`), and per-block offsets (`shift`) that convert ids to file positions.

    A block's rows are consecutive in the task that reads them, so per-block row counts are enough
    to find where the next block starts. No file is sorted or shuffled into a single partition.
    """
    indexed_rows = materialise_as_table(
        df.withColumn("place", monotonically_increasing_id()), compression="zstd"
    )
    block_stats = indexed_rows.groupBy("file_name", "block").agg(
        count("*").alias("rows"), F.max("place").alias("last_place")
    )
    last_position = F.sum("rows").over(Window.partitionBy("file_name").orderBy("block"))
    return indexed_rows, block_stats.select(
        "file_name", "block", (last_position - col("last_place")).alias("shift")
    )


def _file_id(file_name: Column) -> Column:
    numeric_stem = regexp_extract(file_name, r"^(0|-?[1-9][0-9]*)[.]csv\z", 1).try_cast(
        "bigint"
    )
    numeric_suffix = (
        regexp_extract(file_name, r"(?i)([0-9]+)[.]csv", 1)
        .try_cast("int")
        .cast("bigint")
    )
    return coalesce(
        numeric_stem,
        shiftleft(numeric_suffix, 32) + crc32(file_name),
        xxhash64(file_name),
    )
