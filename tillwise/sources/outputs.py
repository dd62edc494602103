"""Read and write published outputs: Parquet and CSV tables, single-file exports and JSON reports.

Each output is a directory that is treated as present only once Spark has written its `_SUCCESS` marker,
so partial output from an interrupted job is never read and a rerun overwrites it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType, StructField, StructType

from tillwise.session import run_concurrently, with_session_option
from tillwise.sources.storage import exists, get_session_for_table
from tillwise.sources.tables import conform_to_schema

COMPLETE_MARKER = "_SUCCESS"
PARQUET_CODEC = "zstd"

# Maximum open file writers per task. Spark sorts a task's remaining rows only if it needs more.
_MAX_CONCURRENT_WRITERS = 64

# Use RFC 4180 quoting, and preserve whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class MissingTableError(FileNotFoundError):
    """Raised when a table that an upstream job should have published is missing."""


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a `_SUCCESS` marker regardless of the cluster default."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a `writer_with_success_marker` that overwrites the entire existing output."""
    return (
        writer_with_success_marker(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Enable concurrent file writers, so that a write to a few output partitions skips the per-task sort."""
    return with_session_option(
        rows, "spark.sql.maxConcurrentOutputFileWriters", _MAX_CONCURRENT_WRITERS
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the output has a `_SUCCESS` marker."""
    return exists(spark, f"{path}/{COMPLETE_MARKER}")


def write_parquet(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `<folder>/<name>.parquet` and return a DataFrame that reads it back."""
    path = f"{folder}/{name}.parquet"
    overwrite_writer(rows).parquet(path, compression=PARQUET_CODEC)
    return (
        get_session_for_table(rows.sparkSession, path)
        .read.schema(rows.schema)
        .parquet(path)
    )


def write_csv(
    rows: DataFrame, folder: str, name: str, compressed: bool = False
) -> None:
    """Write `<folder>/<name>.csv` with one file per task, gzipped as `.csv.gz` if `compressed` is set."""
    writer = overwrite_writer(rows).options(
        timestampNTZFormat=_CSV_TIMESTAMP_FORMAT,
        **(_FAST_GZIP_OPTIONS if compressed else {}),
    )
    writer.csv(f"{folder}/{name}.csv", **_CSV_OPTIONS)


def publish(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table as Parquet and CSV, computing it only once, and return the Parquet-backed DataFrame."""
    parquet_df = write_parquet(rows, folder, name)
    write_csv(parquet_df, folder, name)
    return parquet_df


def export_csv(
    report_df: DataFrame, folder: str, name: str, sort_columns: Sequence[str]
) -> None:
    """Write a table as a single sorted CSV file. Its row count must not grow with the input data."""
    write_csv(
        report_df.repartition(1).sortWithinPartitions(*sort_columns), folder, name
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read RFC 4180 files with a common header as string columns. Unquoted empty fields are null.

    Records may span multiple lines, so each file is read by one task. Malformed quoting raises an error.
    """
    strict_options = {
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
        "enforceSchema": False,
    }
    return spark.read.csv(
        path, multiLine=True, nullValue="\0", **strict_options, **_CSV_OPTIONS
    )


def read_published(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read a published table from Parquet, falling back to CSV, and conform it to `schema`."""
    parquet_path = f"{folder}/{name}.parquet"
    csv_path = f"{folder}/{name}.csv"
    if is_complete(spark, parquet_path):
        return conform_to_schema(
            get_session_for_table(spark, parquet_path).read.parquet(parquet_path),
            schema,
            name,
        )
    if is_complete(spark, csv_path):
        return conform_to_schema(
            read_csv(get_session_for_table(spark, csv_path), csv_path), schema, name
        )
    raise MissingTableError(
        f"table {name} is published neither as Parquet nor as CSV in {folder}"
    )


def write_report(
    sections: Mapping[str, DataFrame], folder: str, name: str
) -> DataFrame:
    """Write one JSON document with an array of records per section and an embedded `schema`, and read it back.

    Sections are collected concurrently and must be summaries whose row counts do not grow with the input data.
    """
    spark = next(iter(sections.values())).sparkSession
    path = f"{folder}/{name}.json"
    schema = StructType(
        [StructField(section, ArrayType(df.schema)) for section, df in sections.items()]
    )
    records = run_concurrently(
        spark, *(partial(_collect_records, df) for df in sections.values())
    )
    report_struct = from_json(
        lit(json.dumps(dict(zip(sections, records, strict=True)))), schema
    )
    report_df = spark.range(1, numPartitions=1).select(
        *(report_struct[section].alias(section) for section in sections),
        lit(schema.toDDL()).alias("schema"),
    )
    overwrite_writer(report_df).options(**_JSON_OPTIONS).json(path)
    return spark.read.schema(schema).json(path)


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a published report's sections as a single row, or return None if it is missing or incomplete."""
    path = f"{folder}/{name}.json"
    if not is_complete(spark, path):
        return None
    (schema,) = spark.read.schema("schema string").json(path).first()
    return spark.read.schema(schema).json(path)


def _collect_records(summary: DataFrame) -> list[dict]:
    json_rows = summary.select(to_json(struct("*"), _JSON_OPTIONS)).collect()
    return [json.loads(record_json) for (record_json,) in sorted(json_rows)]
