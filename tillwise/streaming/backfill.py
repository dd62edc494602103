"""Backfill streaming jobs by replaying historical data as a file stream."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.storage import glob_paths, move_files
from tillwise.streaming.running import StreamingJob, read_parquet_stream

MAX_ROWS_PER_FILE = 5_000_000
FILES_PER_BATCH = 8

# Together with `MAX_ROWS_PER_FILE`, this caps the batch size, so larger tables take more batches.
MAX_FILES_PER_BATCH = 1_000


def feed_files_with_restart(
    spark: SparkSession,
    files: Sequence[str],
    inbox: str,
    job_factory: Callable[[int], StreamingJob],
    num_batches: int = 3,
) -> None:
    """Move files into a watched directory in two groups, stopping and restarting the job in between.

    `job_factory` receives the number of files per batch, sized to target `num_batches` or more batches.
    """
    files_per_batch = min(
        max(math.ceil(len(files) / num_batches), 1), MAX_FILES_PER_BATCH
    )
    split_index = files_per_batch * math.ceil(num_batches / 2)
    for file_group in (files[:split_index], files[split_index:]):
        move_files(spark, inbox, {path.rsplit("/", 1)[-1]: path for path in file_group})
        job_factory(files_per_batch).drain()


def replay(
    df: DataFrame,
    folder: str,
    job_factory: Callable[[DataFrame], StreamingJob],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from an entire stored table, split into files without repartitioning or sorting."""
    spark, inbox = df.sparkSession, f"{folder}/inbox"
    rows_per_file = min(
        df.count() // (num_batches * FILES_PER_BATCH) + 1, MAX_ROWS_PER_FILE
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{folder}/backlog")

    def build_job(files_per_batch: int) -> StreamingJob:
        return job_factory(
            read_parquet_stream(spark, inbox, df.schema, files_per_batch)
        )

    feed_files_with_restart(
        spark,
        glob_paths(spark, f"{folder}/backlog/*.parquet"),
        inbox,
        build_job,
        num_batches,
    )
