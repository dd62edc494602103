"""Shared file system utilities: working directories, reliable checkpoints and path operations."""

from __future__ import annotations

import atexit
import math
import tempfile
import threading
import uuid
from collections.abc import Mapping
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tillwise.session import copy_session

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"

# This much compressed line data, or shuffled aggregates of it, needs a few hundred megabytes of task memory.
BYTES_PER_TASK = 8 * 2**20

_folder_lock = threading.RLock()

# Maps each shared directory to this process's scratch subdirectory for intermediate tables.
_scratch_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_OPTION, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_OPTION} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillwise-"))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so that it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    # `toDF` gives the columns new expression IDs; without them, a join back to the source can fail.
    return df.toDF(*df.columns).checkpoint()


def materialise_as_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet, which is compressed and supports column pruning and predicate pushdown.

    Use instead of `materialise` for data as large as the invoice lines. The table lasts until this process exits.
    """
    path = f"{_get_scratch_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_session_for_table(spark: SparkSession, path: str) -> SparkSession:
    """Return a session tuned to a table's size, so that larger tables get more tasks rather than larger ones.

    Small tables use `spark` itself. Larger ones use a copy, which DataFrames derived from the table
    inherit. Explicitly configured sizes are preserved, as is a higher shuffle partition count.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = file_system.globStatus(hadoop_path) or ()
    total_bytes = sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )
    if total_bytes <= 2 * BYTES_PER_TASK:
        return spark
    size_options = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK,
        # With more than 200 shuffle partitions, a task buffers its entire split uncompressed or spills it to disk.
        "spark.sql.files.maxPartitionBytes": 2 * BYTES_PER_TASK,
        # Keep Spark's default ratio of up to 32 small files per split.
        "spark.sql.files.openCostInBytes": BYTES_PER_TASK // 16,
    }
    unset_options = {
        option: size_options[option]
        for option in size_options.keys() - spark.conf.getAll.keys()
    }
    num_partitions = max(
        math.ceil(total_bytes / BYTES_PER_TASK),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return copy_session(
        spark, unset_options | {"spark.sql.shuffle.partitions": num_partitions}
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file. Spark outputs are always directories."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def move_files(spark: SparkSession, folder: str, files: Mapping[str, str]) -> None:
    """Move fully written files into `folder`, where each appears atomically. `files` maps target names to source paths.

    Creates the directory if needed. Raises `OSError` rather than overwriting an existing target.
    """
    file_system, target_dir = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(target_dir)
    path_class = _get_hadoop_path_class(spark)
    for name, source in files.items():
        target = path_class(target_dir, name)
        if file_system.exists(target) or not file_system.rename(
            path_class(source), target
        ):
            raise OSError(f"cannot move {source} to {folder}/{name}")


def _get_scratch_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    with _folder_lock:
        if shared_dir not in _scratch_folders:
            _scratch_folders[shared_dir] = new_workspace_path(spark, "scratch")
            atexit.register(
                _remove_scratch,
                *_resolve_hadoop_path(spark, _scratch_folders[shared_dir]),
            )
        return _scratch_folders[shared_dir]


def _remove_scratch(file_system: Any, location: Any) -> None:
    # The JVM may already have shut down, leaving cleanup to the shared directory's retention policy.
    with suppress(Py4JError, OSError):
        file_system.delete(location, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects, which work with both HDFS and object stores."""
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_path_class(spark: SparkSession) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
