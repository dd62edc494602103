"""Parquet tables stored as logs of numbered batches, for incremental appends and upserts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tillwise.functions.literals import local_table
from tillwise.operators.joins import cluster_by_key, semi_join_with_pushdown, union_all
from tillwise.sources.outputs import (
    PARQUET_CODEC,
    with_concurrent_writers,
    is_complete,
    overwrite_writer,
)
from tillwise.sources.storage import glob_paths, materialise


class _BatchRange(NamedTuple):
    """A directory holding batches `first` through `last`, compacted `level` times."""

    first: int
    last: int
    level: int = 0

    @property
    def name(self) -> str:
        return (
            f"merged-{self.first}-{self.last}-{self.level}"
            if self.level
            else f"batch_no={self.first}"
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one directory per batch. Readers see only committed batches.

    An interrupted write therefore leaves the table unchanged. Only one writer at a time is supported.
    Files are sorted by `cluster_by` to enable data skipping for filters on that column.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_by: tuple[str, ...] = ()
    cluster_by: str | None = None
    merge_every: int = 16

    def last_batch(self) -> int:
        """Return the highest committed batch number, or -1 for an empty table."""
        newest_first = sorted(self._listed(), key=lambda batch_range: -batch_range.last)
        return next(
            (
                batch_range.last
                for batch_range in newest_first
                if self._is_complete(batch_range)
            ),
            -1,
        )

    def write(self, batch_no: int, df: DataFrame, gather: bool = True) -> None:
        """Write a batch, overwriting partial output from a failed attempt. No-op if it is already committed.

        With `gather=False`, rows are not shuffled by partition: each task writes a file to every partition it has rows for.
        """
        if batch_no > self.last_batch():
            self._store(_BatchRange(batch_no, batch_no), df, gather)

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch and compact the log, for tables whose old batches are still read.

        Every `merge_every` directories at one level are compacted into one at the next level, so read
        and write amplification both grow logarithmically with the number of batches.
        Directories superseded by compaction are never read again and can be archived.
        """
        self.write(batch_no, df)
        while True:
            candidates = self._parts()[-self.merge_every :]
            if (
                len(candidates) < self.merge_every
                or candidates[0].level != candidates[-1].level
            ):
                return
            df = self.read(after=candidates[0].first - 1)
            compacted_range = _BatchRange(
                candidates[0].first, candidates[-1].last, candidates[0].level + 1
            )
            self._store(
                compacted_range,
                cluster_by_key(df, self.cluster_by) if self.cluster_by else df,
            )

    def read(self, after: int = -1) -> DataFrame:
        """Read the committed batches numbered above `after`, including the `batch_no` column."""
        ranges = self._parts(after)
        schema = f"{self.schema}, batch_no bigint"
        dfs = [
            self.spark.read.schema(schema).parquet(self._path(batch_range))
            for batch_range in ranges
            if batch_range.level
        ]
        if uncompacted_paths := [
            self._path(batch_range) for batch_range in ranges if not batch_range.level
        ]:
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", self.folder)
                .parquet(*uncompacted_paths)
            )
        return union_all([local_table(self.spark, [], schema), *dfs]).filter(
            col("batch_no") > after
        )

    def read_last(self) -> DataFrame:
        """Read only the latest committed batch."""
        return self.read(after=self.last_batch() - 1).drop("batch_no")

    def _listed(self) -> list[_BatchRange]:
        dir_names = (
            path.rsplit("/", 1)[-1]
            for path in glob_paths(self.spark, f"{self.folder}/{{batch_no=,merged-}}*")
        )
        parsed_names = (
            [int(number) for number in name.replace("=", "-").split("-")[1:]]
            for name in dir_names
        )
        return [
            (
                _BatchRange(*fields)
                if len(fields) > 1
                else _BatchRange(fields[0], fields[0])
            )
            for fields in parsed_names
        ]

    def _parts(self, after: int = -1) -> list[_BatchRange]:
        """Return the fewest committed ranges that cover all batches above `after`, oldest first."""
        ranges = []
        for batch_range in sorted(
            self._listed(),
            key=lambda batch_range: (batch_range.first, -batch_range.last),
        ):
            if batch_range.last > after and self._is_complete(batch_range):
                ranges.append(batch_range)
                after = batch_range.last
        return ranges

    def _store(
        self, batch_range: _BatchRange, df: DataFrame, gather: bool = True
    ) -> None:
        if self.partition_by:
            df = (
                df.hint("rebalance", *self.partition_by)
                if gather
                else with_concurrent_writers(df)
            )
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, self.cluster_by)
        overwrite_writer(df).partitionBy(*self.partition_by).parquet(
            self._path(batch_range), compression=PARQUET_CODEC
        )

    def _is_complete(self, batch_range: _BatchRange) -> bool:
        return is_complete(self.spark, self._path(batch_range))

    def _path(self, batch_range: _BatchRange) -> str:
        return f"{self.folder}/{batch_range.name}"


@dataclass(frozen=True)
class UpsertLog:
    """A merge-on-read table with one row per `key`, stored as a `BatchLog` of changed rows.

    The first batch in each interval of `snapshot_every` batch numbers is a full snapshot. Reads start
    there, so a key has at most `snapshot_every` versions and older directories can be archived.
    """

    log: BatchLog
    key: str
    snapshot_every: int = 20

    def versions(self) -> DataFrame:
        """Return all row versions from the latest snapshot onwards, including superseded ones."""
        return self.log.read(after=self._run_start(self.log.last_batch()) - 1)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in `only`."""
        df = self.versions()
        if only is not None:
            df = semi_join_with_pushdown(df, only, self.key, spread_by=["batch_no"])
        values = struct(*df.drop(self.key, "batch_no").columns)
        return (
            df.groupBy(self.key)
            .agg(max_by(values, "batch_no").alias("newest"))
            .select(self.key, "newest.*")
        )

    def upsert(self, batch_no: int, updates: DataFrame) -> None:
        """Update or insert rows by key. Replaying a committed batch is a no-op."""
        if 0 <= self.log.last_batch() < self._run_start(batch_no):
            updates = materialise(updates)
            updates = cluster_by_key(
                updates.unionByName(self.read().join(updates, self.key, "left_anti")),
                self.key,
            )
        self.log.write(batch_no, updates)

    def _run_start(self, batch_no: int) -> int:
        return batch_no - batch_no % self.snapshot_every
