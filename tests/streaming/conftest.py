"""Test harness for running a streaming job one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillwise.sources.batch_log import BatchLog
from tillwise.streaming.running import StreamingJob, read_parquet_stream

JobFactory = Callable[..., StreamingJob]


@dataclass
class StreamHarness:
    """Writes each batch as an input file and restarts the job from its checkpoint."""

    root: Path

    @property
    def folder(self) -> str:
        return f"{self.root}/job"

    def deliver(self, job_factory: JobFactory, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/inbox")
        self._run(job_factory, df)

    def deliver_with_a_crash(
        self, job_factory: JobFactory, df: DataFrame, after_writes: int
    ) -> None:
        """Deliver a batch, inject a failure after `after_writes` table writes, then restart the job."""
        original_write = BatchLog.write
        completed_writes = []

        def write_then_crash(*args) -> None:
            completed_writes.append(original_write(*args))
            if len(completed_writes) == after_writes:
                raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(BatchLog, "write", write_then_crash)
            self.deliver(job_factory, df)
        self._run(job_factory, df)

    def _run(self, job_factory: JobFactory, df: DataFrame) -> None:
        job_factory(
            read_parquet_stream(df.sparkSession, f"{self.root}/inbox", df.schema, 1),
            folder=self.folder,
        ).drain()


@pytest.fixture
def feed(tmp_path: Path) -> StreamHarness:
    return StreamHarness(tmp_path)
