"""Run streaming jobs on files as they arrive in a directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillwise.session import with_session_option

_PARTITIONS_OPTION = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamingJob:
    """A `foreachBatch` job that passes each micro-batch's new or updated rows to `apply`.

    `apply` must be idempotent, because a batch can be retried after a restart. The checkpoint is stored
    under `folder`. Set `state_partitions` for streams with little state; otherwise every batch writes
    a state file for each of the session's shuffle partitions.
    """

    stream: DataFrame
    folder: str
    apply: Callable[[DataFrame, int], None]
    state_partitions: int | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query from its checkpoint with the given trigger, for example `processingTime="1 hour"`."""
        stream_df = self.stream
        if self.state_partitions is not None:
            stream_df = with_session_option(
                stream_df, _PARTITIONS_OPTION, self.state_partitions
            )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self.apply)
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(availableNow=True).awaitTermination()


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader that accepts old files. By default, Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in `inbox` as a streaming DataFrame."""
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(inbox)
