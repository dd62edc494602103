"""Maintain running data quality counts per sale date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cleaning import normalise_lines
from tillwise.operators.quality import daily_quality_counts
from tillwise.settings import CleaningRules
from tillwise.sources.batch_log import BatchLog, UpsertLog
from tillwise.sources.storage import materialise
from tillwise.streaming.running import StreamingJob

STATE_PARTITIONS = 4

_COUNTS_SCHEMA = (
    "sale_day string, line_count bigint, missing_customer_rows bigint, cancelled_rows bigint, "
    "non_positive_quantity_rows bigint, non_positive_price_rows bigint, outlier_rows bigint"
)


def count_daily_quality(
    raw: DataFrame, folder: str, rules: CleaningRules = CleaningRules()
) -> StreamingJob:
    """Build a job that upserts the daily counts changed by each batch.

    The state has one row per valid date and one for all invalid dates, so it is bounded without a
    watermark, and every line counts towards its sale date however late it arrives.
    """

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits the state store only when the batch is evaluated, so materialise even a retried batch.
        _open_counts_log(batch_df.sparkSession, folder).upsert(
            batch_id, materialise(batch_df)
        )

    return StreamingJob(
        daily_quality_counts(normalise_lines(raw), rules),
        folder,
        upsert_counts,
        state_partitions=STATE_PARTITIONS,
    )


def stored_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current daily data quality counts."""
    return _open_counts_log(spark, folder).read()


def _open_counts_log(spark: SparkSession, folder: str) -> UpsertLog:
    return UpsertLog(
        BatchLog(spark, f"{folder}/daily_quality", _COUNTS_SCHEMA), "sale_day"
    )
