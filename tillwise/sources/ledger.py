"""An append-only table of clean transactions that stores each purchase line exactly once."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from tillwise.operators.cleaning import LINE_KEY, PURCHASE_SCHEMA, RECEIPT_KEY
from tillwise.operators.joins import can_broadcast
from tillwise.sources.batch_log import BatchLog
from tillwise.sources.storage import materialise, get_session_for_table

# Delivered lines keep their file id and line number. Sheet lines have a null file id and use their line id.
TRANSACTION_TABLE_SCHEMA = f"{PURCHASE_SCHEMA}, file_id bigint, line_no bigint"

# Size in bytes of a row containing a single key hash.
_HASH_BYTES = 16


def arrival_order() -> Column:
    """Return a sort key for ingestion order: sheet lines first, then delivered lines by file and line number."""
    return struct("file_id", "line_no")


class TransactionTable:
    """Clean invoice lines partitioned by month. Incoming lines are deduplicated against the table itself.

    Unlike streaming state, this needs no watermark, so duplicates are still detected years later.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = TRANSACTION_TABLE_SCHEMA
    ) -> None:
        self.log = BatchLog(spark, folder, schema, partition_by=("invoice_month",))

    def lines(self, after: int = -1) -> DataFrame:
        """Read the batches above `after` (all by default) in a session sized by `get_session_for_table`."""
        tuned_log = replace(
            self.log, spark=get_session_for_table(self.log.spark, self.log.folder)
        )
        return tuned_log.read(after).drop("batch_no")

    def start_with(self, clean_lines: DataFrame) -> None:
        """Write the clean lines as the first batch, without a shuffle, unless the table is already initialised."""
        with_lineage = clean_lines.withColumns(
            {"file_id": lit(None).cast("bigint"), "line_no": col("line_id")}
        )
        self.log.write(0, with_lineage.select(*self.lines().columns), gather=False)

    def insert_new(self, distinct_lines: DataFrame) -> int:
        """Append the lines not already in the table as a new batch, and return the batch number.

        Only the key columns of the affected month partitions are read. For a typical delivery, a
        broadcast semi join filters them during the scan, so the full history is never shuffled. For a
        larger one, only receipts present on both sides are compared line by line.
        """
        existing = self.lines()
        batch_no = self.log.last_batch() + 1
        incoming = distinct_lines.select(*existing.columns)
        self.log.append(
            batch_no,
            (
                _filter_new_lines(existing, materialise(incoming))
                if batch_no
                else incoming
            ),
        )
        return batch_no


def _filter_new_lines(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    counts_by_month = dict(incoming.groupBy("invoice_month").count().collect())
    existing_keys = existing.filter(
        col("invoice_month").isin(list(counts_by_month))
    ).select(*LINE_KEY)
    if can_broadcast(
        existing.sparkSession, _HASH_BYTES * sum(counts_by_month.values())
    ):
        line_hashes = incoming.select(xxhash64(*LINE_KEY).alias("key_hash"))
        existing_keys = existing_keys.join(
            broadcast(line_hashes), xxhash64(*LINE_KEY) == col("key_hash"), "left_semi"
        )
        return _anti_join_on_line_key(incoming, existing_keys)
    receipt_hash = xxhash64(*RECEIPT_KEY)
    incoming_hashes, existing_hashes = (
        df.select(receipt_hash.alias("key_hash")).distinct()
        for df in (incoming, existing_keys)
    )
    shared_hashes = materialise(
        incoming_hashes.join(existing_hashes, "key_hash", "left_semi")
    )
    if not can_broadcast(existing.sparkSession, _HASH_BYTES * shared_hashes.count()):
        return _anti_join_on_line_key(incoming, existing_keys)

    def join_shared_hashes(lines: DataFrame, how: str) -> DataFrame:
        return lines.join(
            broadcast(shared_hashes), receipt_hash == col("key_hash"), how
        )

    new_lines = _anti_join_on_line_key(
        join_shared_hashes(incoming, "left_semi"),
        join_shared_hashes(existing_keys, "left_semi"),
    )
    return join_shared_hashes(incoming, "left_anti").unionByName(new_lines)


def _anti_join_on_line_key(incoming: DataFrame, existing_keys: DataFrame) -> DataFrame:
    return incoming.join(
        existing_keys,
        [incoming[name].eqNullSafe(existing_keys[name]) for name in LINE_KEY],
        "left_anti",
    )
