"""Corpus-wide comparison of text spans that shuffles only a few bytes per span.

A corpus has about as many sliding windows as words, too many for one Spark row each. Documents are
hash-partitioned into *blocks* and their span keys into *shards*, both of bounded size. A block's records
for one shard are shuffled as a single message row holding a NumPy array, as is the reply. The block and
shard counts scale with the corpus. All passes over the blocks reuse the same shuffle of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from tillwise.llm.texts import TextBuffer, to_utf8_bytes, concatenate, find_run_starts

BLOCK_BYTES = 2 * 2**20

# Per-row overhead on top of the text size, so that blocks of empty documents are also bounded.
ROW_BYTES = 32

MESSAGE_SCHEMA = "address long, sender long, payload binary"


class Block(NamedTuple):
    """A block's documents, sorted by ID and text so the order is deterministic across passes and retries."""

    number: int
    doc_ids: np.ndarray
    texts: TextBuffer


class Blocks:
    """Documents (`doc_id`, `text`) with a non-null ID, hash-partitioned into blocks of about `block_bytes`."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        self._docs = docs.select(col("doc_id").cast("long"), "text").filter(
            "doc_id is not null"
        )
        self.n_bytes = (
            self._docs.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        self._count = self.parts(block_bytes)

    def parts(self, partition_bytes: float) -> int:
        """Return the partition count for `partition_bytes` of corpus each, with at least one partition per core."""
        return max(
            math.ceil(self.n_bytes / partition_bytes),
            self._docs.sparkSession.sparkContext.defaultParallelism,
        )

    def apply(self, func: Callable[[Block], pa.Table]) -> DataFrame:
        """Apply `func` to each block and return the resulting messages."""
        return self._grouped().applyInArrow(
            lambda table: func(_as_block(table)), MESSAGE_SCHEMA
        )

    def receive(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup each block with the messages addressed to it and apply `func`."""
        cogrouped = self._grouped().cogroup(messages_df.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda table, messages: func(_as_block(table), messages), schema
        )

    def _grouped(self) -> GroupedData:
        block_id = pmod(xxhash64("doc_id"), lit(self._count))
        return (
            self._docs.toDF("doc_id", "text")
            .withColumn("block", block_id)
            .groupBy("block")
        )


def map_shards(
    messages_df: DataFrame, func: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Apply `func` to each shard's ID and incoming messages, and return the resulting messages."""
    return messages_df.groupBy("address").applyInArrow(
        lambda key, messages: func(key[0].as_py(), messages), MESSAGE_SCHEMA
    )


def pack_messages(sender: int, addresses: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialise records into one message per address, preserving input order within each message."""
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order].astype(np.int64)
    run_starts = find_run_starts(addresses)
    offsets = (np.append(run_starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    payloads = pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)
    return pa.table(
        {
            "address": addresses[run_starts],
            "sender": np.full(len(run_starts), sender),
            "payload": payloads,
        }
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise messages into parallel sender and record arrays, sorted by sender and then by packing order."""
    messages = messages.sort_by("sender")
    payloads = messages["payload"].to_pylist()
    records = np.frombuffer(bytearray().join(payloads), dtype)
    counts = np.array(
        [len(payload) // records.itemsize for payload in payloads], np.int64
    )
    return np.repeat(messages["sender"].to_numpy(), counts), records


def _as_block(table: pa.Table) -> Block:
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return Block(
        table["block"][0].as_py(),
        table["doc_id"].to_numpy(),
        concatenate(to_utf8_bytes(table["text"])),
    )
