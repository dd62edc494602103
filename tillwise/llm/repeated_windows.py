"""Deduplicate word n-grams across documents, using a count-min sketch as a prefilter.

1. Each block of documents builds a sketch of its windows (word n-grams). A block touches few counters,
   so its sketch is stored sparsely: each four-byte entry identifies a set of counters and their increment.
2. The block sketches are merged. The sketch width scales with the corpus and it is never collected in one
   place: each shard merges its own columns and tells the blocks which entries have an estimate above one.
3. Only those candidate windows are grouped exactly, by 128-bit fingerprint, to find their first document.
   A count-min sketch never underestimates, so the prefilter has no false negatives.

Each block deduplicates its windows before the shuffle, which keeps boilerplate from skewing a shard.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    map_shards,
    pack_messages,
    unpack_messages,
)
from tillwise.llm.frames import SPANS_TYPE, arrow_schema, to_arrow_table
from tillwise.llm.texts import (
    WordBuffer,
    merge_spans,
    concat_ranges,
    find_run_starts,
    split_words,
    hash_ngrams,
    remove_spans,
    hash_words,
)

RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text string"
)

# A sparse entry packs a key, which selects one counter per row, in its high bits and a saturating count in its low bits.
KEY_BITS, COUNT_BITS = 30, 2
MAX_COUNT = 2**COUNT_BITS - 1

# One odd multiplier per sketch row. At this width about 1% of the unique windows pass the prefilter.
ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
COUNTERS_PER_ENTRY = 4

BLOCKS_PER_SHARD = 4

OCCURRENCE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])


class Windows(NamedTuple):
    """The windows of a block, with the first word index, document id and hash of each."""

    words: WordBuffer
    places: np.ndarray
    doc_ids: np.ndarray
    hashes: np.ndarray


def remove_repeated_windows(
    docs: DataFrame, width: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every window of `width` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Returns one `RESULT_SCHEMA` row
    per input row of `doc_id` and `text`, with the removed byte spans and the otherwise unchanged text.

    Null text is treated as empty, and texts with fewer than `width` words are unchanged. Rows with the same
    id are not deduplicated against each other; rows with a null id are dropped. Other columns are ignored.
    Texts are never truncated, and memory use is proportional to text length.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    blocks = Blocks(docs, block_bytes)
    shards = blocks.parts(BLOCKS_PER_SHARD * block_bytes)
    # Two passes read the estimates; repartitioning lets the second reuse the shuffle output.
    estimates = map_shards(
        blocks.apply(partial(_sketch_block, width, shards)), _merge_sketches
    ).repartition("address")
    duplicate_flags = map_shards(
        blocks.receive(estimates, partial(_emit_candidates, width, shards)),
        _flag_later_occurrences,
    )
    replies = estimates.withColumn("exact", lit(False)).unionByName(
        duplicate_flags.withColumn("exact", lit(True))
    )
    return blocks.receive(
        replies,
        partial(_remove_repeated_spans, width, shards, arrow_schema(RESULT_SCHEMA)),
        RESULT_SCHEMA,
    )


def count_min_estimates(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a count-min sketch over 32-bit keys and return, for each entry, an upper bound on its key's total count."""
    width_bits = max((COUNTERS_PER_ENTRY * len(keys) - 1).bit_length(), 1)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in ROW_MULTIPLIERS:
        buckets = (keys * np.uint32(multiplier)) >> (32 - width_bits)
        counters = np.zeros(2**width_bits, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _build_windows(block: Block, width: int) -> Windows:
    words = split_words(block.texts)
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    positions = concat_ranges(words.offsets[:-1], counts)
    return Windows(
        words,
        positions,
        np.repeat(block.doc_ids, counts),
        hash_ngrams(hash_words(words), width)[positions],
    )


def _hashes_to_slots(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each hash to a slot with the shard in the high bits and the key in the low bits, preserving order."""
    return hashes // np.uint64(2 ** (64 - KEY_BITS) // shards + 1)


def _sketch_block(width: int, shards: int, block: Block) -> pa.Table:
    slots, counts = np.unique(
        _hashes_to_slots(_build_windows(block, width).hashes, shards),
        return_counts=True,
    )
    entries = (slots << COUNT_BITS).astype(np.uint32) | np.minimum(
        counts, MAX_COUNT
    ).astype(np.uint32)
    return pack_messages(block.number, slots >> KEY_BITS, entries)


def _merge_sketches(shard: int, parcels: pa.Table) -> pa.Table:
    senders, entries = unpack_messages(parcels, np.uint32)
    return pack_messages(
        shard,
        senders,
        count_min_estimates(entries >> COUNT_BITS, entries & MAX_COUNT) > 1,
    )


def _find_candidates(
    block: Block, estimates: pa.Table, width: int, shards: int
) -> tuple[WordBuffer, np.ndarray, np.ndarray]:
    """Return the block's words, plus the position and occurrence record of each window that passes the prefilter."""
    windows = _build_windows(block, width)
    _, entry_indices = np.unique(
        _hashes_to_slots(windows.hashes, shards), return_inverse=True
    )
    is_candidate = unpack_messages(estimates, bool)[1][entry_indices]
    positions = windows.places[is_candidate]
    second_hashes = hash_ngrams(hash_words(windows.words, seed=1), width)[positions]
    occurrences = np.rec.fromarrays(
        [windows.hashes[is_candidate], second_hashes, windows.doc_ids[is_candidate]],
        dtype=OCCURRENCE_DTYPE,
    )
    return windows.words, positions, occurrences


def _first_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct window's occurrence with the smallest id, sorted by fingerprint, and the inverse indices."""
    order = np.lexsort((occurrences["doc_id"], occurrences["low"], occurrences["high"]))
    run_starts = find_run_starts(occurrences["high"][order], occurrences["low"][order])
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(order))
    )
    return occurrences.take(order[run_starts]), inverse


def _emit_candidates(
    width: int, shards: int, block: Block, estimates: pa.Table
) -> pa.Table:
    _, _, occurrences = _find_candidates(block, estimates, width, shards)
    earliest, _ = _first_occurrences(occurrences)
    return pack_messages(
        block.number, _hashes_to_slots(earliest["high"], shards) >> KEY_BITS, earliest
    )


def _flag_later_occurrences(shard: int, parcels: pa.Table) -> pa.Table:
    senders, occurrences = unpack_messages(parcels, OCCURRENCE_DTYPE)
    earliest, inverse = _first_occurrences(occurrences)
    return pack_messages(
        shard, senders, occurrences["doc_id"] > earliest["doc_id"][inverse]
    )


def _remove_repeated_spans(
    width: int, shards: int, schema: pa.Schema, block: Block, replies: pa.Table
) -> pa.Table:
    words, positions, occurrences = _find_candidates(
        block, replies.filter(~pc.field("exact")), width, shards
    )
    earliest, inverse = _first_occurrences(occurrences)
    _, is_cross_block_duplicate = unpack_messages(
        replies.filter(pc.field("exact")), bool
    )
    duplicate_positions = positions[
        is_cross_block_duplicate[inverse]
        | (occurrences["doc_id"] > earliest["doc_id"][inverse])
    ]
    rows = []
    for i, doc_positions in enumerate(
        np.split(
            duplicate_positions,
            np.searchsorted(duplicate_positions, words.offsets[1:-1]),
        )
    ):
        start = block.texts.starts[i]
        end = block.texts.ends[i]
        span_starts, span_ends = merge_spans(doc_positions, doc_positions + width)
        spans = list(
            zip(
                words.starts[span_starts] - start,
                words.ends[span_ends - 1] - start,
                strict=True,
            )
        )
        n_words = words.offsets[i + 1] - words.offsets[i]
        n_removed = (span_ends - span_starts).sum()
        rows.append(
            (
                block.doc_ids[i],
                n_words,
                n_removed,
                spans,
                remove_spans(block.texts.data[start:end], spans),
            )
        )
    return to_arrow_table(rows, schema)
