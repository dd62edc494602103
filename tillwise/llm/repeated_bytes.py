"""Exact substring deduplication of a corpus using sharded suffix arrays.

A suffix array only finds repeats within its own shard, so the data is partitioned by content. A window's
*anchor* (minimiser) is the smallest hash of its shorter substrings. Identical windows share an anchor, and
adjacent windows usually do, so a text splits into overlapping *chunks* with one anchor each. Partitioning
chunks by anchor puts all occurrences of a window in the same shard.

Chunk metadata is shuffled before any payload, which bounds shard sizes and avoids unnecessary work:

- a chunk with a unique anchor cannot contain a repeated window, so its payload is not shuffled;
- only two copies of an identical chunk are suffix-sorted, and the others are removed along with them;
- chunks of a skewed anchor, too frequent for one shard, are split into windows and repartitioned.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillwise.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    map_shards,
    pack_messages,
    unpack_messages,
)
from tillwise.llm.frames import SPANS_TYPE, arrow_schema, to_arrow_table
from tillwise.llm.induced_sorting import permuted_lcp_array, suffix_array
from tillwise.llm.texts import (
    GOLDEN_RATIO,
    TextBuffer,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    remove_spans,
)

RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
)

# `surplus` marks identical chunks beyond the two that are suffix-sorted; `crowded` marks a skewed anchor.
CHUNK_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("digest", "<u8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("surplus", "?"),
        ("crowded", "?"),
    ]
)
SPAN_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])

# Anchor length as a fraction of the window. Longer anchors match less often by chance, but produce more chunks.
ANCHOR_FRACTION = 0.25

# Compute anchors in batches that fit in the CPU cache.
SCAN_BATCH_BYTES = 2**15

# The low bits of a substring's hash are replaced by its position, so the minimum also encodes its offset.
POSITION_BITS = 16


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of `min_length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document; none spans documents.
    Returns one `RESULT_SCHEMA` row per input row of `doc_id` and `text`, with the maximal removed spans
    and the remaining bytes. A span boundary may split a multi-byte character.

    Null text is treated as empty, and text shorter than `min_length` is unchanged. Each row is a separate
    document, so duplicate rows count as repeats of each other. Rows with a null id are dropped, and other
    columns are ignored. Texts are loaded in full, so memory use is proportional to their length.
    """
    if not 1 <= min_length <= SCAN_BATCH_BYTES:
        raise ValueError(f"min_length must lie between 1 and {SCAN_BATCH_BYTES}")
    blocks = Blocks(docs, block_bytes)
    n_metadata_shards = blocks.parts(8 * block_bytes)
    n_payload_shards = blocks.parts(block_bytes)
    metadata = blocks.apply(
        partial(_emit_chunk_metadata, min_length, n_metadata_shards)
    )
    initial_candidates = map_shards(
        metadata, partial(_select_candidate_chunks, block_bytes // 8)
    )
    rebalanced_metadata = blocks.receive(
        initial_candidates,
        partial(_split_skewed_anchors, min_length, n_metadata_shards),
    )
    candidates = map_shards(
        rebalanced_metadata, partial(_select_candidate_chunks, np.inf)
    )
    payloads = blocks.receive(
        candidates, partial(_emit_chunk_payloads, min_length, n_payload_shards)
    )
    repeated_spans = map_shards(payloads, partial(_find_repeats, min_length))
    return blocks.receive(
        repeated_spans,
        partial(_remove_repeated_spans, arrow_schema(RESULT_SCHEMA)),
        RESULT_SCHEMA,
    )


def split_into_chunks(texts: TextBuffer, min_length: int) -> np.ndarray:
    """Split texts into `CHUNK_DTYPE` records, one per run of windows with the same anchor hash and position."""
    data = np.frombuffer(texts.data, np.uint8)
    long_enough = texts.ends - texts.starts >= min_length
    range_starts = texts.starts[long_enough]
    range_ends = texts.ends[long_enough] - min_length + 1
    if not len(range_starts):
        return np.zeros(0, CHUNK_DTYPE)
    batch_starts = range(0, range_ends[-1], SCAN_BATCH_BYTES)
    anchors = np.concatenate(
        [_compute_anchors(data, start, min_length) for start in batch_starts]
    )
    boundaries = np.unique(
        np.concatenate([find_run_starts(anchors), range_starts, range_ends])
    )
    text_indices = np.searchsorted(range_starts, boundaries[:-1], side="right") - 1
    in_range = (text_indices >= 0) & (boundaries[:-1] < range_ends[text_indices])
    starts = boundaries[:-1][in_range]
    chunks = _make_content_anchored_chunks(
        texts.data, starts, np.diff(boundaries)[in_range] + min_length - 1
    )
    chunks["anchor"] = anchors[starts] >> POSITION_BITS
    return chunks


def find_repeated_windows(
    data: np.ndarray, lengths: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a boolean mask of the positions in the concatenated chunks where a repeated window starts."""
    suffixes = suffix_array(data)
    is_group_start = permuted_lcp_array(data, suffixes) < min_length
    group_ids = np.cumsum(is_group_start.take(suffixes), dtype=np.int32)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - min_length + 1)
    ] = True
    ranks = np.flatnonzero(is_window_start.take(suffixes))
    matches = np.flatnonzero(np.diff(group_ids[ranks]) == 0)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes[ranks[matches]]] = is_repeated[
        suffixes[ranks[matches + 1]]
    ] = True
    return is_repeated


def _compute_anchors(data: np.ndarray, start: int, min_length: int) -> np.ndarray:
    """Return the minimum substring hash of each window in a batch, with the substring's position in the low bits."""
    hashes = (
        data[start : start + SCAN_BATCH_BYTES + min_length - 1].astype(np.uint64)
        * GOLDEN_RATIO
    )
    anchor_length = max(int(min_length * ANCHOR_FRACTION), 1)
    for step in _doubling_steps(anchor_length):
        hashes = (
            (hashes[:-step] >> 29) + hashes[:-step] ^ hashes[step:]
        ) * GOLDEN_RATIO
    hashes = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(min_length - anchor_length + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def _doubling_steps(length: int) -> list[int]:
    """Return the increments that grow a window from size 1 to `length`, at most doubling it each time."""
    return [
        min(2**power, length - 2**power) for power in range((length - 1).bit_length())
    ]


def _make_content_anchored_chunks(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build chunk records that use the hash of their full content as the anchor."""
    chunks = np.zeros(len(starts), CHUNK_DTYPE)
    chunks["start"], chunks["length"] = starts, lengths
    spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    digests = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans], np.uint64
    )
    chunks["anchor"] = chunks["digest"] = digests
    return chunks


def _sort_and_mark_surplus(chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort chunks by anchor and mark copies beyond the first two as surplus. Also return the sort indices."""
    order = np.lexsort((chunks["digest"], chunks["anchor"], chunks["surplus"]))
    chunks = chunks.take(order)
    anchors = chunks["anchor"]
    digests = chunks["digest"]
    chunks["surplus"][2:] |= (anchors[2:] == anchors[:-2]) & (
        digests[2:] == digests[:-2]
    )
    return chunks, order


def _assign_shards(chunks: np.ndarray, block: Block, shards: int) -> np.ndarray:
    """Partition chunks by anchor. Surplus chunks need no comparison, so they are partitioned by block number."""
    return np.where(chunks["surplus"], block.number, chunks["anchor"]) % shards


def _emit_chunk_metadata(min_length: int, shards: int, block: Block) -> pa.Table:
    chunks, _ = _sort_and_mark_surplus(split_into_chunks(block.texts, min_length))
    return pack_messages(block.number, _assign_shards(chunks, block, shards), chunks)


def _select_candidate_chunks(
    crowded_bytes: float, shard: int, parcels: pa.Table
) -> pa.Table:
    """Send chunks that may contain a repeat back to their blocks, flagging anchors that exceed `crowded_bytes`."""
    source_blocks, chunks = unpack_messages(parcels, CHUNK_DTYPE)
    chunks, order = _sort_and_mark_surplus(chunks)
    run_starts = find_run_starts(chunks["anchor"])
    run_lengths = np.diff(run_starts, append=len(chunks))
    bytes_per_anchor = np.add.reduceat(
        np.where(chunks["surplus"], 0, chunks["length"]), run_starts, dtype=np.int64
    )
    chunks["crowded"] = (
        np.repeat(bytes_per_anchor > crowded_bytes, run_lengths) & ~chunks["surplus"]
    )
    is_candidate = np.repeat(run_lengths > 1, run_lengths) | chunks["surplus"]
    return pack_messages(
        shard, source_blocks[order][is_candidate], chunks[is_candidate]
    )


def _split_skewed_anchors(
    min_length: int, shards: int, block: Block, parcels: pa.Table
) -> pa.Table:
    _, chunks = unpack_messages(parcels, CHUNK_DTYPE)
    skewed_chunks = chunks[chunks["crowded"]]
    window_counts = skewed_chunks["length"] - min_length + 1
    starts = concat_ranges(skewed_chunks["start"], window_counts)
    windows = _make_content_anchored_chunks(
        block.texts.data, starts, np.full(len(starts), min_length)
    )
    windows["anchor"] ^= np.repeat(skewed_chunks["anchor"], window_counts)
    chunks, _ = _sort_and_mark_surplus(
        np.concatenate([chunks[~chunks["crowded"]], windows])
    )
    return pack_messages(block.number, _assign_shards(chunks, block, shards), chunks)


def _chunk_payload_dtype(min_length: int) -> np.dtype:
    """Return the dtype of a chunk with a zero-padded payload. Padding costs very little in a compressed shuffle."""
    return np.dtype(
        [
            ("start", "<i4"),
            ("length", "<i4"),
            ("surplus", "?"),
            ("bytes", "u1", (2 * min_length,)),
        ]
    )


def _emit_chunk_payloads(
    min_length: int, shards: int, block: Block, parcels: pa.Table
) -> pa.Table:
    _, chunks = unpack_messages(parcels, CHUNK_DTYPE)
    # Chunks with the same anchor have similar content, so sorting by anchor improves compression.
    chunks = chunks.take(np.argsort(chunks["anchor"]))
    payloads = np.zeros(len(chunks), _chunk_payload_dtype(min_length))
    for field in ("start", "length", "surplus"):
        payloads[field] = chunks[field]
    width = 2 * min_length
    byte_windows = sliding_window_view(
        np.frombuffer(block.texts.data + bytes(width), np.uint8), width
    )
    payload_lengths = np.where(chunks["surplus"], 0, chunks["length"])
    payloads["bytes"] = byte_windows[chunks["start"]] * (
        np.arange(width) < payload_lengths[:, None]
    )
    return pack_messages(block.number, _assign_shards(chunks, block, shards), payloads)


def _find_repeats(min_length: int, shard: int, parcels: pa.Table) -> pa.Table:
    """Build a suffix array over a shard's chunks and send the repeated spans back to their source blocks."""
    source_blocks, payloads = unpack_messages(parcels, _chunk_payload_dtype(min_length))
    surplus_rows = np.flatnonzero(payloads["surplus"])
    indexed_rows = np.flatnonzero(~payloads["surplus"])
    lengths = payloads["length"][indexed_rows]
    data = payloads["bytes"][indexed_rows][np.arange(2 * min_length) < lengths[:, None]]
    positions = np.flatnonzero(find_repeated_windows(data, lengths, min_length))
    offsets = lengths_to_offsets(lengths)
    chunk_indices = np.searchsorted(offsets, positions, side="right") - 1
    run_starts = find_run_starts(positions - np.arange(len(positions)), chunk_indices)
    span_rows = np.append(indexed_rows[chunk_indices[run_starts]], surplus_rows)
    starts = payloads["start"][span_rows] + np.append(
        (positions - offsets[chunk_indices])[run_starts], np.zeros_like(surplus_rows)
    )
    span_lengths = np.append(
        np.diff(run_starts, append=len(positions)) + min_length - 1,
        payloads["length"][surplus_rows],
    )
    return pack_messages(
        shard,
        source_blocks[span_rows],
        np.rec.fromarrays([starts, starts + span_lengths], dtype=SPAN_DTYPE),
    )


def _remove_repeated_spans(
    schema: pa.Schema, block: Block, parcels: pa.Table
) -> pa.Table:
    _, repeated_spans = unpack_messages(parcels, SPAN_DTYPE)
    merged_spans = np.column_stack(
        merge_spans(repeated_spans["start"], repeated_spans["end"])
    )
    spans_by_doc = np.split(
        merged_spans, np.searchsorted(merged_spans[:, 0], block.texts.starts[1:])
    )
    rows = []
    for doc_id, start, end, doc_spans in zip(
        block.doc_ids, block.texts.starts, block.texts.ends, spans_by_doc, strict=True
    ):
        spans = list(map(tuple, (doc_spans - start).tolist()))
        remaining_bytes = remove_spans(block.texts.data[start:end], spans)
        rows.append(
            (
                doc_id,
                end - start,
                end - start - len(remaining_bytes),
                spans,
                remaining_bytes,
            )
        )
    return to_arrow_table(rows, schema)
