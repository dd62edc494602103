"""Vectorised NumPy utilities for batches of text: byte buffers, word splitting and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"

# The arrays built from a batch take about 20 times the size of its text, so tasks process this many bytes at a time.
BATCH_BYTES = 2 * 2**20

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer(NamedTuple):
    """Concatenated texts, each followed by a line feed. Text `i` is `data[starts[i]:ends[i]]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray


class WordBuffer(NamedTuple):
    """Dictionary-encoded words of several texts. Text `i` has the word indices `offsets[i]:offsets[i + 1]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` in its `text` column, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            [
                *find_run_starts(lengths_to_offsets(lengths)[:-1] // max_bytes),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concatenate(texts: Sequence[bytes]) -> TextBuffer:
    """Concatenate texts into a single buffer."""
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
    return TextBuffer(b"\n".join([*texts, b""]), offsets[:-1], offsets[1:] - 1)


def split_words(
    texts: TextBuffer, separators: bytes = WHITESPACE, lower: bool = False
) -> WordBuffer:
    """Split texts on runs of `separators`, which must include the line feed. `lower` lowercases A-Z only."""
    data = texts.data.lower() if lower else texts.data
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data.translate(None, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    offsets = np.append(np.searchsorted(starts, texts.starts), len(starts))
    return WordBuffer(
        encoded.dictionary, encoded.indices.to_numpy(), starts, ends, offsets
    )


def hash_words(words: WordBuffer, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across batches."""
    vocabulary_hashes = [
        xxhash.xxh3_64_intdigest(word, seed)
        for word in words.vocabulary.to_numpy(zero_copy_only=False)
    ]
    return np.array(vocabulary_hashes, np.uint64)[words.ids]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into one order-sensitive hash."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined += hashes[shift : shift + count]
        combined *= GOLDEN_RATIO
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length arrays changes value, including index 0."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def remove_spans(text: bytes, spans: Iterable[Sequence[int]]) -> bytes:
    """Remove byte spans from a text. The spans must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
