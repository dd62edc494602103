"""Token file format that stores IDs as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token ID is replaced by its frequency rank within the file, and the rank is split into chunks, least
significant first. Level 0 stores every token's first chunk, level 1 the second chunk of tokens that need
one, and so on. A continuation bitmap marks entries with another chunk, and a rank directory stores its
cumulative popcounts, so a token's next chunk, and hence any single token, is located in constant time.

A file is `MAGIC` followed by arrays, each a 64-bit byte count and little-endian values padded to 8 bytes:
document IDs, document offsets, the token ID for each rank, and each level's chunks, bitmap and directory.
"""

from __future__ import annotations

from collections.abc import Buffer, Iterator
from typing import NamedTuple

import numpy as np

from tillwise.llm.texts import lengths_to_offsets

MAGIC = b"TOKDAC01"

# Chunk width in bits for each level. Together the levels cover any 32-bit rank.
CHUNK_BITS = (8, 4, 4, 8, 8)

# Number of 64-bit bitmap words per rank directory entry.
WORDS_PER_ENTRY = 8


class Level(NamedTuple):
    """One encoding level, storing a chunk for every token that reaches it."""

    bits: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the chunks at the given indices."""
        bit_offsets = indices * self.bits
        return self.chunks[bit_offsets // 8] >> (bit_offsets % 8) & (2**self.bits - 1)

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        """Return whether the token at each index has another chunk."""
        return (self.bitmap.view(np.uint8)[indices // 8] >> (indices % 8) & 1).astype(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index, giving the token's index in the next level."""
        entry_indices, bit_offsets = np.divmod(indices, 64 * WORDS_PER_ENTRY)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(WORDS_PER_ENTRY), 0, 64
        ).astype(np.uint64)
        words = self.bitmap.reshape(-1, WORDS_PER_ENTRY)[entry_indices]
        return self.directory[entry_indices] + np.bitwise_count(
            words << (64 - prefix_bits)
        ).sum(axis=1, dtype=np.int64)

    def between(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks and continuation flags for the range `[start, stop)`."""
        chunks_per_byte = 8 // self.bits
        packed = self.chunks[start // chunks_per_byte : stop // chunks_per_byte + 1]
        chunks = np.column_stack(
            [packed >> shift & (2**self.bits - 1) for shift in range(0, 8, self.bits)]
        ).ravel()
        flags = np.unpackbits(
            self.bitmap.view(np.uint8)[start // 8 : stop // 8 + 1], bitorder="little"
        )
        return chunks[start % chunks_per_byte :][: stop - start], flags[start % 8 :][
            : stop - start
        ].view(bool)


class TokenFile:
    """Random-access token file reader. Document `i` spans the tokens from `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, content: Buffer) -> None:
        data = np.frombuffer(content, np.uint8)
        if data[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("not a token file")
        arrays = _read_length_prefixed_arrays(data[len(MAGIC) :])
        self.doc_ids, self.offsets, self._ids = (
            next(arrays).view(dtype) for dtype in ("<i8", "<i8", "<u4")
        )
        self._levels = [
            Level(bits, *(next(arrays).view(dtype) for dtype in ("u1", "<u8", "<u4")))
            for bits in CHUNK_BITS
        ]

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at the given positions without decoding other tokens."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError("token position out of range")
        ranks = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            ranks[pending] |= level.chunks_at(indices) << shift
            has_next = level.continues_at(indices)
            pending = pending[has_next]
            indices = level.rank(indices[has_next])
            shift = shift + level.bits
        return self._ids[ranks]

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in the range `[start, stop)`, using two rank lookups per level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError("token position out of range")
        return self._ids.take(self._ranks_between(0, start, stop))

    def _ranks_between(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        chunks, has_next = level.between(start, stop)
        ranks = chunks.astype(np.uint32)
        pending = np.flatnonzero(has_next)
        if len(pending):
            high_bits = self._ranks_between(
                depth + 1, *level.rank(np.array([start, stop]))
            )
            ranks[pending] = high_bits << level.bits | chunks.take(pending)
        return ranks


def encode_token_file(
    doc_ids: np.ndarray, doc_lengths: np.ndarray, token_ids: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of a token file from document IDs, document lengths and concatenated token IDs."""
    counts = np.bincount(token_ids)
    rank_to_id = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_rank = np.zeros(len(counts), np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    arrays = [
        doc_ids.astype("<i8"),
        lengths_to_offsets(doc_lengths).astype("<i8"),
        rank_to_id.astype("<u4"),
    ]
    remaining = id_to_rank.take(token_ids)
    for bits in CHUNK_BITS:
        has_next = remaining >= 2**bits
        arrays += [
            _pack_chunks(remaining.astype(np.uint8) & (2**bits - 1), bits),
            *_build_bitmap_and_rank_directory(has_next),
        ]
        remaining = remaining.compress(has_next) >> bits
    yield MAGIC
    for array in arrays:
        yield array.nbytes.to_bytes(8, "little") + array.tobytes() + bytes(
            -array.nbytes % 8
        )


def _pack_chunks(chunks: np.ndarray, bits: int) -> np.ndarray:
    chunks_per_byte = 8 // bits
    packed = chunks[::chunks_per_byte].copy()
    for slot in range(1, chunks_per_byte):
        packed[: len(chunks[slot::chunks_per_byte])] |= (
            chunks[slot::chunks_per_byte] << slot * bits
        )
    return packed


def _build_bitmap_and_rank_directory(
    flags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    bitmap = np.zeros(
        (len(flags) // (64 * WORDS_PER_ENTRY) + 1) * WORDS_PER_ENTRY, "<u8"
    )
    packed = np.packbits(flags, bitorder="little")
    bitmap.view(np.uint8)[: len(packed)] = packed
    popcounts = (
        np.bitwise_count(bitmap)
        .reshape(-1, WORDS_PER_ENTRY)
        .sum(axis=1, dtype=np.int64)
    )
    return bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u4")


def _read_length_prefixed_arrays(data: np.ndarray) -> Iterator[np.ndarray]:
    while True:
        size = int.from_bytes(data[:8], "little")
        if len(data) < 8 + size:
            raise ValueError("the token file is cut short")
        yield data[8 : 8 + size]
        data = data[8 + size + -size % 8 :]
