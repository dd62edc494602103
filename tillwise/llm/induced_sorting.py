"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest-common-prefix (LCP) array.

Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009). A suffix is
*S-type* if it is smaller than the next suffix and *L-type* if it is larger. An *LMS* (leftmost S-type)
suffix is an S-type suffix preceded by an L-type suffix.
"""

from __future__ import annotations

import numpy as np

from tillwise.llm.texts import find_run_starts

EMPTY = -1

# Induction passes scan the array in chunks that fit the CPU cache. Short chunks use a scalar loop.
MAX_CHUNK_SIZE = 2**15
MIN_CHUNK_SIZE = 48


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffixes`, in text order.

    If both suffixes are preceded by the same byte, the value is reducible: it equals the previous
    position's value minus one. Only irreducible pairs are compared.
    """
    size = len(data)
    prev_bytes = data[suffixes - 1]
    irreducible = np.flatnonzero(
        (prev_bytes[1:] != prev_bytes[:-1]) | (suffixes[1:] == 0) | (suffixes[:-1] == 0)
    )
    positions = suffixes[irreducible + 1]
    match_ends = np.arange(size, dtype=np.int32)
    match_ends[positions] += _common_prefix_lengths(
        data, positions, suffixes[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of `text`, which must end in a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)
    partially_sorted = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = partially_sorted.compress(is_lms.take(partially_sorted))
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return buckets.induce(sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_starts = find_run_starts(ties - np.arange(len(ties)))
    run_lengths = np.diff(run_starts, append=len(ties))
    is_s_type[ties] = np.repeat(is_s_type[ties[run_starts] + run_lengths], run_lengths)
    return is_s_type


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring (from one LMS position to the next), in text order."""
    position_to_index = np.empty(len(text), np.int32)
    position_to_index[lms_positions] = np.arange(len(lms_positions))
    lms_indices = position_to_index.take(sorted_lms)
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1).take(lms_indices)
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    pending = np.flatnonzero(~is_new_rank)[1:]
    offset = 0
    while len(pending):
        is_equal = text.take(sorted_lms.take(pending) + offset) == text.take(
            sorted_lms.take(pending - 1) + offset
        )
        is_new_rank[pending.compress(~is_equal)] = True
        offset += 1
        pending = pending.compress(is_equal & (lengths.take(pending) > offset))
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_indices] = np.cumsum(is_new_rank)
    return ranks


class _Buckets:
    """Suffix array buckets: one contiguous range for each leading symbol."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self._text = text
        self._sizes = np.bincount(text)
        self._ends = np.cumsum(self._sizes)
        s_type_counts = np.bincount(
            text.compress(is_s_type), minlength=len(self._sizes)
        )
        # L-type slots start empty. S-type slots hold suffix 0, which induces nothing.
        slot_counts = np.column_stack(
            [self._sizes - s_type_counts, s_type_counts]
        ).ravel()
        self._blank = np.repeat(
            np.tile(np.array([EMPTY, 0], np.int32), len(self._sizes)), slot_counts
        )
        # For each suffix, the preceding suffix's bucket if it is L-type or S-type respectively, else EMPTY.
        # S-type suffixes are induced from right to left, so their buckets are numbered from the right.
        self._larger_before = np.roll((text + 1) * ~is_s_type - 1, 1)
        self._smaller_before = np.roll((len(self._sizes) - text) * is_s_type - 1, 1)
        self._smaller_before[0] = EMPTY

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Place the LMS suffixes at the ends of their buckets and induce the order of all other suffixes."""
        symbols = self._text.take(lms_suffixes)
        offsets = self._ends - np.cumsum(
            np.bincount(symbols, minlength=len(self._sizes))
        )
        suffixes = self._blank.copy()
        suffixes[offsets.take(symbols) + np.arange(len(lms_suffixes))] = lms_suffixes
        _induce_sort(suffixes, self._larger_before, self._ends - self._sizes)
        np.putmask(suffixes[1:], self._blank[1:] != EMPTY, EMPTY)
        reversed_suffixes = suffixes[::-1].copy()
        _induce_sort(
            reversed_suffixes, self._smaller_before, len(suffixes) - self._ends[::-1]
        )
        return reversed_suffixes[::-1].copy()


def _induce_sort(
    suffixes: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the array and insert the suffix preceding each entry into the next free slot of its bucket.

    All entries up to the next empty slot are final, so they can be processed as one vectorised chunk.
    """
    start, chunk_size = 0, MAX_CHUNK_SIZE
    indices = np.arange(MAX_CHUNK_SIZE)
    while start < len(suffixes):
        chunk = suffixes[start : start + chunk_size]
        min_index = chunk.argmin()
        if chunk[min_index] == EMPTY:
            chunk = chunk[:min_index]
        chunk_size = min(4 * (len(chunk) + MIN_CHUNK_SIZE), MAX_CHUNK_SIZE)
        if len(chunk) < MIN_CHUNK_SIZE:
            _induce_sort_scalar(suffixes.data, prev_buckets.data, heads.data, start)
            start += MIN_CHUNK_SIZE
            continue
        start += len(chunk)
        buckets = prev_buckets.take(chunk)
        inducing_indices = (buckets != EMPTY).nonzero()[0]
        sort_keys = (
            buckets.take(inducing_indices).astype(np.int64) << 32 | inducing_indices
        )
        sort_keys.sort()
        buckets = sort_keys >> 32
        offsets = indices[: len(sort_keys)]
        # Buckets are sorted and cannot overflow, so the running maximum assigns consecutive slots from each head.
        slots = np.maximum.accumulate(heads.take(buckets) - offsets) + offsets
        suffixes[slots] = chunk.take(sort_keys & 0xFFFFFFFF) - 1
        np.add.at(heads, buckets, 1)


def _induce_sort_scalar(
    suffixes: memoryview, prev_buckets: memoryview, heads: memoryview, start: int
) -> None:
    for suffix in suffixes[start : start + MIN_CHUNK_SIZE]:
        bucket = prev_buckets[suffix]
        if bucket != EMPTY:
            suffixes[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=(1,)
    )
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int32)
    pending, offset = np.arange(len(left)), 0
    while len(pending):
        diff_bits = (
            uint64_view[left.take(pending) + offset]
            ^ uint64_view[right.take(pending) + offset]
        )
        lengths[pending] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        offset += 8
        pending = pending.compress(
            (diff_bits == 0) & (max_lengths.take(pending) > offset)
        )
    return np.minimum(lengths, max_lengths)
