"""Brute-force reference implementations of the corpus operators. Documents are (doc_id, text) pairs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def encode_utf8(text):
    return (text or "").encode()


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def without_repeated_windows(docs, width):
    """Remove word n-grams that also occur in a document with a smaller ID.

    Yields (doc_id, word count, removed word count, remaining words).
    """
    first_doc_ids = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        for window in sliding_windows(encode_utf8(text).split(), width):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in docs:
        words = encode_utf8(text).split()
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if first_doc_ids[window] < doc_id
        ]
        removed = {index for start in starts for index in range(start, start + width)}
        yield doc_id, len(words), len(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


def without_repeated_bytes(docs, length):
    """Remove every occurrence of any `length`-byte substring that is repeated in the corpus.

    Yields (doc_id, byte count, removed byte count, removed span count, remaining bytes).
    """
    encoded = [(doc_id, encode_utf8(text)) for doc_id, text in docs]
    counts = Counter(
        data[start : start + length]
        for _, data in encoded
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        yield doc_id, len(data), sum(removal_mask), sum(
            removed for removed, _ in groupby(removal_mask)
        ), remaining


def is_similar(left, right, threshold_pct):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def least_reachable(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def near_duplicate_groups(docs, width, threshold_pct=80):
    """Group documents into connected components by the Jaccard similarity of their shingles.

    Returns (doc_id, shingle count, component ID, keep flag) for each document.
    """
    words_by_doc = {doc_id: encode_utf8(text).lower().split() for doc_id, text in docs}
    sets = {
        doc_id: set(sliding_windows(words, min(width, len(words)) or 1))
        for doc_id, words in words_by_doc.items()
    }
    roots = least_reachable(
        sets,
        [
            (a, b)
            for a, b in combinations(sets, 2)
            if is_similar(sets[a], sets[b], threshold_pct)
        ],
    )
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in sets.items()
    ]


def without_similar_lines(docs, threshold_pct=80):
    """Remove lines that are near duplicates of an earlier line in the corpus.

    Yields (doc_id, line count, removed line count, removed line numbers, remaining text).
    """
    seen_word_sets = set()
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            words = frozenset(line.encode().split())
            if any(is_similar(words, other, threshold_pct) for other in seen_word_sets):
                removed.append(line_no)
            seen_word_sets.add(words)
        remaining = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, len(lines), len(removed), removed, (
            None if text is None else remaining
        )


def split_normalised_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_utf8(text).lower())


def measure_contamination(docs, benchmark_items, width):
    """Measure each document's n-gram overlap with the benchmark items.

    Yields (doc_id, word count, matched word count, matched item IDs).
    """
    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark_items:
        words = split_normalised_words(text)
        for window in sliding_windows(words, min(width, len(words)) or 1):
            item_ids_by_window[window].add(str(item_id))
    for doc_id, text in docs:
        words = split_normalised_words(text)
        hit_indices = set()
        matched_ids = set()
        for length in range(1, width + 1):
            for start, window in enumerate(sliding_windows(words, length)):
                if window in item_ids_by_window:
                    hit_indices.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        yield doc_id, len(words), len(hit_indices), sorted(matched_ids)


def compute_mix_targets(source_sizes, weight_pattern, max_repeats=3):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_pattern[index % len(weight_pattern)]
        for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        scale = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > max_repeats * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = max_repeats * source_sizes[source]
            del weights[source]
    return targets
