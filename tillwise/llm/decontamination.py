"""Detect and remove benchmark contamination in training text using a generalised suffix automaton.

The automaton accepts every word n-gram of every benchmark item. Streaming a document through it yields
the length of the longest match ending at each word. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    UserDefinedFunction,
    array,
    arrow_udf,
    col,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.frames import SPANS_TYPE, arrow_schema, materialise, to_arrow_table
from tillwise.llm.texts import (
    GOLDEN_RATIO,
    WordBuffer,
    to_utf8_bytes,
    concatenate,
    merge_spans,
    split_batches,
    split_words,
    remove_spans,
)

FINDINGS_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}, clean_text string"

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Bytes of benchmark text per automaton. The automaton uses about 100x this much memory in each task.
AUTOMATON_BYTES = 2**20

PAIR_FILTER_BITS = 22


class SuffixAutomaton:
    """Minimal automaton that accepts all substrings of a set of sequences (Blumer et al., 1987).

    State 0 is the initial state. Each state represents substrings of up to `lengths[state]` symbols.
    `links[state]` is its suffix link: the state of the longest suffix that belongs to a different state.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matches(
        self, symbols: Iterable[int], max_length: float = math.inf
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol, capped at `max_length`."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = min(length + 1, max_length)
                if self.lengths[self.links[state]] >= length:
                    state = self.links[state]
            yield state, length

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add({}, 0, self.lengths[state] + 1)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor of length `lengths[state] + 1`, cloning the existing successor if needed."""
        successor = self.moves[state][symbol]
        if self.lengths[successor] == self.lengths[state] + 1:
            return successor
        clone = self.links[successor] = self._add(
            dict(self.moves[successor]), self.links[successor], self.lengths[state] + 1
        )
        while state >= 0 and self.moves[state].get(symbol) == successor:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1


class BenchmarkMatcher:
    """Finds n-grams that meet an item's match threshold: the lesser of `min_words` and `coverage` of its length."""

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], min_words: int, coverage: float
    ) -> None:
        words = split_words(
            concatenate([text for _, text in items]), SEPARATORS, lower=True
        )
        self._symbols = {
            word: symbol for symbol, word in enumerate(words.vocabulary.to_pylist())
        }
        sequences = [
            words.ids[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._automaton = SuffixAutomaton(sequences)
        self._known_pairs = np.zeros(2**PAIR_FILTER_BITS, bool)
        self._known_pairs[_hash_symbol_pairs(words.ids)] = True
        # Per word, the minimum threshold of the items containing it. The extra last entry is for unknown words.
        self._least_limits = np.full(len(self._symbols) + 1, np.iinfo(np.int32).max)
        # Maps state -> threshold -> IDs of the items hit when a match in that state meets the threshold.
        self._reached: dict[int, dict[int, set[str | None]]] = {}
        for (item_id, _), sequence in zip(items, sequences, strict=True):
            threshold = max(min(min_words, math.ceil(coverage * len(sequence))), 1)
            np.minimum.at(self._least_limits, sequence, threshold)
            for state, length in self._automaton.matches(sequence, threshold):
                if length == threshold:
                    self._reached.setdefault(state, {}).setdefault(
                        threshold, set()
                    ).add(item_id)
        for state in np.argsort(self._automaton.lengths).tolist():
            if inherited := self._reached.get(self._automaton.links[state]):
                self._reached[state] = (
                    inherited | self._reached[state]
                    if state in self._reached
                    else inherited
                )

    def hits(self, words: WordBuffer) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield the start word index, exclusive end index and matched item IDs of each contaminated n-gram."""
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        symbols = np.array(
            [self._symbols.get(word, -1) for word in vocabulary], np.int32
        )[words.ids]
        for start, stop in self._promising(symbols, words.offsets):
            for end, (state, length) in enumerate(
                self._automaton.matches(symbols[start:stop].tolist()), start + 1
            ):
                for threshold, item_ids in self._reached.get(state, {}).items():
                    if length >= threshold:
                        yield end - threshold, end, item_ids

    def _promising(self, symbols: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return the candidate word ranges to scan. A match cannot span a bigram that appears in no item."""
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._known_pairs[_hash_symbol_pairs(symbols)]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        is_candidate = np.diff(bounds) >= np.minimum.reduceat(
            self._least_limits[symbols], bounds[:-1]
        )
        return np.column_stack(
            [bounds[:-1][is_candidate], bounds[1:][is_candidate]]
        ).tolist()


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = 10,
    coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add or replace the `FINDINGS_SCHEMA` columns, where `clean_text` is `text` with the `spans` removed.

    A span matches at least `min_words` consecutive words of an item in `benchmark_df` (`item_id`, `text`),
    or at least the `coverage` fraction of that item. Matching ignores case (A-Z) and ASCII punctuation.
    `n_hit` counts the words in spans, and `item_ids` lists the distinct matched items, sorted as strings.

    Null or empty texts have no words and are left unchanged. Items without words never match. Matches
    for items with a null ID are removed but not listed. Rows are scanned independently, with no length limit.
    A benchmark larger than `automaton_bytes` is split into chunks of about that size, with one pass per chunk.
    """
    if min_words < 1 or not 0 < coverage <= 1:
        raise ValueError("min_words must be positive, and coverage a share above 0")
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).dropna(subset="text")
    total_bytes = (
        items_df.agg(
            F.sum(F.length("text") + zeroifnull(F.length("item_id")) + 1)
        ).first()[0]
        or 1
    )
    num_chunks = math.ceil(total_bytes / automaton_bytes)
    schema = arrow_schema(FINDINGS_SCHEMA)
    empty_findings = {
        "item_ids": array().cast("array<string>"),
        "spans": array().cast(SPANS_TYPE),
    }
    result_df = docs_df.withColumns(empty_findings)
    for chunk_id in range(num_chunks):
        chunk = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk_id
        ).collect()
        items_bc = docs_df.sparkSession.sparkContext.broadcast(
            [(item_id, bytes(text)) for item_id, text in chunk]
        )
        scan_udf = _as_udf(
            partial(_scan_batches, items_bc, min_words, coverage, schema)
        )
        scanned_df = result_df.withColumn(
            "spans", scan_udf("text", "item_ids", "spans")
        )
        result_df = scanned_df.withColumns(
            {name: col("spans")[name] for name in schema.names}
        )
        if chunk_id < num_chunks - 1:
            result_df = materialise(result_df.drop("clean_text"))
            items_bc.destroy()
    return result_df


def _as_udf(scan_fn: partial) -> UserDefinedFunction:
    @arrow_udf(FINDINGS_SCHEMA)
    def find_benchmark_spans(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return scan_fn(
            pa.record_batch(list(batch), ["text", "item_ids", "spans"])
            for batch in batches
        )

    return find_benchmark_spans


def _hash_symbol_pairs(symbols: np.ndarray) -> np.ndarray:
    symbols_u64 = symbols.astype(np.uint64)
    return (
        (symbols_u64[:-1] * GOLDEN_RATIO + symbols_u64[1:]) * GOLDEN_RATIO
        >> (64 - PAIR_FILTER_BITS)
    ).view(np.int64)


def _scan_batches(
    items: Broadcast,
    min_words: int,
    coverage: float,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.Array]:
    """Scan batches against one benchmark chunk and merge the findings with those from earlier chunks."""
    matcher = BenchmarkMatcher(items.value, min_words, coverage)
    for batch in split_batches(batches):
        raw_texts = to_utf8_bytes(batch["text"])
        texts = concatenate(raw_texts)
        words = split_words(texts, SEPARATORS, lower=True)
        item_ids = [set(prior_ids) for prior_ids in batch["item_ids"].to_pylist()]
        spans = [
            [(span["start"], span["end"]) for span in prior_spans]
            for prior_spans in batch["spans"].to_pylist()
        ]
        for start, end, matched_ids in matcher.hits(words):
            doc = words.offsets.searchsorted(end) - 1
            item_ids[doc] |= matched_ids
            spans[doc].append(
                (
                    words.starts[start] - texts.starts[doc],
                    words.ends[end - 1] - texts.starts[doc],
                )
            )
        rows = []
        for doc, is_null in enumerate(batch["text"].is_null().to_pylist()):
            n_hit, merged_spans = 0, []
            if spans[doc]:
                starts, ends = merge_spans(*np.array(spans[doc]).T)
                start_words, end_words = words.starts.searchsorted(
                    np.array([starts, ends]) + texts.starts[doc]
                )
                n_hit = (end_words - start_words).sum()
                merged_spans = list(zip(starts, ends, strict=True))
            clean_text = None if is_null else remove_spans(raw_texts[doc], merged_spans)
            n_words = words.offsets[doc + 1] - words.offsets[doc]
            rows.append(
                (
                    n_words,
                    n_hit,
                    sorted(item_ids[doc] - {None}),
                    merged_spans,
                    clean_text,
                )
            )
        yield to_arrow_table(rows, schema).to_struct_array().combine_chunks()
