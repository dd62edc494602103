"""Near-duplicate document clustering with bottom-k MinHash sketches (Broder, 1997).

A document's sketch is the `k` smallest hashes of its word shingles, using a single hash function.

1. Deduplicate documents that have identical shingle sets.
2. Build an inverted index of sketch values. Similar sketches must share one of their rarer values,
   so each document's most frequent values, typically boilerplate, are not indexed (prefix filtering).
3. Treat documents in the same posting list as candidate pairs. The `k` smallest values of two sketches
   sample their union and give a similarity estimate. Unless it is far too low, verify on the full sets.

Candidates are generated in two passes. The first compares each document with its posting list's centre,
which connects a group of duplicates in linear time. The second only checks cross-component pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tillwise.llm.components import connected_components
from tillwise.llm.frames import skew_join_aggregate, materialise
from tillwise.llm.texts import (
    to_utf8_bytes,
    concatenate,
    find_run_starts,
    split_batches,
    split_words,
    hash_ngrams,
    hash_words,
)
from tillwise.operators.joins import look_up

SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, sketch array<long>"
)

# Prune a pair only if its estimate is this many standard errors too low: under one false negative per million.
STANDARD_ERRORS = 6

_UNBOUNDED_SKETCH_SIZE = 2**31 - 1
_DOC_VERSION_KEYS = ["doc_id", "text_hash"]

# Prevents floating-point rounding from rejecting a value that is exactly on a bound.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `width`-word shingles is at least `threshold`."""

    width: int = 5
    threshold: float = 0.8
    sketch_size: int = 128

    def __post_init__(self) -> None:
        if self.width < 1 or self.sketch_size < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and sketch_size must be positive, and threshold a share above 0"
            )

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of shingles that sets of these sizes must share to match."""
        return (size + other_size) * self.threshold / (
            1 + self.threshold
        ) - _ROUNDING_TOLERANCE

    def least_sampled(self, fraction: Column, population: Column) -> Column:
        """Return a lower bound on the number of sketch values sampled from a given fraction of the population."""
        return fraction * least(population, lit(self.sketch_size)) - self.margin(
            fraction, population
        )

    def margin(self, fraction: Column, population: Column) -> Column:
        """Return the margin of error of the sampled count. A sketch that holds the whole population is exact."""
        unsampled = greatest(1 - self.sketch_size / population, lit(0.0))
        return (
            STANDARD_ERRORS
            * sqrt(self.sketch_size * fraction * F.abs(1 - fraction) * unsampled)
            + _ROUNDING_TOLERANCE
        )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per document.

    `component_id` is the smallest id in the connected component, and `kept` is true for that document.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width is one
    shingle; a null or empty text has none and matches nothing. Texts are never truncated.
    Rows are deduplicated by id, keeping the text with the smallest `xxhash64`. Rows with a null id
    are dropped, and columns other than `doc_id` and `text` are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    texts = texts.filter("doc_id is not null")
    sketches = materialise(_with_sketches(texts, config, keep_text=False))
    members = materialise(_with_representatives(sketches))
    representatives = members.filter(
        "doc_id = representative and n_shingles > 0"
    ).select(*_DOC_VERSION_KEYS)
    distinct_sketches = sketches.join(
        representatives, _DOC_VERSION_KEYS, "left_semi"
    ).dropDuplicates(_DOC_VERSION_KEYS)
    postings = materialise(_build_postings(distinct_sketches, config))
    indexed_docs = representatives.join(postings, "doc_id", "left_semi").withColumn(
        "listed", lit(True)
    )
    indexed_texts = (
        look_up(texts, indexed_docs, _DOC_VERSION_KEYS, spread_by=_DOC_VERSION_KEYS)
        .filter("listed")
        .dropDuplicates(_DOC_VERSION_KEYS)
    )
    candidate_docs = materialise(_with_sketches(indexed_texts, config, keep_text=True))
    components = connected_components(
        _confirm_pairs(_pairs_with_centres(postings, config), candidate_docs, config)
    )
    cross_edges = materialise(
        _confirm_pairs(
            _cross_component_pairs(postings, components, candidate_docs, config),
            candidate_docs,
            config,
        )
    )
    if not cross_edges.isEmpty():
        components = connected_components(components.union(cross_edges))
    component_id = coalesce("root", "representative")
    return members.join(
        components.withColumnRenamed("node", "representative"), "representative", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicate_groups` cluster, preserving all columns."""
    kept_ids = near_duplicate_groups(docs, config).filter("kept").select("doc_id")
    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    deduplicated = (
        rows.join(kept_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", "text_hash").alias("row"))
    )
    return deduplicated.select("row.*")


def _with_sketches(
    texts: DataFrame, config: SimilarityConfig, keep_text: bool
) -> DataFrame:
    sketch_fn = partial(_sketch_batches, config.width, config.sketch_size, keep_text)
    return texts.select(*_DOC_VERSION_KEYS, "text").mapInArrow(
        sketch_fn, f"{SKETCH_SCHEMA}, text string" if keep_text else SKETCH_SCHEMA
    )


def _sketch_batches(
    width: int, size: int, keep_text: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(concatenate(to_utf8_bytes(batch["text"])), lower=True)
        word_hashes = hash_words(words)
        ngram_hashes = hash_ngrams(word_hashes, width)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= width:
                shingles = np.sort(ngram_hashes[start : end - width + 1].view(np.int64))
                shingle_sets.append(shingles[find_run_starts(shingles)])
            else:
                shingle_sets.append(
                    hash_ngrams(word_hashes[start:end], max(end - start, 1)).view(
                        np.int64
                    )
                )
        columns = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "sketch": pa.array(
                [shingles[:size] for shingles in shingle_sets], pa.list_(pa.int64())
            ),
        }
        yield pa.record_batch(
            columns | {"text": batch["text"]} if keep_text else columns
        )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Return one row per document, with the smallest id that has the same non-empty shingle set."""
    version = F.min(struct("text_hash", "n_shingles", "digest")).alias("version")
    documents = sketches.groupBy("doc_id").agg(version).select("doc_id", "version.*")
    min_ids = (
        documents.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    representative = coalesce("first", "doc_id").alias("representative")
    return skew_join_aggregate(documents, min_ids, "digest", "left").select(
        *_DOC_VERSION_KEYS, "n_shingles", representative
    )


def _build_postings(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the prefix-filtered postings of the inverted index.

    With a document's values sorted rarest first, `rest` counts the current and later ones. It bounds the
    overlap with any document that shares no earlier value. `own` counts the values unique to the document.
    """
    values = sketches.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    shared_values = skew_join_aggregate(
        values, values.groupBy("value").count().filter("count > 1"), "value"
    )
    by_frequency = sort_array(collect_list(struct("count", "value")))["value"]
    sorted_values = shared_values.groupBy("doc_id", "n_shingles").agg(
        by_frequency.alias("values"), count("*").alias("shared")
    )
    postings = sorted_values.select(
        "doc_id", "n_shingles", "shared", posexplode("values").alias("place", "value")
    )
    sketch_length = least("n_shingles", lit(config.sketch_size))
    threshold = lit(config.threshold)
    min_overlap = threshold * sketch_length - config.margin(
        threshold, col("n_shingles") / threshold
    )
    counts = [
        (col("shared") - col("place")).alias("rest"),
        (sketch_length - col("shared")).alias("own"),
    ]
    return postings.select("value", "doc_id", "n_shingles", *counts).filter(
        col("rest") >= min_overlap
    )


def _pairs_with_centres(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    centre = F.min(struct("own", "doc_id", "n_shingles", "rest")).alias("centre")
    centres = postings.groupBy("value").agg(centre).select("value", "centre.*")
    return _find_candidate_pairs(postings, centres, "doc_id", config)


def _cross_component_pairs(
    postings: DataFrame,
    components: DataFrame,
    candidate_docs: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return candidate pairs that could still merge two components within a posting list.

    A sketch cannot distinguish a document just below the threshold from a match, and would pair it with
    the entire cluster. Documents in these lists are therefore reindexed on their full shingle sets. This
    makes the overlap bound exact, and only documents outside a list's largest component probe for matches.
    """

    def with_roots(df: DataFrame) -> DataFrame:
        joined = df.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return joined.withColumn("root", coalesce("root", "doc_id"))

    # A posting list with two documents has only one pair, which the first pass already checked.
    is_unresolved = (F.min("root") < F.max("root")) & (count("*") > 2)
    unresolved_lists = (
        with_roots(postings)
        .groupBy("value")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
    )
    unresolved_ids = skew_join_aggregate(postings, unresolved_lists, "value").select(
        "doc_id"
    )
    exact_config = replace(config, sketch_size=_UNBOUNDED_SKETCH_SIZE)
    shingle_sets = _with_sketches(
        candidate_docs.join(unresolved_ids, "doc_id", "left_semi"),
        exact_config,
        keep_text=False,
    )
    exact_postings = materialise(
        with_roots(_build_postings(materialise(shingle_sets), exact_config))
    )
    component_stats = exact_postings.groupBy("value", "root").agg(
        count("*").alias("count"), F.min("n_shingles").alias("smallest")
    )
    largest_component = F.max(struct("count", "root"))["root"].alias("largest")
    list_stats = component_stats.groupBy("value").agg(
        largest_component, F.min("smallest").alias("smallest")
    )
    can_match = col("rest") >= config.least_overlap(col("n_shingles"), col("smallest"))
    probe_postings = skew_join_aggregate(exact_postings, list_stats, "value").filter(
        (col("root") != col("largest")) & can_match
    )
    return _find_candidate_pairs(exact_postings, probe_postings, "root", exact_config)


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, id_col: str, config: SimilarityConfig
) -> DataFrame:
    """Return pairs that share a posting list, differ on `id_col`, and pass the length and positional filters."""
    sizes = col("a.n_shingles"), col("b.n_shingles")
    max_size = greatest(*sizes)
    min_overlap = config.least_overlap(*sizes)
    pairs = skew_join_aggregate(left.alias("a"), right.alias("b"), "value")
    pairs = pairs.filter(
        (col(f"a.{id_col}") != col(f"b.{id_col}")) & (least(*sizes) >= min_overlap)
    )
    pairs = pairs.filter(
        least("a.rest", "b.rest")
        >= config.least_sampled(min_overlap / max_size, max_size)
    )
    ids = ("a.doc_id", "b.doc_id")
    return pairs.select(
        greatest(*ids).alias("later"), least(*ids).alias("earlier")
    ).distinct()


def _confirm_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter pairs by the estimate from their union sketch, then by exact Jaccard similarity."""
    for side in ("later", "earlier"):
        side_docs = candidate_docs.select(
            col("doc_id").alias(side),
            struct("n_shingles", "sketch", "text").alias(f"{side}_doc"),
        )
        pairs = pairs.join(side_docs, side)
    a = col("later_doc")
    b = col("earlier_doc")
    threshold = config.threshold
    union_sketch = F.slice(
        sort_array(array_union(a["sketch"], b["sketch"])), 1, config.sketch_size
    )
    sketch_overlap = F.size(
        array_intersect(array_intersect(union_sketch, a["sketch"]), b["sketch"])
    )
    max_union_size = (a["n_shingles"] + b["n_shingles"]) / (1 + threshold)
    likely_pairs = pairs.filter(
        sketch_overlap >= config.least_sampled(lit(threshold), max_union_size)
    )
    texts = likely_pairs.select(
        "later", "earlier", a["text"].alias("text"), b["text"].alias("other")
    )
    return texts.mapInArrow(
        partial(_filter_by_exact_jaccard, config.width, Fraction(str(threshold))),
        "later long, earlier long",
    )


def _filter_by_exact_jaccard(
    width: int, threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(width, len(words)))),
                strict=False,
            )
        )

    def is_match(text: bytes, other: bytes) -> bool:
        left = build_shingles(text)
        right = build_shingles(other)
        overlap = len(left & right)
        return overlap >= threshold * (len(left) + len(right) - overlap)

    for batch in split_batches(batches):
        match_mask = list(
            map(is_match, to_utf8_bytes(batch["text"]), to_utf8_bytes(batch["other"]))
        )
        yield batch.select(["later", "earlier"]).filter(pa.array(match_mask))
