"""Identify languages with a nearest-centroid classifier over TF-IDF vectors.

Each text is a unit vector of hashed byte n-grams (1 to 3 bytes). Each language is clustered into
several centroids to cover its different scripts and styles. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected if that score is too low for its length.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col, when, xxhash64

from tillwise.functions.literals import nested_literal
from tillwise.llm.texts import to_utf8_bytes, find_run_starts, split_batches

UNDETERMINED = "und"

FEATURE_BITS = 14
NUM_FEATURES = 2**FEATURE_BITS

# Limits the size of the broadcast model. Each centroid takes 64 KB.
MAX_CENTROIDS = 2048

# Oversample each language by about this many texts so its hash threshold does not yield an empty sample.
EXTRA_SAMPLES = 32

KMEANS_ITERATIONS = 10
_CLUSTER_SCHEMA = "lang string, centroid binary, spread double"

# Lowercases ASCII letters and maps all other ASCII characters to spaces.
CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
).lower()


class LanguageModel(NamedTuple):
    """Nearest-centroid model. `languages` labels each column of `centroids`, so a language can repeat.

    A text with `n` distinct n-grams typically has cosine similarity `sqrt(n / (n + spread))` to its centroid.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    spreads: np.ndarray


def train_language_model(
    docs_df: DataFrame, centroids: int = 4, sample_size: int = 1000
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies use all such rows. Each language's `centroids` are fitted on at most `sample_size`
    of its distinct texts, sampled by hash. If no rows qualify, the model has no languages.
    """
    labelled_df = docs_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed_df = labelled_df.withColumn("draw", xxhash64("text"))
    lang_sizes = dict(
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_CENTROIDS + 1)
    )
    if len(lang_sizes) * centroids > MAX_CENTROIDS:
        raise ValueError(f"too many languages for {centroids} centroids each")
    # Hashes are uniform, so a per-language threshold selects the sample without ranking the texts.
    expected_size = sample_size + EXTRA_SAMPLES
    cutoffs = {
        lang: min(2**64 * expected_size // size, 2**64 - 1) - 2**63
        for lang, size in lang_sizes.items()
    }
    # The extra last feature is present in every text, so it holds the total document count.
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    partial_counts_df = labelled_df.select("text").mapInArrow(
        _document_frequencies, "feature long, docs long"
    )
    for feature, count in partial_counts_df.groupBy("feature").sum("docs").collect():
        doc_freqs[feature] = count
    idf = (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)
    sample_df = hashed_df.filter(
        col("draw") <= nested_literal(cutoffs, "map<string, long>")[col("lang")]
    ).distinct()

    def fit_language(group: pa.Table) -> pa.Table:
        return _fit_centroids(idf, centroids, group.sort_by("draw")[:sample_size])

    clusters = sorted(
        sample_df.groupBy("lang").applyInArrow(fit_language, _CLUSTER_SCHEMA).collect()
    )
    vectors = np.frombuffer(
        b"".join(row.centroid for row in clusters), np.float32
    ).reshape(-1, NUM_FEATURES)
    spreads = np.array([row.spread for row in clusters])
    return LanguageModel(
        idf, [row.lang for row in clusters], np.ascontiguousarray(vectors.T), spreads
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Classify `text`, adding or replacing the `lang_pred`, `score` (cosine similarity) and `rejected` columns.

    A text is rejected if it scores below `tolerance` times the expected score for its length. Null texts
    and texts without letters are rejected as `und` with score 0, as are all texts if the model has no
    languages. Ties go to the language that sorts first. Texts are never truncated.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*model_bc.value)
        results = [
            _classify(local_model, tolerance, text.as_py())
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(
            results,
            pa.struct(
                {
                    "lang_pred": pa.string(),
                    "score": pa.float64(),
                    "rejected": pa.bool_(),
                }
            ),
        )

    scored_df = docs_df.withColumn(
        "lang_pred", classify(when(col("text").rlike(r"\p{L}"), col("text")))
    )
    return scored_df.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score", "rejected")}
    )


def _ngram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    unigrams = np.frombuffer(b" " + text.translate(CASE_FOLD_TABLE) + b" ", np.uint8)
    unigrams = unigrams.compress(
        np.append(True, np.maximum(unigrams[:-1], unigrams[1:]) > 32)
    ).astype(np.uint32)
    bigrams = unigrams[:-1] << 8 | unigrams[1:]
    ngrams = np.concatenate([unigrams, bigrams, bigrams[:-1] << 8 | unigrams[2:]])
    features = np.sort(ngrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS))
    run_starts = find_run_starts(features)
    return (
        features.take(run_starts).astype(np.intp),
        np.append(run_starts[1:], len(features)) - run_starts,
    )


def _tfidf_unit_vector(idf: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


def _document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in split_batches(batches):
        doc_freqs[-1] += len(batch)
        for text in to_utf8_bytes(batch["text"]):
            doc_freqs[_ngram_counts(text)[0]] += 1
    seen_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"feature": seen_features, "docs": doc_freqs[seen_features]})


def _fit_centroids(idf: np.ndarray, num_centroids: int, sample: pa.Table) -> pa.Table:
    """Run spherical k-means on one language's sample, using its first texts as the initial centroids."""
    vectors = np.zeros((len(sample), NUM_FEATURES), np.float32)
    for vector, text in zip(vectors, to_utf8_bytes(sample["text"]), strict=True):
        features, weights = _tfidf_unit_vector(idf, text)
        vector[features] = weights
    centroids = vectors[:num_centroids]
    for _ in range(KMEANS_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        cluster_sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)
    similarities = np.minimum((vectors @ centroids.T).max(axis=1), 1)
    spread = float(
        np.median(np.count_nonzero(vectors, axis=1) * (1 / similarities**2 - 1))
    )
    language = sample["lang"][0].as_py()
    return pa.Table.from_pylist(
        [
            {"lang": language, "centroid": row.tobytes(), "spread": spread}
            for row in centroids
        ]
    )


def _classify(
    model: LanguageModel, tolerance: float, text: bytes | None
) -> tuple[str, float, bool]:
    if text is None or not model.languages:
        return UNDETERMINED, 0.0, True
    features, weights = _tfidf_unit_vector(model.idf, text)
    similarities = weights @ model.centroids.take(features, axis=0)
    nearest = similarities.argmax()
    score = min(float(similarities[nearest]), 1.0)
    expected_score = (len(features) / (len(features) + model.spreads[nearest])) ** 0.5
    return model.languages[nearest], score, bool(score < tolerance * expected_score)
