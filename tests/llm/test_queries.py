"""Test the built-in corpus queries against brute-force implementations on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import sort_rows, collect_sorted
from tillwise.llm import queries


def digest(data):
    return sha256(data).hexdigest()


def test_embedding_neighbours_have_exact_scores_and_high_recall(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist(), np.float64)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    exact_pairs = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    rows = queries.embedding_neighbours(spark, small_dir).collect()
    assert len(rows) == len(exact_pairs)
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in rows], abs=1e-14
    )
    assert len({(row.query_id, row.vec_id) for row in rows} & exact_pairs) >= 0.9 * len(
        exact_pairs
    )


def test_line_dedup(spark, small_dir, sample_texts):
    expected = brute_force.without_similar_lines(sample_texts)
    assert collect_sorted(queries.line_dedup(spark, small_dir)) == sort_rows(expected)


def test_benchmark_contamination(spark, small_dir, sample_texts):
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched),
            digest(",".join(matched).encode()),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, matched in brute_force.measure_contamination(
            sample_texts, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted(
        queries.benchmark_contamination(spark, small_dir)
    ) == sort_rows(expected)


def test_token_index(spark, small_dir, sample_texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in sorted(sample_texts)
    }
    expected = [
        (
            doc_id,
            end - len(token_ids),
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for (doc_id, token_ids), end in zip(
            ids_by_doc.items(), accumulate(map(len, ids_by_doc.values())), strict=True
        )
    ]
    assert collect_sorted(queries.token_index(spark, small_dir)) == sort_rows(expected)


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    rows = queries.language_predictions(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.02
    assert all(0 <= row.score <= 1 for row in rows)


def test_repeated_byte_dedup(spark, small_dir, sample_texts):
    expected = [
        (*counts, digest(deduped_bytes))
        for *counts, deduped_bytes in brute_force.without_repeated_bytes(
            sample_texts, 200
        )
    ]
    assert collect_sorted(queries.repeated_byte_dedup(spark, small_dir)) == sort_rows(
        expected
    )


def test_near_duplicate_components(spark, small_dir, sample_texts):
    expected = brute_force.near_duplicate_groups(sample_texts, 4)
    assert collect_sorted(
        queries.near_duplicate_components(spark, small_dir)
    ) == sort_rows(expected)


def test_repeated_window_dedup(spark, small_dir, sample_texts):
    results = brute_force.without_repeated_windows(sample_texts, 13)
    expected = [
        (*counts, digest(b" ".join(deduped_words)))
        for *counts, deduped_words in results
    ]
    assert collect_sorted(queries.repeated_window_dedup(spark, small_dir)) == sort_rows(
        expected
    )


def test_source_mix(spark, small_dir, sample_docs):
    doc_sizes = {
        doc["doc_id"]: len(doc["text"].encode().split()) for doc in sample_docs
    }
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    rows = queries.source_mix(spark, small_dir).collect()
    assert {row.doc_id: row["size"] for row in rows} == doc_sizes
    for row in rows:
        source_sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row["size"])
    targets = brute_force.compute_mix_targets(source_sizes, queries.SOURCE_WEIGHTS)
    assert [row.target for row in rows] == pytest.approx(
        [targets[row.source] for row in rows]
    )
    assert all(
        row.source_size == source_sizes[row.source] and row.taken <= 3 * row["size"]
        for row in rows
    )
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )
