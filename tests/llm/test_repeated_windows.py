import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    numbered,
    collect_sorted,
    generate_overlapping_texts,
)
from tillwise.llm.repeated_windows import count_min_estimates, remove_repeated_windows


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(0).integers(0, 2**30, 100_000, np.uint32)
    keys = np.append(keys, keys[:20_000])
    _, key_indices, exact_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    estimates = count_min_estimates(keys, np.ones_like(keys))
    assert (estimates >= exact_counts[key_indices]).all()
    assert np.mean(estimates > exact_counts[key_indices]) < 0.02


@pytest.mark.parametrize(("width", "block_bytes"), [(3, 150), (13, 2**20)])
def test_matches_brute_force_on_edge_case_overlapping_and_long_texts(
    spark, width, block_bytes
):
    long_texts = (
        [" ".join(map(str, range(start, start + 60_000))) for start in (0, 50_000)]
        if width == 13
        else []
    )
    docs = numbered(generate_overlapping_texts(2) + EDGE_CASE_TEXTS + long_texts)
    docs += docs[:3]
    rows = remove_repeated_windows(
        documents(spark, [*docs, (None, docs[0][1])]), width, block_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.without_repeated_windows(docs, width)
    )


def test_keeps_first_document_intact_and_preserves_surrounding_whitespace(spark):
    result_df = remove_repeated_windows(
        documents(spark, [(2, "x\ta  b\nc\ny"), (1, "a b c a b c"), (3, "A b c")]), 3
    )
    assert collect_sorted(result_df) == [
        (1, 6, 0, [], "a b c a b c"),
        (2, 5, 3, [(2, 8)], "x\t\ny"),
        (3, 3, 0, [], "A b c"),
    ]
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .toString()
        .count("ReusedExchange")
        == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []
