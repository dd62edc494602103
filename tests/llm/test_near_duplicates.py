import random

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
from tillwise.functions.literals import local_table
from tillwise.llm.components import connected_components
from tillwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(500, node) for node in range(100, 200)]
        + [(7, 7)]
    )
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(200)
    ]
    roots = brute_force.least_reachable(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(local_table(spark, edges, "a long, b long"))
    assert collect_sorted(result_df) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(
    "resemblance",
    [SimilarityConfig(), SimilarityConfig(width=1, threshold=0.9, sketch_size=16)],
)
def test_matches_brute_force_on_edge_case_overlapping_and_long_texts(
    spark, resemblance
):
    chain = [make_number_text(start, start + 3_000) for start in range(0, 1_500, 300)]
    boundary_texts = [
        make_number_text(10**6, 10**6 + n_words) for n_words in (50_004, 40_004, 32_003)
    ]
    docs = numbered(
        generate_overlapping_texts(3, count=150, words=90)
        + EDGE_CASE_TEXTS
        + chain
        + boundary_texts
    )
    expected = brute_force.near_duplicate_groups(
        docs, resemblance.width, round(100 * resemblance.threshold)
    )
    result_df = near_duplicate_groups(
        documents(spark, [*docs, *docs[:9], (None, docs[0][1])]), resemblance
    )
    assert collect_sorted(result_df) == sort_rows(expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = documents(spark, [(3, "a b"), (3, "a b"), (5, "A  b"), (6, None), (7, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df) == collect_sorted(
        docs.distinct().filter("doc_id != 5")
    )


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
