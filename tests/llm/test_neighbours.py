import math

import numpy as np
import pytest

from tests.llm.corpora import documents, collect_sorted
from tillwise.llm.neighbours import MultiIndex, nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("flipped_share", [0.03, 0.2, 0.5])
def test_probing_retrieves_all_codes_within_hamming_radius(flipped_share):
    rng = np.random.default_rng(0)
    codes = (rng.random((30, 256)) < 0.5).repeat(100, axis=0) ^ (
        rng.random((3_000, 256)) < flipped_share
    )
    index = MultiIndex(codes)
    for code in codes[::300]:
        candidates = index.nearest(code, 40)
        distances = (codes != code).sum(axis=1)
        assert 40 <= len(candidates) < 300
        assert (
            candidates.tolist()
            == np.flatnonzero(distances <= distances[candidates].max()).tolist()
        )


@pytest.mark.parametrize(
    "shape", ["unit sphere", "uneven norms", "clusters off the origin"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((12_000, 32))
    if shape == "clusters off the origin":
        matrix = 0.3 * matrix + rng.standard_normal((8, 32)).repeat(1_500, axis=0) + 2
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if shape == "uneven norms":
        matrix *= rng.lognormal(0, 0.3, (len(matrix), 1))
    vectors = documents(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    result_df = nearest_neighbours(vectors, vectors.filter("vec_id % 200 = 0")).select(
        "query_id", "vec_id"
    )
    scores = matrix[::200] @ matrix.T
    np.fill_diagonal(scores[:, ::200], -np.inf)
    exact = {
        (200 * query, vec_id)
        for query, row in enumerate(np.argsort(-scores)[:, :20].tolist())
        for vec_id in row
    }
    assert len(set(collect_sorted(result_df)) & exact) >= 0.9 * len(exact)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (5, [-1.0, 7.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors = documents(
        spark,
        [*valid, *enumerate(invalid, start=20), (None, [5.0, 5.0])],
        VECTORS_SCHEMA,
    )
    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 or vec_id >= 20"), shard_rows=2
    )
    assert collect_sorted(result_df) == [
        (0, 1, 4, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 5, -1.0),
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for vectors, queries in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(vectors, queries).collect() == []
