import math
import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpora import documents, collect_sorted
from tillwise.functions.literals import local_table
from tillwise.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    measure,
    plan_mix,
    with_copies,
)

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHT_PATTERN = (5, 2, 1)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    sources = rng.choices(
        ["B", "a", "hot", "é", "𝒳", "ｚ", None], [1, 30, 150, 45, 20, 20, 40], k=3_000
    )
    rows = [
        (doc_id, "w\t" * math.ceil(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "a b", "a"),
        (-1, None, "a"),
        (-2, " ", "empty"),
        (-3, "w " * 30_000, "hot"),
    ]
    return documents(spark, rows + rows[:20] + edge_cases, SOURCE_DOCS_SCHEMA)


@pytest.fixture(scope="module")
def planned(docs):
    sizes = measure(docs)
    plan = plan_mix(sizes, assign_cyclic_weights(sizes, WEIGHT_PATTERN))
    return plan, with_copies(sizes, plan).collect()


def sum_by_source(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


def test_rates_and_copies_meet_capped_targets(planned):
    _, rows = planned
    targets = brute_force.compute_mix_targets(
        sum_by_source(rows, lambda row: row["size"]), WEIGHT_PATTERN
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sum_by_source(rows, lambda row: row.rate * row["size"]) == pytest.approx(
        targets, rel=1e-3
    )
    assert sum_by_source(rows, lambda row: row.copies * row["size"]) == pytest.approx(
        targets, abs=3
    )
    assert {row.copies for row in rows if row.source == "B"} == {3}
    assert {row.copies for row in rows if row["size"] == 0} == {0}
    assert all(
        0 <= row.copies - math.floor(row.rate) <= 1 and row.copies <= 3 for row in rows
    )


def test_uncapped_rates_follow_per_source_exponential_tilt(planned):
    plan, rows = planned
    tilts = {row.key.source: row.tilt for row in plan.collect()}
    uncapped = [row for row in rows if 0 < row.rate < 3]
    assert [row.rate for row in uncapped] == pytest.approx(
        [math.exp(tilts[row.source] * row["size"]) for row in uncapped]
    )
    assert min(tilts.values()) < 0 < max(tilts.values())


def test_mix_produces_planned_copies_regardless_of_partitioning(docs, planned):
    repartitioned_df = docs.repartition(5)
    sizes = measure(repartitioned_df)
    mixed_df = apply_mix(
        repartitioned_df, plan_mix(sizes, assign_cyclic_weights(sizes, WEIGHT_PATTERN))
    )
    assert mixed_df.columns == docs.columns
    expected = Counter(row.doc_id for row in planned[1] for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_length_neutral_mix_with_custom_weights_uses_one_rate_per_source(spark):
    sizes = measure(
        documents(
            spark,
            [(n, "w " * (n + 1), "ab"[n % 2]) for n in range(8)],
            SOURCE_DOCS_SCHEMA,
        )
    )
    weights = local_table(
        spark, [("a", 1.0), ("unknown", 9.0)], "source string, weight double"
    )
    rows = with_copies(
        sizes, plan_mix(sizes, weights, share=0.5, length_neutral=True)
    ).collect()
    assert [row.rate for row in sorted(rows)] == pytest.approx(
        [18 / 16, 0] * 4, rel=1e-3
    )


def test_empty_corpus_returns_no_rows(spark):
    sizes = measure(documents(spark, [], SOURCE_DOCS_SCHEMA))
    assert (
        collect_sorted(
            with_copies(
                sizes, plan_mix(sizes, assign_cyclic_weights(sizes, WEIGHT_PATTERN))
            )
        )
        == []
    )
