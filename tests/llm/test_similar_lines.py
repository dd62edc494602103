import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    numbered,
    collect_sorted,
    generate_overlapping_texts,
)
from tests.support import recorded_plans
from tillwise.llm.similar_lines import remove_similar_lines


@pytest.mark.parametrize(("percent", "long_list"), [(80, 3), (60, 1_000)])
def test_matches_brute_force_on_edge_case_overlapping_and_long_lines(
    spark, percent, long_list
):
    long_lines = [
        text.replace("\n", " ")
        for text in generate_overlapping_texts(5, count=80, words=150, vocabulary=400)
    ]
    threshold_lines = [
        " ".join(map(str, range(n_words))) for n_words in (5_000, 4_000, 3_199)
    ]
    docs = numbered(
        generate_overlapping_texts(4, count=200)
        + EDGE_CASE_TEXTS
        + long_lines
        + threshold_lines
        + ["a\n\n \na\r\n\n"]
    )
    expected = {row[0]: row for row in brute_force.without_similar_lines(docs, percent)}
    docs += docs[:3]
    result_df = remove_similar_lines(
        documents(spark, [*docs, (None, "one")]), percent / 100, long_list
    )
    assert collect_sorted(result_df) == sort_rows(
        expected[doc_id] for doc_id, _ in docs
    )


def test_matches_brute_force_on_near_duplicates_and_hash_collisions(spark):
    words_df = spark.range(400_000).select(md5(col("id").cast("string")).alias("word"))
    hash_groups_df = words_df.groupBy(F.hash("word")).agg(
        F.min("word").alias("one"), F.max("word").alias("other")
    )
    _, word_a, word_b = hash_groups_df.where("one != other").first()
    collision_lines = [
        f"{word_a} {word_b} a b c",
        f"{word_a} {word_b} a b",
        f"{word_a} d",
        f"{word_b} d",
        word_a,
        word_b,
    ]
    shared_words = [f"w{i}" for i in range(12)]
    near_duplicates = [
        " ".join([*shared_words[: i % 12], f"own{i}", *shared_words[i % 12 + i % 3 :]])
        for i in range(300)
    ]
    docs = numbered(collision_lines + near_duplicates)
    result_df = remove_similar_lines(documents(spark, docs))
    assert collect_sorted(result_df) == sort_rows(
        brute_force.without_similar_lines(docs)
    )


def test_empty_input_returns_no_rows_and_plans_avoid_python_udfs_and_cross_joins(spark):
    with recorded_plans([]) as plans:
        assert remove_similar_lines(documents(spark, [])).collect() == []
    assert plans and not any(
        re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan) for plan in plans
    )
