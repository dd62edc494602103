import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    numbered,
    collect_sorted,
    generate_overlapping_texts,
)
from tillwise.llm.decontamination import SuffixAutomaton, decontaminate

BENCHMARK_SCHEMA = "item_id long, text string"
SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=25)


@settings(deadline=None)
@given(st.lists(SYMBOL_LISTS, max_size=4), SYMBOL_LISTS)
def test_automaton_returns_longest_match_at_each_position(sequences, stream):
    substrings = {
        (),
        *(
            tuple(s[start:end])
            for s in sequences
            for end in range(len(s) + 1)
            for start in range(end)
        ),
    }
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if tuple(stream[start:end]) in substrings
        )
        for end in range(1, len(stream) + 1)
    ]
    assert [
        length for _, length in SuffixAutomaton(sequences).matches(stream)
    ] == expected


@pytest.mark.parametrize("automaton_bytes", [700, 2**20])
def test_matches_brute_force_on_edge_case_overlapping_and_long_texts(
    spark, automaton_bytes
):
    texts = generate_overlapping_texts(6, count=120, words=20, vocabulary=4)
    items = [
        *enumerate([*texts[:20], None, "", "?!", "One.", "É 漢字", texts[3]]),
        (3, texts[3]),
    ]
    docs = numbered(
        texts[15:]
        + EDGE_CASE_TEXTS
        + ["z " * 500_000 + texts[0].upper().replace(" ", ", ")]
    )
    docs += [*docs[:2], (None, "one")]
    result_df = decontaminate(
        documents(spark, docs),
        documents(spark, items, BENCHMARK_SCHEMA),
        6,
        automaton_bytes=automaton_bytes,
    )
    expected = brute_force.measure_contamination(docs, items, 6)
    assert collect_sorted(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == sort_rows(expected)


def test_removes_only_spans_meeting_length_or_coverage_threshold(spark):
    items = documents(
        spark, [(1, "a b c d e f g h i j k l"), (None, "p q r s")], BENCHMARK_SCHEMA
    )
    docs = documents(
        spark,
        [
            (1, "Say: B-c d, E f!"),
            (2, "b c d e"),
            (3, "é q r s é p q"),
            (4, None),
            (5, ""),
        ],
    )
    assert collect_sorted(
        decontaminate(docs, items, min_words=5, coverage=0.75).select(
            "doc_id", "spans", "clean_text"
        )
    ) == [
        (1, [(5, 15)], "Say: !"),
        (2, [], "b c d e"),
        (3, [(3, 8)], "é  é p q"),
        (4, [], None),
        (5, [], ""),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            documents(spark, []), documents(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    (row,) = decontaminate(
        documents(spark, [(1, "a b")]), documents(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.clean_text, row.key) == (2, 0, "a b", "extra")
