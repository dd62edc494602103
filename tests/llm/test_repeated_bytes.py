import os

import numpy as np
import pytest
from hypothesis import example, given, settings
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
from tillwise.llm.induced_sorting import permuted_lcp_array, suffix_array
from tillwise.llm.repeated_bytes import split_into_chunks, remove_repeated_bytes
from tillwise.llm.texts import concatenate

REPETITIVE_BYTES = st.lists(
    st.tuples(st.binary(max_size=6), st.integers(1, 60)), max_size=12
).map(lambda runs: b"".join(pattern * repeats for pattern, repeats in runs))


def collect_dedup_summary(spark, docs, min_length, **options):
    result_df = remove_repeated_bytes(documents(spark, docs), min_length, **options)
    return collect_sorted(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )


@settings(deadline=None)
@given(st.binary() | REPETITIVE_BYTES)
@example(bytes(np.random.default_rng(0).integers(0, 3, 5_000, np.uint8)))
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    sorted_suffixes = [text[start:] for start in suffixes]
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes, strict=False)
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected


@settings(deadline=None)
@given(st.lists(st.binary() | REPETITIVE_BYTES, max_size=5), st.integers(1, 30))
def test_chunks_cover_each_window_once_and_identical_windows_share_anchor(
    contents, length
):
    texts = concatenate(contents)
    anchors = {}
    window_starts = []
    for chunk in split_into_chunks(texts, length):
        assert chunk["length"] < 2 * length
        for start in range(
            chunk["start"], chunk["start"] + chunk["length"] - length + 1
        ):
            assert (
                anchors.setdefault(texts.data[start : start + length], chunk["anchor"])
                == chunk["anchor"]
            )
            window_starts.append(start)
    assert window_starts == [
        offset
        for start, end in zip(texts.starts, texts.ends)
        for offset in range(start, end - length + 1)
    ]


@pytest.mark.parametrize(("min_length", "block_bytes"), [(9, 400), (40, 2**20)])
def test_matches_brute_force_on_edge_case_and_overlapping_texts(
    spark, min_length, block_bytes
):
    docs = numbered(generate_overlapping_texts(1) + EDGE_CASE_TEXTS)
    docs += docs[:2]
    expected = sort_rows(brute_force.without_repeated_bytes(docs, min_length))
    assert (
        collect_dedup_summary(
            spark, [*docs, (None, docs[5][1])], min_length, block_bytes=block_bytes
        )
        == expected
    )


def test_matches_brute_force_on_boilerplate_and_long_text(spark):
    contexts = np.random.default_rng(2).integers(0, 50, (600, 2))
    long_text = " ".join(map(str, range(40_000)))
    texts = [f"{prefix} the same short notice {suffix}" for prefix, suffix in contexts]
    docs = numbered([*texts, long_text, long_text[-500:], long_text[32_700:32_900]])
    assert collect_dedup_summary(spark, docs, 26, block_bytes=8_000) == sort_rows(
        brute_force.without_repeated_bytes(docs, 26)
    )


def test_matches_do_not_span_documents_and_empty_input_returns_no_rows(spark):
    assert [
        row[2]
        for row in collect_dedup_summary(
            spark, [(1, "abc"), (2, "def"), (3, "abc\ndef"), (4, "abcdef")], 4
        )
    ] == [0] * 4
    assert collect_dedup_summary(spark, [], 4) == []
