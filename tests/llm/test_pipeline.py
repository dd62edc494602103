from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import documents
from tillwise.llm.frames import materialise

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_full_output_of_previous_stage(
    spark, small_dir, sample_docs
):
    rows = [tuple(doc.values()) for doc in sample_docs]
    # Synthetic edge cases, including a text in an unknown script.
    edge_cases = [
        (-1, None, "en", None, None),
        (-2, "", None, "src0", 0),
        (-3, "ещё этих мягких булок да чаю", None, None, 0),
    ]
    docs = documents(
        spark, rows + rows[:5] + edge_cases + [(None, *rows[9][1:])], DOCUMENTS_SCHEMA
    )
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, small_dir))
        stage_outputs.append(docs.collect())
    lang_filtered, deduplicated, decontaminated, mixed, tokens = stage_outputs

    assert {row.doc_id for row in lang_filtered} == {
        None,
        *(doc["doc_id"] for doc in sample_docs),
    }
    groups = brute_force.near_duplicate_groups(
        [row[:2] for row in lang_filtered if row.doc_id is not None], 5
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        doc_id for doc_id, *_, is_kept in groups if is_kept
    )
    benchmark_items = [
        tuple(item.values())
        for item in pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    ]
    hits = brute_force.measure_contamination(
        [row[:2] for row in deduplicated], benchmark_items, 10
    )
    assert sorted(row.doc_id for row in decontaminated) == sorted(
        doc_id for doc_id, _, n_hit, _ in hits if not n_hit
    )
    assert len(decontaminated) < len(deduplicated) < len(rows)
    assert (
        set(mixed) < set(decontaminated) < set(lang_filtered)
        and max(Counter(mixed).values()) == 3
    )
    assert Counter(row.doc_id for row in tokens) == Counter(row.doc_id for row in mixed)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    documents(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
