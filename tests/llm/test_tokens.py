import tracemalloc
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_overlapping_texts,
)
from tillwise.llm import tokens
from tillwise.llm.addressable_codes import TokenFile, encode_token_file
from tillwise.llm.texts import BATCH_BYTES
from tillwise.llm.tokens import TextEncoder, open_token_file, read_tokens, write_tokens

FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "́",
        "'s",
        "Σ",
        "İ",
        "ab",
        "12",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_ways(request, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{request.param}")
    return tokenizer, TextEncoder(tokenizer.to_str())


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1, max_size=4
    )
)
def test_encoder_matches_reference_tokenizer(both_ways, texts):
    tokenizer, encoder = both_ways
    ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize(("n_words", "length"), [(600_000, 12), (1_000, 64_000)])
def test_encoder_memory_is_bounded_for_many_or_long_words(n_words, length):
    tokenizer = Tokenizer(models.WordLevel({"unknown": 0}, unk_token="unknown"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder = TextEncoder(tokenizer.to_str())
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for numbers in np.split(np.arange(n_words), 20):
            ids, _ = encoder.encode(
                [b" ".join(b"%0*d" % (length, number) for number in numbers)]
            )
            assert len(ids) == len(numbers)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 36 * 2**20


def test_token_ids_are_unchanged_when_word_cache_is_full(monkeypatch, tokenizer_dir):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 3_000)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    encoder = TextEncoder(tokenizer.to_str())
    for text in 2 * generate_overlapping_texts(3, vocabulary=500):
        ids, _ = encoder.encode([text.encode()])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_successive_encoders_reuse_cached_tokenizer(monkeypatch, both_ways):
    tokenizer_json = both_ways[0].to_str()
    first_ids, _ = TextEncoder(tokenizer_json).encode([b"Some words"])
    monkeypatch.setattr(tokens, "Tokenizer", Mock(wraps=Tokenizer))
    second_ids, _ = TextEncoder(tokenizer_json).encode([b"Some words"])
    tokens.Tokenizer.from_str.assert_not_called()
    assert second_ids.tolist() == first_ids.tolist()


@pytest.mark.parametrize("count", [1, 511, 512, 513, 300_000])
def test_token_file_supports_random_access_and_range_reads(count):
    rng = np.random.default_rng(count)
    ids = (200_000 * rng.random(count) ** 4).astype(np.uint32)
    content = b"".join(encode_token_file(np.array([7]), np.array([count]), ids))
    token_file = TokenFile(content)
    positions = rng.permutation(count)
    assert (token_file.take(positions) == ids[positions]).all()
    for start, stop in [(0, count), *np.sort(rng.integers(0, count + 1, (20, 2)))]:
        assert token_file.between(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        token_file.take([count])
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(content[:-16])


def test_edge_case_and_long_documents_round_trip_in_id_order(
    spark, tmp_path, tokenizer_dir
):
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    output_dir = f"{tmp_path}/tokens"
    docs = numbered(
        generate_overlapping_texts(7) + EDGE_CASE_TEXTS + ["Long text, " * 50_000]
    )
    docs += [docs[0], (docs[1][0], "another text")]
    manifest_df = write_tokens(
        documents(spark, [*docs, (None, "no id")]),
        output_dir,
        tokenizer_path,
        end_id=1,
        tokens_per_file=200,
    )
    sorted_docs = sorted(docs, key=lambda doc: (doc[0], doc[1] or ""))
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in sorted_docs], add_special_tokens=False
    )
    expected_ids = [[*encoding.ids, 1] for encoding in encodings]
    rows = read_tokens(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in sorted_docs]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected_ids
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected_ids))
    )
    for entry in manifest_df.collect():
        assert (
            open_token_file(output_dir, entry.name).take([0])
            == np.concatenate(expected_ids)[entry.start]
        )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, docs), output_dir, tokenizer_path, end_id=1)


def test_write_tokens_limits_arrow_batch_size_for_long_texts(
    spark, monkeypatch, tmp_path, tokenizer_dir
):
    write_files = tokens._write_files
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    oversized_count = spark.sparkContext.accumulator(0)
    original_value = spark.conf.get(conf_key)

    def spy_write_files(*args):
        batches = list(args[-1])
        oversized_count.add(sum(batch.nbytes > 1.1 * BATCH_BYTES for batch in batches))
        return write_files(*args[:-1], batches)

    monkeypatch.setattr(tokens, "_write_files", spy_write_files)
    docs_df = spark.range(100).selectExpr(
        "7 as doc_id", "repeat('word ', 20000) as text"
    )
    manifest_df = write_tokens(
        docs_df, f"{tmp_path}/tokens", f"{tokenizer_dir}/word_bpe_49k.json", end_id=1
    )
    assert sum(entry.n_tokens for entry in manifest_df.collect()) == 100 * 20_001
    assert oversized_count.value == 0
    assert spark.conf.get(conf_key) == original_value


def test_empty_input_writes_no_token_files(spark, tmp_path, tokenizer_dir):
    assert write_tokens(
        documents(spark, []),
        f"{tmp_path}/tokens",
        f"{tokenizer_dir}/word_bpe_49k.json",
        1,
    ).isEmpty()
    assert read_tokens(spark, f"{tmp_path}/tokens").collect() == []
