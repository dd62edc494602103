"""Fixtures for sample corpora and tokenizer files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds word_bpe_49k.json",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_docs(small_dir: str) -> list[dict]:
    return pq.read_table(f"{small_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_docs: list[dict]) -> list[tuple[int, str]]:
    return [(doc["doc_id"], doc["text"]) for doc in sample_docs]
