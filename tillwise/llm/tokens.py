"""Tokenise a corpus into random-access token files and read them back."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from tillwise.llm.addressable_codes import TokenFile, encode_token_file
from tillwise.llm.files import memory_map_file, write_atomically
from tillwise.llm.frames import overriding, materialise
from tillwise.llm.texts import (
    BATCH_BYTES,
    to_utf8_bytes,
    concatenate,
    lengths_to_offsets,
    find_run_starts,
    split_batches,
    split_words,
)
from tillwise.operators.ordering import sort_into_slices, with_running_totals
from tillwise.sources.storage import exists

MANIFEST = "manifest.parquet"

TOKENS_PER_FILE = 2**21

# Target bytes of text per task. Larger tasks have a higher word cache hit rate.
TASK_BYTES = 160 * 2**20

# By default Spark sends Python batches of up to 64 MB, and holds several copies of each off-heap.
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

# Size limit of each task's cache of words and their token ids. A typical word takes about 40 bytes.
REMEMBERED_BYTES = 32 * 2**20

WORD_IDS_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})

# Word-by-word encoding is used only if it matches whole-text encoding on this text.
PROBE_TEXT = b" the  Quick,\tbrown\nfox's 12 jumps\r\n\x0b\x0cover abcdefghijklmnopqrstuvwxyz lazy dogs. "


class TextEncoder:
    """Encode whole texts with a `tokenizers` tokenizer, without adding special tokens.

    Most words in a corpus repeat, so token ids are cached per word if the tokenizer discards whitespace.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = _load_tokenizer(definition)
        self._model = self._tokenizer.model
        self._known = WORD_IDS_SCHEMA.empty_table()
        self._by_word = self._encode_by_word([PROBE_TEXT])[
            0
        ].tobytes() == self._encode_text(PROBE_TEXT)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        if self._by_word:
            return self._encode_by_word(texts)
        encoded = [self._encode_text(text) for text in texts]
        return np.frombuffer(b"".join(encoded), np.uint32), lengths_to_offsets(
            np.array([len(ids) // 4 for ids in encoded])
        )

    def _encode_by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(concatenate(texts))
        _, offsets, data = (
            self._encode_vocabulary(words.vocabulary).take(words.ids).buffers()
        )
        text_offsets = np.frombuffer(offsets, np.int64)[words.offsets] // 4
        return np.frombuffer(data, np.uint32, text_offsets[-1]), text_offsets

    def _encode_vocabulary(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, caching new words if they fit within the size limit."""
        indices = pc.index_in(self._known["word"], vocabulary)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        new_entries = pa.table(
            [
                new_words,
                list(map(self._encode_word, new_words.to_numpy(zero_copy_only=False))),
            ],
            schema=WORD_IDS_SCHEMA,
        )
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if (
            len(new_words)
            and self._known.nbytes + new_entries.nbytes <= REMEMBERED_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encode_word(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            # Skip normalisation and pre-tokenisation: they cost twice as much as the model and leave such words unchanged.
            return array(
                "I", [token.id for token in self._model.tokenize(word.decode())]
            ).tobytes()
        return self._encode_text(word)

    def _encode_text(self, text: bytes) -> bytes:
        return array(
            "I",
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
        ).tobytes()


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write each text's token ids, followed by `end_id`, to token files in ascending `doc_id` order.

    Returns the manifest: each file's `name`, `n_docs`, `n_tokens` and `start`, the offset of its first
    token in the corpus. The manifest is written last and marks the new `folder` as complete.

    Null text is treated as empty and produces only `end_id`. Rows with the same id are all written,
    ordered by text; rows with a null id are dropped. Other columns are ignored. Documents are never
    split or truncated, so a very long one makes its file exceed `tokens_per_file`.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id is not null")
    n_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 1)
        / (n_cores * TASK_BYTES)
    )
    sorted_texts = texts.repartitionByRange(
        n_cores * tasks_per_core, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    write_partition = partial(_write_files, folder, definition, end_id, tokens_per_file)
    with overriding(spark, BATCH_BYTES_OPTION, BATCH_BYTES):
        files = materialise(
            sorted_texts.mapInArrow(
                write_partition, "name string, n_docs long, n_tokens long"
            )
        )
    running_totals = with_running_totals(
        sort_into_slices(files, ["name"]), {"end": col("n_tokens")}
    )
    manifest = running_totals.select(
        *files.columns, (col("end") - col("n_tokens")).alias("start")
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit)."""
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    repartitioned = manifest.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned.mapInArrow(
        partial(_read_token_files, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def open_token_file(folder: str, name: str) -> TokenFile:
    """Open a file listed in the manifest for random access by a data loader."""
    return TokenFile(memory_map_file(f"{folder}/{name}"))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """Load the tokenizer once per process: workers are reused across tasks, and each discarded tokenizer leaks megabytes."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _write_files(
    folder: str,
    definition: Broadcast,
    end_id: int,
    tokens_per_file: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = _encode_file_chunks(
        TextEncoder(definition.value), end_id, tokens_per_file, batches
    )
    for file_index, (doc_ids, lengths, ids) in enumerate(chunks):
        name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.dac"
        # Arrow's memory pool retains freed memory; release it so NumPy can use it to encode the file.
        pa.default_memory_pool().release_unused()
        write_atomically(f"{folder}/{name}", encode_token_file(doc_ids, lengths, ids))
        yield pa.record_batch(
            {"name": [name], "n_docs": [len(doc_ids)], "n_tokens": [len(ids)]}
        )


def _encode_file_chunks(
    encoder: TextEncoder,
    end_id: int,
    tokens_per_file: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield one chunk per file. Each ends with the document that fills it, so a retried task writes identical files."""
    doc_ids = np.zeros(0, np.int64)
    lengths = np.zeros(0, np.int64)
    ids = np.zeros(0, np.uint32)
    for batch in split_batches(batches):
        new_ids, offsets = encoder.encode(to_utf8_bytes(batch["text"]))
        doc_ids = np.append(doc_ids, batch["doc_id"].to_numpy())
        lengths = np.append(lengths, np.diff(offsets) + 1)
        ids = np.append(ids, np.insert(new_ids, offsets[1:], end_id))
        while len(ids) >= tokens_per_file:
            n_docs = np.searchsorted(np.cumsum(lengths), tokens_per_file) + 1
            n_tokens = lengths[:n_docs].sum()
            yield doc_ids[:n_docs], lengths[:n_docs], ids[:n_tokens]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[n_tokens:]
    if len(ids):
        yield doc_ids, lengths, ids


def _read_token_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file = open_token_file(folder, entry["name"])
        for start, end in pairwise(
            [
                *find_run_starts(file.offsets[:-1] // (TOKENS_PER_FILE // 8)),
                len(file.doc_ids),
            ]
        ):
            offsets = file.offsets[start : end + 1]
            tokens_by_doc = np.split(
                file.between(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
            )
            ids = [doc_tokens.tobytes() for doc_tokens in tokens_by_doc]
            columns = [
                file.doc_ids[start:end],
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
