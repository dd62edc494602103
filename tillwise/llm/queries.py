"""Predefined corpus queries. Each takes `(spark, data_dir)` and applies one operator to a whole table.

Where an operator returns texts or token ids, the query reports their digest, which is enough to
compare two runs without storing the corpus twice.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tillwise.llm.decontamination import decontaminate
from tillwise.llm.language import identify_language, train_language_model
from tillwise.llm.mixing import assign_cyclic_weights, measure, plan_mix, with_copies
from tillwise.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tillwise.llm.neighbours import nearest_neighbours
from tillwise.llm.repeated_bytes import remove_repeated_bytes
from tillwise.llm.repeated_windows import remove_repeated_windows
from tillwise.llm.similar_lines import remove_similar_lines
from tillwise.llm.tokens import read_tokens, write_tokens
from tillwise.sources.storage import new_workspace_path

_log = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that have at least 80% word overlap with an earlier line."""
    return remove_similar_lines(read_corpus_table(spark, data_dir), threshold=0.8)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, with the count and digest of matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontaminate(
        read_corpus_table(spark, data_dir), benchmark, min_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's offset, token count and checksum."""
    return tokenise_and_index(read_corpus_table(spark, data_dir))


def tokenise_and_index(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the `token_index` result for `docs`, writing to a new shared workspace directory and logging its path."""
    output_dir = new_workspace_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, output_dir, tokenizer_path, END_OF_DOCUMENT_ID)
    _log.info("the token files are in %s", output_dir)
    tokens = read_tokens(docs.sparkSession, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked `held_out` and excluded from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def repeated_byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and report per-document statistics."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(width=4, threshold=0.8)
    )


def repeated_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and report per-document statistics."""
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_windows(read_corpus_table(spark, data_dir), width=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted source mix the size of the corpus."""
    sizes = measure(read_corpus_table(spark, data_dir))
    mixed = with_copies(
        sizes,
        plan_mix(
            sizes,
            assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
            share=1.0,
            max_repeats=3,
        ),
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
