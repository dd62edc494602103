"""Build training tokens from raw documents: filter by language, deduplicate, decontaminate, mix, tokenise.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Every stage
except the last preserves the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillwise.llm.decontamination import decontaminate
from tillwise.llm.frames import materialise
from tillwise.llm.language import identify_language, train_language_model
from tillwise.llm.mixing import apply_mix, assign_cyclic_weights, measure, plan_mix
from tillwise.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tillwise.llm.queries import SOURCE_WEIGHTS, read_corpus_table, tokenise_and_index


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the languages labelled in the corpus."""
    classified_df = identify_language(
        _select_text_and_row(docs), train_language_model(docs)
    )
    return classified_df.filter(~col("rejected")).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap a benchmark item, as the surrounding text may leak the answer."""
    contamination_df = decontaminate(
        _select_text_and_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter(col("n_hit") == 0).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the original document ID."""
    sizes = measure(docs)
    return apply_mix(
        docs, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read them back to return each document's location and checksum."""
    return tokenise_and_index(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct of all input columns, so operator output cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))
