"""Join and aggregation helpers for skewed keys and tables that may be too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillwise.functions.literals import local_table
from tillwise.functions.numeric import sum_or_zero
from tillwise.sources.storage import materialise

# A table that grows with the data is broadcast only while its measured size is within this limit.
BROADCAST_OPTION = "spark.tillwise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# In a salted join, no salted key contributes more than a quarter of an average partition's rows.
SHARES_PER_PARTITION = 4

# Maximum number of keys to push down to the scan as an IN filter.
MAX_PUSHDOWN_KEYS = 1_000

# Number of invoice lines that can be sorted or grouped in a few hundred megabytes.
ROWS_PER_TASK = 500_000

# A key is hot once it reaches this fraction of a task's rows, which yields about this many rows in the sample.
HOT_KEY_SHARE = 0.25
HOT_KEY_SAMPLE_HITS = 50

# Size of one Bloom filter row: a 64-bit word and its index.
_WORD_BYTES = 24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def can_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether `size` bytes is within the session's broadcast limit."""
    return size <= _broadcast_limit(spark)


def look_up(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join the lookup `table`, which has one row per key, to a possibly skewed `df`.

    The table is broadcast if its measured size is small enough. Otherwise the most frequent keys are salted
    by the hash of `spread_by`. In that case `df` is scanned twice, so it should be cheap to read.
    """
    table = materialise(table)
    if can_broadcast(df.sparkSession, size_in_bytes(table)):
        return df.join(broadcast(table), list(join_keys), "left")
    # Struct equality treats null fields as equal, so rows with null keys are salted too.
    key = struct(*join_keys)
    hot_keys = broadcast(materialise(_allocate_hot_key_salts(df, key)))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.join(hot_keys, key == col("_key"), "left").select(
            *side_df.columns, salt.alias("_salt")
        )

    num_salts = coalesce("_salts", lit(1))
    salted_df = with_salt(df, pmod(xxhash64(*spread_by), num_salts))
    replicated_df = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, "_salt"], "left"
    ).drop("_salt")


def semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in `keys_df`, using the broadcast and skew handling of `look_up`."""
    flagged_keys = keys_df.select(key, lit(True).alias("_wanted")).distinct()
    return look_up(df, flagged_keys, [key], spread_by).filter("_wanted").drop("_wanted")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key occurs in `keys_df`, plus possible false positives, without shuffling `df`.

    Each key sets one bit in a Bloom filter sized to fit a broadcast. The false positive rate rises as it fills.
    """
    num_words = max(_broadcast_limit(df.sparkSession) // _WORD_BYTES, 1)
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def aggregate_near_unique(
    df: DataFrame,
    group_keys: Sequence[str],
    partition_keys: Sequence[str],
    aggregates: Sequence[Column],
    sizing_df: DataFrame,
) -> DataFrame:
    """Compute `groupBy(group_keys).agg(aggregates)` for nearly unique grouping keys.

    Map-side aggregation would hold a whole input split in memory for almost no reduction, so the rows are
    first repartitioned by `partition_keys`, with the partition count derived from `ROWS_PER_TASK`. Only hot
    partition keys are aggregated map-side and shuffled by all grouping keys. `sizing_df`, which is `df` or a
    superset of it, is counted and sampled to choose the strategy; the choice never affects the result.
    """

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*group_keys).agg(*aggregates)

    row_count = sizing_df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    if row_count <= ROWS_PER_TASK:
        return aggregate(df.repartition(*partition_keys))
    num_partitions = cores * math.ceil(row_count / (ROWS_PER_TASK * cores))
    key_hash = xxhash64(*partition_keys)
    if not (hot_hashes := _sample_hot_keys(sizing_df, key_hash)):
        return aggregate(df.repartition(num_partitions, *partition_keys))
    non_skewed_df = df.filter(~key_hash.isin(hot_hashes)).repartition(
        num_partitions, *partition_keys
    )
    return aggregate(non_skewed_df).unionByName(
        aggregate(df.filter(key_hash.isin(hot_hashes)))
    )


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by `key` so that written files support data skipping. A hot key spans partitions."""
    return df.repartitionByRange(key, xxhash64(*df.columns)).sortWithinPartitions(key)


def semi_join_with_pushdown(
    stored_df: DataFrame, keys_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Apply `semi_join` to files sorted by `key`. Small key sets are pushed down so only matching pages are read."""
    distinct_keys = materialise(keys_df.select(key).distinct())
    key_values = [row[0] for row in distinct_keys.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return stored_df.filter(col(key).isin(key_values))
    return semi_join(stored_df, distinct_keys, key, spread_by)


def size_in_bytes(table: DataFrame) -> int:
    """Measure a table's size: 8 bytes per value and per row, plus the length of string, binary and nested values."""
    lengths = [
        octet_length(col(field.name).cast("string"))
        for field in table.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    row_count, *variable_bytes = table.agg(
        count("*"), *map(sum_or_zero, lengths)
    ).first()
    return 8 * (len(table.columns) + 1) * row_count + sum(variable_bytes)


def map_variant_batches(
    variants: DataFrame,
    batch_size: int,
    compute_batch: Callable[[Sequence[Row]], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `compute_batch` to batches of variants, such as configurations or model versions, and union the results.

    Each batch is inlined as literals in one pass over the data. This avoids a cross join, and more
    variants mean more passes rather than a larger broadcast. `schema` is the output schema.
    """
    head = variants.take(batch_size + 1)
    rows = head if len(head) <= batch_size else variants.toLocalIterator()
    empty_df = local_table(variants.sparkSession, [], schema)
    return union_all(
        [empty_df, *(compute_batch(batch) for batch in batched(rows, batch_size))]
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_OPTION, str(DEFAULT_BROADCAST_BYTES)))


def _allocate_hot_key_salts(df: DataFrame, key: Column) -> DataFrame:
    """Allocate a budget of N salts across the N most frequent keys, in proportion to their row counts.

    No salt bucket or unsalted key can then hold more than 1/N of all rows.
    """
    salt_budget = SHARES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        df.groupBy(key.alias("_key")).count().orderBy(desc("count")).limit(salt_budget)
    )
    weight = col("count") / F.sum("count").over(Window.partitionBy())
    return hot_keys.select("_key", ceil(weight * salt_budget).alias("_salts"))


def _sample_hot_keys(df: DataFrame, key: Column) -> list:
    """Detect hot key values by sampling. Returns at most a few values per task."""
    hot_key_threshold = HOT_KEY_SHARE * ROWS_PER_TASK
    sample_df = df.select(key.alias("value")).sample(
        min(HOT_KEY_SAMPLE_HITS / hot_key_threshold, 1.0), seed=0
    )
    return [
        row.value
        for row in sample_df.groupBy("value")
        .count()
        .filter(col("count") >= HOT_KEY_SAMPLE_HITS)
        .collect()
    ]
