import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, table
from tillwise.functions.literals import local_table
from tillwise.operators.joins import (
    BROADCAST_OPTION,
    map_variant_batches,
    semi_join,
    look_up,
    size_in_bytes,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have join key 0 and some have a null key."""
    return spark.range(8_000).selectExpr(
        "id", "case when id % 2 = 0 then 0 when id % 7 > 0 then id % 500 end as key"
    )


def test_look_up_matches_left_join(spark, skewed, either_join):
    lookup_df = spark.range(400).selectExpr("id as key", "concat('n', id) as name")
    joined_df = look_up(skewed, lookup_df, ["key"], ["id"])
    assert_same_rows(
        joined_df.collect(), skewed.join(lookup_df, "key", "left").collect()
    )


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_hot_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark, hot_key
):
    session = spark.newSession()
    session.conf.set(BROADCAST_OPTION, 0)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(8_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) as key"
    )
    lookup_df = session.range(8_000).toDF("key")
    partition_sizes_df = (
        look_up(skewed_df, lookup_df, ["key"], ["id"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 2_000


def test_semi_join_does_not_duplicate_rows(spark, skewed):
    keys_df = table(spark, [{"key": 0}, {"key": 0}, {"key": None}])
    assert semi_join(skewed, keys_df, "key", ["id"]).count() == 4_000


def test_size_in_bytes_accounts_for_string_length(spark):
    assert (
        50_000
        < size_in_bytes(
            table(spark, [{"n": 1, "text": "x" * 50_000}, {"n": 2, "text": None}])
        )
        < 50_100
    )


@pytest.mark.parametrize("variants", [0, 3, 10])
def test_all_variants_are_processed_within_batch_size_limit(spark, variants):
    def process_batch(batch):
        assert len(batch) <= 3
        return local_table(spark, batch, "id bigint")

    result_df = map_variant_batches(
        spark.range(variants), 3, process_batch, "id bigint"
    )
    assert sorted(row.id for row in result_df.collect()) == list(range(variants))
