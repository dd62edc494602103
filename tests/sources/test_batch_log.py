import random

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_column, table
from tillwise.operators.joins import semi_join_with_pushdown
from tillwise.sources.batch_log import BatchLog, UpsertLog
from tillwise.sources.outputs import COMPLETE_MARKER


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.write(0, spark.range(2))
    with pytest.raises(PySparkException):
        log.write(
            1,
            spark.range(2, 9).selectExpr(
                "if(id < 8, id, raise_error('disk full')) as id"
            ),
        )
    assert (log.last_batch(), log.read().count()) == (0, 2)
    log.write(1, spark.range(2, 4))
    assert collect_column(log.read(), "id", "id") == [0, 1, 2, 3]


def test_write_overwrites_uncommitted_batch_and_keeps_committed_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.write(0, spark.range(9))
    (tmp_path / "batch_no=0" / COMPLETE_MARKER).unlink()
    assert log.read().isEmpty()
    log.write(0, spark.range(2))
    log.write(0, spark.range(5))
    assert collect_column(log.read_last(), "id", "id") == [0, 1]


def test_append_compaction_preserves_rows_and_batch_numbers(spark, tmp_path):
    log = BatchLog(
        spark,
        str(tmp_path),
        "id bigint, odd bigint",
        partition_by=("odd",),
        merge_every=2,
    )
    batch_numbers = [0, 1, 2, 4, 5, 8, 9]
    for batch_no in batch_numbers:
        log.append(
            batch_no,
            spark.range(batch_no, batch_no + 1).selectExpr("id", "id % 2 as odd"),
        )
    assert sorted(log.read().collect()) == [
        (number, number % 2, number) for number in batch_numbers
    ]
    assert {path.split("/")[-3] for path in log.read().inputFiles()} == {
        "merged-0-4-2",
        "merged-5-8-1",
        "batch_no=9",
    }
    assert collect_column(log.read(after=2), "id", "id") == [4, 5, 8, 9]
    (tmp_path / "merged-0-4-2" / COMPLETE_MARKER).unlink()
    assert collect_column(log.read(), "id", "id") == batch_numbers


def test_single_key_lookup_scans_small_fraction_of_clustered_log(spark, tmp_path):
    log = BatchLog(
        spark, str(tmp_path), "key string, id bigint", cluster_by="key", merge_every=4
    )
    for batch_no in range(4):
        log.append(
            batch_no,
            spark.range(250_000).selectExpr("string(id * 7919 % 50000) as key", "id"),
        )
    matched_df = semi_join_with_pushdown(
        log.read(), table(spark, [{"key": "31337"}]), "key", spread_by=["id"]
    )
    assert len(matched_df.collect()) == 20
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 0.05 * 1_000_000


def test_upserts_keep_latest_value_per_key_across_snapshots(spark, tmp_path):
    log = UpsertLog(
        BatchLog(spark, str(tmp_path), "key bigint, value bigint"),
        "key",
        snapshot_every=3,
    )
    rng, expected = random.Random(5), {}
    for batch_no in (1, 2, 4, 5, 9, 10):
        updates = dict.fromkeys(rng.sample(range(12), 4), batch_no)
        log.upsert(
            batch_no,
            table(
                spark, ({"key": key, "value": value} for key, value in updates.items())
            ),
        )
        expected |= updates
        assert dict(log.read().collect()) == expected
    assert set(collect_column(log.versions(), "batch_no", "key")) == {9, 10}
    keys_df = spark.range(6).toDF("key")
    assert dict(log.read(only=keys_df).collect()) == {
        key: value for key, value in expected.items() if key < 6
    }
