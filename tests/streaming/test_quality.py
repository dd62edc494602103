from tests.support import make_raw_lines
from tillwise.streaming.quality import (
    STATE_PARTITIONS,
    count_daily_quality,
    stored_daily_quality,
)


def test_counts_recover_from_crash_between_write_and_checkpoint_commit(spark, feed):
    feed.deliver(count_daily_quality, make_raw_lines(spark, {}, {"invoicedate": None}))
    feed.deliver_with_a_crash(
        count_daily_quality,
        make_raw_lines(spark, {"invoice": "C1", "quantity": -1}),
        after_writes=1,
    )
    feed.deliver(
        count_daily_quality,
        make_raw_lines(spark, {"customer_id": "nan", "quantity": 50_001, "price": 1e6}),
    )
    assert sorted(stored_daily_quality(spark, feed.folder).collect()) == [
        ("2010-01-05", 3, 1, 1, 1, 0, 1),
        ("invalid", 1, 0, 0, 0, 0, 0),
    ]


def test_sets_state_partitions_without_changing_session_shuffle_partitions(spark, feed):
    feed.deliver(count_daily_quality, make_raw_lines(spark, {}))
    assert (
        len(list(feed.root.glob("job/checkpoint/state/0/[0-9]*"))) == STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
