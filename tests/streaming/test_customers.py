from datetime import datetime

import pytest

from tests.support import collect_by_key, make_raw_lines
from tillwise.streaming.customers import stored_summaries, summarise_customers


@pytest.mark.parametrize("after_writes", [1, 2, 3])
def test_late_line_updates_order_date_after_crash_recovery(spark, feed, after_writes):
    second_order = {
        "invoice": "200",
        "invoicedate": datetime(2010, 2, 1),
        "quantity": 3,
    }
    feed.deliver(
        summarise_customers,
        make_raw_lines(spark, {}, second_order, {"customer_id": "2"}),
    )
    assert (
        collect_by_key(stored_summaries(spark, feed.folder), "customer_id")[
            "1"
        ].monetary_value
        == 30
    )

    late_df = make_raw_lines(
        spark, second_order, {"invoice": "200", "invoicedate": datetime(2010, 1, 1, 10)}
    )
    feed.deliver_with_a_crash(summarise_customers, late_df, after_writes)
    summaries = collect_by_key(stored_summaries(spark, feed.folder), "customer_id")
    assert summaries["1"][1:] == (
        datetime(2010, 1, 1, 10),
        datetime(2010, 1, 5, 10),
        4.0,
        1,
        2,
        10.0,
        50.0,
        25.0,
    )
    assert summaries["2"].total_revenue == 10
