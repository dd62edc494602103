from datetime import datetime, timedelta

import pytest

from tests.support import make_raw_lines
from tillwise.streaming.inactivity import alert_on_inactivity, stored_alerts

START = datetime(2010, 1, 1)


def make_purchase_lines(spark, *events):
    return make_raw_lines(
        spark,
        *(
            {"customer_id": customer_id, "invoicedate": START + timedelta(day)}
            for customer_id, day in events
        ),
    )


def get_current_alerts(spark, feed):
    """Return the stored alerts as (customer ID, last purchase day, gap in days) tuples."""
    alerts = stored_alerts(spark, feed.folder).collect()
    assert all(
        alert.inactive_at == alert.last_purchase_at + timedelta(90) for alert in alerts
    )
    return {
        (alert.customer_id, (alert.last_purchase_at - START).days, alert.gap_days)
        for alert in alerts
    }


def test_purchases_by_other_customers_advance_event_time(spark, feed):
    feed.deliver(
        alert_on_inactivity, make_purchase_lines(spark, ("quiet", 0), ("busy", 89.999))
    )
    feed.deliver(
        alert_on_inactivity, make_purchase_lines(spark, (None, 200), ("busy", 9_000))
    )
    assert get_current_alerts(spark, feed) == set()
    feed.deliver(alert_on_inactivity, make_purchase_lines(spark, ("busy", 90)))
    assert get_current_alerts(spark, feed) == {("quiet", 0, None)}


@pytest.mark.parametrize("after_writes", [1, 2])
def test_late_lines_update_and_retract_alerts(spark, feed, after_writes):
    feed.deliver(
        alert_on_inactivity, make_purchase_lines(spark, ("a", 0), ("a", 60), ("a", 300))
    )
    assert get_current_alerts(spark, feed) == {("a", 60, 240)}
    feed.deliver_with_a_crash(
        alert_on_inactivity,
        make_purchase_lines(spark, ("a", 10), ("a", 150)),
        after_writes,
    )
    assert get_current_alerts(spark, feed) == {("a", 60, 90), ("a", 150, 150)}
    feed.deliver(
        alert_on_inactivity,
        make_purchase_lines(spark, ("a", 5), ("a", 149), ("a", 225)),
    )
    assert get_current_alerts(spark, feed) == set()
