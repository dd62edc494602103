from datetime import datetime

from tillwise.functions.dates import (
    days_between,
    instant,
    month_label,
    month_number,
    month_start,
    month_starts,
    add_days,
)


def test_date_functions_ignore_session_time_zone(spark):
    # This timestamp falls in New York's DST gap, when clocks jumped from 02:00 to 03:00.
    dst_gap_time = instant(datetime(2010, 3, 14, 2, 30))
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    results = session.range(1).select(
        days_between(dst_gap_time, instant(datetime(2010, 3, 15, 14, 30))),
        add_days(dst_gap_time, 90),
        month_label(month_start(month_number(dst_gap_time) + 10)),
    )
    assert results.first() == (1.5, datetime(2010, 6, 12, 2, 30), "2011-01")


def test_month_starts_excludes_start_and_includes_end():
    assert month_starts(datetime(2010, 11, 1), datetime(2011, 1, 1)) == [
        datetime(2010, 12, 1),
        datetime(2011, 1, 1),
    ]
