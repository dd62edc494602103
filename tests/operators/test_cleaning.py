import math
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_column,
    purchases,
    make_raw_lines,
    table,
)
from tillwise.operators.audit import audit_steps, count_anomalies
from tillwise.operators.cleaning import (
    with_quality_flags,
    clean_lines,
    pseudonymise,
    standardise_names,
    normalise_lines,
)
from tillwise.operators.quality import daily_quality_alerts
from tillwise.settings import CleaningRules
from tillwise.sources.tables import MissingColumnsError, read_table

CLEANING_RULE_CASES = [
    {},
    {"customer_id": "nan"},
    {"invoice": "C100"},
    {"quantity": 0},
    {"price": math.nan},
    {"quantity": 50_001, "price": 50_000.01},
    {"invoicedate": datetime(2011, 12, 31, 0, 1)},
    {"customer_id": " 01.0", "description": "SAME LINE, OTHER WORDS"},
    {
        "invoice": "c100",
        "quantity": 50_000,
        "price": 0.001,
        "invoicedate": datetime(2011, 12, 31),
    },
]


def test_cleaning_rules_drop_invalid_lines_and_keep_first_duplicate(spark):
    valid_rows = collect_by_key(purchases(spark, *CLEANING_RULE_CASES), "line_id")
    assert {
        line_id: (row.description, row.revenue, row.invoice_month)
        for line_id, row in valid_rows.items()
    } == {
        1: ("TIN MUG", 10.0, "2010-01"),
        9: ("TIN MUG", 50.0, "2011-12"),
    }


def test_audit_counts_affected_and_remaining_rows(spark):
    steps_df = audit_steps(
        count_anomalies(normalise_lines(make_raw_lines(spark, *CLEANING_RULE_CASES)))
    )
    assert collect_column(steps_df, "rows_affected", "step_no") == [1, 1, 1, 0, 2, 1, 1]
    assert collect_column(steps_df, "remaining_rows", "step_no") == [
        8,
        7,
        6,
        5,
        4,
        3,
        2,
    ]


def test_disabled_rules_drop_no_lines_and_are_omitted_from_audit(spark):
    rules = CleaningRules(
        drop_missing_customer_id=False, exclude_cancellations=False, deduplicate=False
    )
    normalised_df = normalise_lines(make_raw_lines(spark, *CLEANING_RULE_CASES))
    assert collect_column(clean_lines(normalised_df, rules), "line_id", "line_id") == [
        1,
        2,
        3,
        8,
        9,
    ]
    assert collect_column(
        audit_steps(count_anomalies(normalised_df, rules), rules),
        "remaining_rows",
        "step_no",
    ) == [8, 7, 6, 5]


def test_duplicate_detection_is_null_safe(spark):
    null_fields = dict.fromkeys(
        ["invoice", "stockcode", "quantity", "invoicedate", "price", "customer_id"]
    )
    flagged_df = with_quality_flags(
        normalise_lines(
            make_raw_lines(
                spark, null_fields | {"line_id": 5}, null_fields | {"price": math.nan}
            )
        )
    )
    assert collect_column(flagged_df, "is_duplicate", "line_id") == [False, True]
    assert collect_column(flagged_df, "is_valid_date", "line_id") == [False, False]


def test_normalise_lines_is_idempotent(spark, awkward_dir):
    normalised_df = normalise_lines(read_table(spark, awkward_dir, "invoice_lines"))
    assert_same_rows(normalise_lines(normalised_df).collect(), normalised_df.collect())


def test_normalises_spreadsheet_headers_and_types(spark):
    raw_row = {
        "Invoice": 7,
        "StockCode": "A",
        "Description": "B",
        "Quantity": 2.0,
        "InvoiceDate": "2010-01-05",
    }
    raw_row |= {
        "UnitPrice": " 1.5",
        "price": "9",
        "Customer ID": 17_850_000.0,
        "Country": "X",
        "Till": "T1",
    }
    normalised_df = normalise_lines(table(spark, [raw_row]))
    assert normalised_df.first() == (
        "7",
        "A",
        "B",
        2,
        datetime(2010, 1, 5),
        1.5,
        "17850000",
        "X",
        "T1",
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="unit_price, country"):
        standardise_names(make_raw_lines(spark, {}).drop("price", "country"))


def test_pseudonyms_follow_first_seen_order_and_preserve_null_ids(spark):
    raw_df = make_raw_lines(
        spark,
        *(
            {"customer_id": customer_id, "quantity": n}
            for n, customer_id in enumerate(["z", None, "a", "z"], 1)
        ),
    )
    pseudonymised_df = pseudonymise(
        clean_lines(
            normalise_lines(raw_df), CleaningRules(drop_missing_customer_id=False)
        )
    )
    assert collect_column(pseudonymised_df, "customer_id", "line_id") == [
        "CUST_000001",
        None,
        "CUST_000002",
        "CUST_000001",
    ]


def test_guest_alert_requires_more_than_twice_prior_share(spark):
    def make_daily_lines(date, n_guests, n_identified):
        return [
            {"invoicedate": date, "customer_id": customer_id}
            for customer_id in [None] * n_guests + ["1"] * n_identified
        ]

    lines = (
        make_daily_lines(datetime(2010, 1, 1), 1, 2)
        + make_daily_lines(datetime(2010, 1, 29), 2, 1)
        + make_daily_lines(datetime(2010, 2, 27), 1, 9)
    )
    alerts_df = daily_quality_alerts(
        normalise_lines(
            make_raw_lines(
                spark, *lines, *make_daily_lines(datetime(2010, 2, 28), 1, 3)
            )
        )
    )
    assert collect_column(alerts_df, "prior_guest_share", "sale_day") == [
        None,
        1 / 3,
        None,
        0.1,
    ]
    assert collect_column(alerts_df, "guest_alert", "sale_day") == [
        False,
        False,
        False,
        True,
    ]
