from datetime import datetime

import pytest

from tests.support import assert_same_rows, collect_by_key, get_file_mtimes, purchases
from tillwise.functions.literals import local_table
from tillwise.plans.features import feature_store, refresh_feature_store
from tillwise.plans.ingestion import merge_delivery
from tillwise.settings import CleaningRules
from tillwise.sources.ledger import TransactionTable
from tillwise.sources.tables import SCHEMAS

# Synthetic delivery files that include malformed records.
FILES = {
    1: [
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
        "100,MUG,KNOWN,1,2010-01-05 10:00:00,10,1.0,Norvask",
        "99,MUG,LATE,1,2009-12-24,10,1.0,Norvask",
        "C101,MUG,CANCELLED,1,2010-02-01,10,1.0,Norvask",
        '102,MUG,"OPEN,1,2010-02-01,10,1.0,Norvask',
    ],
    2: [
        "CustomerID,invoice,stockcode,description,quantity,invoicedate,price,country",
        "1,99,MUG,LATE AGAIN,1,2009-12-24,10,Norvask",
        "3,103,MUG,NEWCOMER,1,2010-02-04T10:00:00,10,Norvask",
    ],
}


def make_delivery(spark, *file_ids):
    lines = [
        (file_id, line_number, text)
        for file_id in file_ids
        for line_number, text in enumerate(FILES[file_id], 1)
    ]
    return local_table(spark, lines, SCHEMAS["extract_lines"])


def init_ledger(spark, folder):
    ledger = TransactionTable(spark, str(folder))
    ledger.start_with(purchases(spark, {}, {"customer_id": "2"}))
    return ledger


def test_incremental_merge_matches_batch_merge_and_is_idempotent(spark, tmp_path):
    batch_ledger = init_ledger(spark, tmp_path / "a")
    incremental_ledger = init_ledger(spark, tmp_path / "b")
    assert merge_delivery(
        make_delivery(spark, 1, 2), batch_ledger, str(tmp_path)
    ).first() == (2, 2, 1, 1)
    counts = [
        merge_delivery(
            make_delivery(spark, file_id), incremental_ledger, str(tmp_path)
        ).first()
        for file_id in (1, 2, 1)
    ]
    assert counts == [(1, 1, 1, 1), (1, 1, 0, 0), (0, 2, 1, 1)]
    assert_same_rows(
        incremental_ledger.lines().collect(), batch_ledger.lines().collect()
    )


def test_merge_raises_when_pseudonymisation_is_enabled(spark, tmp_path):
    rules = CleaningRules(pseudonymise_customers=True)
    with pytest.raises(ValueError, match="pseudonymise_customers"):
        merge_delivery(
            make_delivery(spark, 1),
            TransactionTable(spark, str(tmp_path)),
            str(tmp_path),
            rules,
        )


def test_feature_store_refresh_upserts_customers_and_updates_recency(spark, tmp_path):
    ledger = init_ledger(spark, tmp_path / "ledger")
    store = feature_store(spark, f"{tmp_path}/store")
    refresh_feature_store(store, ledger)
    merge_delivery(make_delivery(spark, 1, 2), ledger, str(tmp_path))
    features = collect_by_key(refresh_feature_store(store, ledger), "customer_id")
    assert {customer_id: row.row_status for customer_id, row in features.items()} == {
        "1": "update",
        "2": "none",
        "3": "insert",
    }
    assert (features["1"].first_purchase_date, features["1"].cohort_month) == (
        datetime(2009, 12, 24),
        "2009-12",
    )
    assert features["2"].days_since_last_purchase == 30

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_by_key(refresh_feature_store(store, ledger), "customer_id") == features
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
