import os
from datetime import datetime

from tests.support import collect_column, purchases, make_raw_lines
from tillwise.sources.ledger import TransactionTable
from tillwise.streaming.purchases import (
    clean_stream,
    stored_purchases,
    watch_deliveries,
)


def test_deduplicates_lines_arriving_years_late_after_crash_recovery(spark, feed):
    feed.deliver(
        clean_stream,
        make_raw_lines(
            spark, {}, {"invoicedate": datetime(2011, 12, 30), "quantity": 2}
        ),
    )
    feed.deliver(
        clean_stream,
        make_raw_lines(
            spark, {"invoicedate": datetime(2031, 1, 1)}, {"invoicedate": None}
        ),
    )
    feed.deliver_with_a_crash(
        clean_stream,
        make_raw_lines(spark, {"customer_id": " 01.0"}, {"quantity": 3}),
        after_writes=1,
    )
    assert collect_column(
        stored_purchases(spark, feed.folder), "quantity", "quantity"
    ) == [1, 2, 3]


def test_merges_delivered_files_once_regardless_of_mtime(spark, tmp_path):
    transactions = TransactionTable(spark, f"{tmp_path}/ledger")
    inbox = tmp_path / "inbox"
    transactions.start_with(purchases(spark, {}))
    inbox.mkdir()
    header = (
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    )
    (inbox / "5.csv").write_text(header + "7,MUG,,2,2011-12-01,1,1,X\n")
    watch_deliveries(transactions, str(inbox), str(tmp_path), files_per_batch=9).drain()

    (inbox / "3.csv").write_text(
        header + "7,MUG,,2,2011-12-01,1,1,X\n8,MUG,,3,2010-01-01,1,1,X\n"
    )
    os.utime(inbox / "3.csv", (1e9, 1e9))
    (inbox / "4.csv").write_text(
        header.replace("Price", "Cost") + "9,MUG,,4,2011-12-01,1,1,X\n"
    )
    watch_deliveries(transactions, str(inbox), str(tmp_path), files_per_batch=9).drain()

    assert collect_column(transactions.lines(), "file_id", "quantity") == [None, 5, 3]
    quarantined_df = spark.read.parquet(f"{tmp_path}/batch-1/quarantine.parquet")
    assert (
        collect_column(quarantined_df, "reason", "line_no")
        == ["file lacks columns: unit_price"] * 2
    )
