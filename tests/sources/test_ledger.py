from datetime import datetime

from pyspark.sql.functions import col, lit

from tests.support import collect_column, purchases
from tillwise.sources.ledger import TransactionTable

MARCH = {"invoicedate": datetime(2010, 3, 1)}


def make_delivered_lines(spark, *overrides):
    return purchases(spark, *overrides).withColumns(
        {"file_id": lit(1).cast("bigint"), "line_no": col("line_id")}
    )


def test_insert_new_is_idempotent_and_preserves_existing_rows(
    spark, tmp_path, either_join
):
    transactions = TransactionTable(spark, str(tmp_path))
    transactions.start_with(purchases(spark, {}, MARCH))
    incoming_df = make_delivered_lines(
        spark, {"description": "A COPY"}, {"stockcode": "mug", "description": "NEW"}
    )
    for _ in range(2):
        transactions.insert_new(incoming_df)
        assert collect_column(transactions.lines(), "description", "description") == [
            "NEW",
            "TIN MUG",
            "TIN MUG",
        ]


def test_insert_new_prunes_month_partitions_without_incoming_rows(spark, tmp_path):
    transactions = TransactionTable(spark, str(tmp_path))
    transactions.start_with(purchases(spark, {}, MARCH))
    (january_file,) = tmp_path.glob("*/invoice_month=2010-01/part-*")
    # Corrupt the file so that any attempt to read it fails.
    january_file.write_bytes(b"not parquet")
    batch_no = transactions.insert_new(
        make_delivered_lines(spark, MARCH, MARCH | {"quantity": 2})
    )
    assert collect_column(
        transactions.lines(after=batch_no - 1), "quantity", "quantity"
    ) == [2]
