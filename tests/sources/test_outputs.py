import math
from datetime import datetime

import pytest

from tests.support import assert_same_rows, read_csv_file, read_json_file, table
from tillwise.sources import outputs
from tillwise.sources.tables import MissingColumnsError

SCHEMA = "id string, text string, amount double, at timestamp_ntz"
# Synthetic edge cases for CSV serialisation.
TEXTS = [
    None,
    "",
    " padded\t",
    'said "hi", twice',
    "line\nbreak",
    "a\r\nb\r",
    "back\\slash\\",
    "KÜ 海",
    "null",
    "#1",
]
AMOUNTS = [None, math.nan, math.inf, 0.1 + 0.2, -1e-300]


@pytest.fixture
def rows(spark):
    timestamp = datetime(2010, 3, 28, 1, 30, 0, 1)
    return table(
        spark,
        (
            {"id": "007", "text": text, "amount": n, "at": timestamp}
            for text in TEXTS
            for n in AMOUNTS
        ),
    )


@pytest.mark.parametrize("write", [outputs.write_parquet, outputs.write_csv])
def test_rows_round_trip_through_parquet_and_csv(spark, tmp_path, rows, write):
    write(rows, str(tmp_path), "things")
    assert_same_rows(
        outputs.read_published(spark, str(tmp_path), "things", SCHEMA).collect(),
        rows.collect(),
    )


def test_prefers_parquet_and_falls_back_to_csv_when_incomplete(spark, tmp_path, rows):
    outputs.write_csv(rows, str(tmp_path), "things")
    outputs.write_parquet(rows.limit(1), str(tmp_path), "things")
    assert outputs.read_published(spark, str(tmp_path), "things", SCHEMA).count() == 1
    (tmp_path / "things.parquet" / outputs.COMPLETE_MARKER).unlink()
    assert (
        outputs.read_published(spark, str(tmp_path), "things", SCHEMA).count()
        == rows.count()
    )


def test_error_names_missing_table_or_column(spark, tmp_path, rows):
    with pytest.raises(outputs.MissingTableError, match="things"):
        outputs.read_published(spark, str(tmp_path), "things", SCHEMA)
    outputs.write_csv(rows.drop("amount"), str(tmp_path), "things")
    with pytest.raises(MissingColumnsError, match="amount"):
        outputs.read_published(spark, str(tmp_path), "things", SCHEMA)


def test_export_csv_writes_single_sorted_file(spark, tmp_path):
    outputs.export_csv(spark.range(50).repartition(5), str(tmp_path), "ids", ["id"])
    assert [row["id"] for row in read_csv_file(tmp_path / "ids.csv")] == [
        str(n) for n in range(50)
    ]


def test_report_is_single_document_preserving_types_nulls_and_empty_sections(
    spark, tmp_path, rows
):
    report = outputs.write_report(
        {"things": rows, "nothing": rows.limit(0)}, str(tmp_path), "report"
    ).first()
    assert_same_rows(report.things, rows.collect())
    assert_same_rows(
        outputs.read_report(spark, str(tmp_path), "report").first().things,
        rows.collect(),
    )
    document = read_json_file(tmp_path / "report.json")
    assert document["nothing"] == report.nothing == []
    assert all(list(record) == rows.columns for record in document["things"])
