import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import collect_column, make_raw_lines
from tillwise.settings import SheetSettings
from tillwise.sources.deliveries import scan_files
from tillwise.sources.outputs import MissingTableError
from tillwise.sources.sheets import export_sheets, load_sheets, read_sheets
from tillwise.sources.tables import MissingColumnsError

FIRST, SECOND = SheetSettings().names
HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
)


def test_csv_sheets_are_tagged_and_use_per_sheet_date_formats(spark, tmp_path):
    # The unparseable quantity and date are synthetic.
    (tmp_path / f"{SECOND}.csv").write_text(
        HEADER + "3,C,,dozen,never,2,,X\n4,D,,1,3/4/2011 7:45,NaN,,X\n"
    )
    (tmp_path / f"{FIRST}.csv").write_text(
        HEADER + ' 1,A,"A, B",6,2010-01-05 08:00,2.5,7.0,X\n2,B,,1,,1,,X\n'
    )
    lines_df, _ = read_sheets(
        spark, str(tmp_path), SheetSettings(date_formats={SECOND: "M/d/yyyy H:mm"})
    )
    first, second, third, fourth = lines_df.orderBy("line_id").collect()
    assert first == (
        1,
        FIRST,
        " 1",
        "A",
        "A, B",
        6,
        datetime(2010, 1, 5, 8),
        2.5,
        "7.0",
        "X",
    )
    assert second.invoice == "2"
    assert third == (3, SECOND, "3", "C", None, None, None, 2.0, None, "X")
    assert fourth.invoicedate == datetime(2011, 3, 4, 7, 45) and math.isnan(
        fourth.price
    )


def test_large_sheet_is_partitioned_and_unclosed_quote_quarantines_one_line(
    spark, tmp_path
):
    session = spark.newSession()
    sheet_dir = tmp_path / f"{FIRST}.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    csv_lines = [f"{n},MUG,,1,2010-01-05,1,1,X\n" for n in range(1, 2_001)]
    # Deliberately malformed: the quote is never closed.
    csv_lines[9] = '10,MUG,"OPEN,1,2010-01-05,1,1,X\n'
    sheet_dir.mkdir()
    (sheet_dir / "part-0.csv").write_text(HEADER + "".join(csv_lines[:3]))
    (sheet_dir / "part-1.csv").write_text(HEADER + "".join(csv_lines[3:]))
    assert scan_files(session.read, str(sheet_dir)).rdd.getNumPartitions() > 10
    lines_df, quarantined_df = read_sheets(
        session, str(tmp_path), SheetSettings(names=(FIRST,))
    )
    assert sorted(lines_df.select("line_id", "invoice").collect()) == [
        (n, str(n)) for n in range(1, 2_001) if n != 10
    ]
    assert quarantined_df.collect() == [
        (10, FIRST, "part-1.csv", 8, csv_lines[9].strip(), "bad quoting")
    ]


def test_multiline_mode_reads_embedded_newlines_and_fails_on_bad_quoting(
    spark, tmp_path
):
    settings = SheetSettings(names=(FIRST,), multi_line=True)
    sheet_path = tmp_path / f"{FIRST}.csv"
    sheet_path.write_text(
        HEADER + '1,A,"TWO\nLINES",6,2010-01-05 08:00:00,2.5,7.0,X\n2,B,,1,,1,,X\n'
    )
    assert collect_column(
        read_sheets(spark, str(tmp_path), settings).lines, "description", "line_id"
    ) == ["TWO\nLINES", None]
    sheet_path.write_text(
        HEADER + '1,A,"OPEN,6,2010-01-05 08:00:00,2.5,7.0,X\n2,B,,1,,1,,X\n'
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_sheets(spark, str(tmp_path), settings)


def test_parquet_sheets_without_ids_are_numbered_in_file_name_order(spark, tmp_path):
    (tmp_path / FIRST).mkdir()
    arrow_table = (
        make_raw_lines(spark, *({"quantity": n} for n in range(1, 301)))
        .drop("line_id", "sheet_source")
        .toArrow()
    )
    pq.write_table(arrow_table[:2], tmp_path / FIRST / "a.parquet")
    pq.write_table(arrow_table[2:], tmp_path / FIRST / "b.parquet")
    lines_df, _ = read_sheets(spark, str(tmp_path), SheetSettings(names=(FIRST,)))
    assert sorted(lines_df.select("line_id", "quantity").collect()) == [
        (n, n) for n in range(1, 301)
    ]


def test_missing_sheet_warns_and_cache_hit_skips_source_read(spark, tmp_path):
    export_sheets(
        make_raw_lines(spark, {}, {"sheet_source": "Notes"}), f"{tmp_path}/sheets"
    )
    with pytest.warns(UserWarning, match=SECOND):
        assert collect_column(
            load_sheets(spark, f"{tmp_path}/sheets", str(tmp_path)),
            "line_id",
            "line_id",
        ) == [1]
    assert collect_column(
        load_sheets(spark, f"{tmp_path}/nowhere", str(tmp_path)), "line_id", "line_id"
    ) == [1]
    with pytest.warns(UserWarning), pytest.raises(MissingTableError):
        load_sheets(spark, f"{tmp_path}/nowhere", str(tmp_path), use_cache=False)


def test_user_provided_table_is_not_treated_as_incomplete_cache(spark, tmp_path):
    (tmp_path / "invoice_lines.parquet").write_text("the user's own file")
    with pytest.raises(FileExistsError):
        load_sheets(spark, f"{tmp_path}/sheets", str(tmp_path))


def test_rejects_sheet_missing_required_column(spark, tmp_path):
    export_sheets(make_raw_lines(spark, {}).drop("price"), f"{tmp_path}/sheets")
    with pytest.raises(MissingColumnsError, match="unit_price"):
        read_sheets(spark, f"{tmp_path}/sheets")
