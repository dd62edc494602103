import gzip

from tests.support import assert_same_rows, collect_column
from tillwise.functions.literals import local_table
from tillwise.operators.extracts import parse_extracts
from tillwise.sources.archive import land_files, restore_line_numbers
from tillwise.sources.deliveries import read_files
from tillwise.sources.tables import SCHEMAS

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"


def test_preserves_line_numbers_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    texts = [f"line {line_no}" * (line_no % 3) for line_no in range(1, 3_001)]
    (tmp_path / "12.csv").write_bytes("\r\n".join([*texts, ""]).encode())
    (tmp_path / "_notes.txt").write_text("not a delivery")
    lines_df = read_files(session, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 10
    assert sorted(lines_df.collect()) == [
        (12, line_no, text) for line_no, text in enumerate(texts, 1)
    ]


def test_unnumbered_files_get_distinct_ids(spark, tmp_path):
    for name in ("north.csv", "south.csv"):
        (tmp_path / name).write_text("header\nline")
    assert (
        read_files(spark, str(tmp_path)).select("file_id", "line_no").distinct().count()
        == 4
    )


def test_landing_splits_large_file_into_parts_with_headers(spark, tmp_path):
    archived_rows = [(7, 10 + 3 * i, f"text {i}") for i in range(40)]
    line_mapping = land_files(
        local_table(spark, archived_rows, SCHEMAS["extract_lines"]),
        str(tmp_path),
        lines_per_part=50,
    )
    parts = list(tmp_path.glob("*.csv"))
    assert len(parts) == 3 and all(
        part.read_text().startswith("text 0\n") for part in parts
    )
    restored_df = restore_line_numbers(read_files(spark, str(tmp_path)), line_mapping)
    assert_same_rows(restored_df.distinct().collect(), archived_rows)


def test_landing_preserves_carriage_returns_and_byte_order_marks(spark, tmp_path):
    # Synthetic lines with stray control characters.
    archived_rows = [
        (1, 1, "\ufeffheader"),
        (1, 2, "in\rside"),
        (1, 3, "at the end\r"),
        (1, 4, ""),
    ]
    land_files(
        local_table(spark, archived_rows, SCHEMAS["extract_lines"]), str(tmp_path)
    )
    assert sorted(read_files(spark, str(tmp_path)).collect()) == archived_rows


def test_files_with_same_numeric_suffix_use_their_own_headers(spark, tmp_path):
    reordered_header = (
        "Invoice,StockCode,Description,Customer ID,InvoiceDate,Price,Quantity,Country"
    )
    (tmp_path / "north-20111201.csv").write_text(
        f"{HEADER}\n1,MUG,,3,2011-12-01,1,555,X\n"
    )
    (tmp_path / "south-20111201.csv").write_text(
        f"{reordered_header}\n2,MUG,,777,2011-12-01,1,2,X\n"
    )
    (tmp_path / "east-20111202.csv").write_text(
        f"{HEADER}\n3,MUG,,4,2011-12-02,1,999,X\n"
    )
    typed_df = parse_extracts(read_files(spark, str(tmp_path))).typed
    assert sorted(typed_df.select("customer_id", "quantity").collect()) == [
        ("555", 3),
        ("777", 2),
        ("999", 4),
    ]
    assert collect_column(typed_df, "customer_id", "file_id")[-1] == "999"


def test_reads_inbox_files_regardless_of_extension(spark, tmp_path):
    (tmp_path / "1.CSV").write_text(f"{HEADER}\n1,MUG,,1,2011-12-01,1,1,X\n")
    (tmp_path / "1.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n2,MUG,,2,2011-12-01,1,1,X\n".encode())
    )
    (tmp_path / "notes.txt").write_text("not a delivery")
    typed_df, quarantined_df = parse_extracts(read_files(spark, str(tmp_path)))
    assert collect_column(typed_df, "quantity", "quantity") == [1, 2]
    assert collect_column(quarantined_df, "line_text", "line_no") == ["not a delivery"]


def test_quarantines_multiline_record_intact_from_archive_and_landed_files(
    spark, tmp_path
):
    # Synthetic malformed record.
    malformed_record = '1,MUG,"TWO\nLINES + 5%",1,2011-12-01,1,1,X'
    archived_df = local_table(
        spark, [(1, 1, HEADER), (1, 2, malformed_record)], SCHEMAS["extract_lines"]
    )
    land_files(archived_df, str(tmp_path))
    for lines_df in (archived_df, read_files(spark, str(tmp_path))):
        typed_df, quarantined_df = parse_extracts(lines_df)
        assert typed_df.isEmpty() and quarantined_df.collect() == [
            (1, 2, malformed_record, "line break in the record")
        ]
