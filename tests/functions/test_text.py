"""Tests for text and CSV parsing. All malformed values are synthetic."""

import sys
from datetime import datetime

from pyspark.sql.functions import col, transform

from tests.support import table
from tillwise.functions.csv_fields import field_value, split_fields
from tillwise.functions.text import (
    WHITE_SPACE,
    parse_number,
    parse_timestamp,
    parse_whole_number,
    respell_number,
    strip,
)


def assert_maps(spark, column_fn, expected):
    df = table(spark, ({"text": text} for text in expected)).repartition(1)
    assert dict(df.select("text", column_fn(col("text"))).collect()) == expected


def test_whitespace_matches_unicode_property():
    information_separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == {c for c in map(chr, range(sys.maxunicode)) if c.isspace()}
        - information_separators
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    trimmed = ["", "a", "~a", "a  b", "à", "海岚", "\N{ZERO WIDTH SPACE}a", "\0a"]
    padded = [
        left + text + right
        for text in trimmed
        for ws in WHITE_SPACE
        for left, right in [(ws, ""), ("", ws * 2)]
    ]
    assert_maps(
        spark,
        strip,
        {text: text.strip(WHITE_SPACE) for text in trimmed + padded} | {None: None},
    )


def test_numeric_ids_are_normalised(spark):
    normalised = dict.fromkeys(
        ["731", "0731.0", "731.7", "7.31E2", "+731.", "73100e-2", "731E+00"], "731"
    )
    normalised |= dict.fromkeys(
        ["0", "-0.5", "0." + "9" * 40, "1e-999999999", "0e999999999999"], "0"
    )
    normalised |= {
        "-12.9": "-12",
        "0999999999999999.99": "999999999999999",
        "01." + "9" * 60: "1",
    }
    unchanged = [
        "TR-7",
        "1e15",
        "1000000000000000",
        "1e999999999",
        ".5",
        "1 2",
        "1d",
        "0x1F",
        "Infinity",
        "١٢",
        "1e",
    ]
    assert_maps(spark, respell_number, normalised | {text: text for text in unchanged})


def test_numbers_are_parsed_strictly(spark):
    invalid = ["£2.95", "1,200", "NaN", "Infinity", "1e999", ".5", "1f", "", "--1"]
    assert_maps(
        spark,
        parse_number,
        {"2.95": 2.95, "+3.": 3.0, "-1E-2": -0.01} | dict.fromkeys(invalid),
    )


def test_parse_whole_number_accepts_only_integers(spark):
    valid = {
        "12": 12,
        "12.000": 12,
        "-1.2e1": -12,
        "0.0": 0,
        "999999999999999": 10**15 - 1,
        "1200e-2": 12,
    }
    invalid = ["dozen", "1.5", "1e15", "1e-999", "1.0000000000000000001", "1e400"]
    assert_maps(spark, parse_whole_number, valid | dict.fromkeys(invalid))


def test_parse_timestamp_accepts_only_valid_timestamps(spark):
    valid = {
        "2012-02-29": datetime(2012, 2, 29),
        "2011-12-01T08:05:59": datetime(2011, 12, 1, 8, 5, 59),
    }
    invalid = [
        "2011-02-29",
        "2011-12-01 24:00:00",
        "2011-12-01 08:05:60",
        "2011-12-01 08:05",
        "2011-1-1",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        parse_timestamp,
        valid | dict.fromkeys([*invalid, "2011-12-01 08:05:00Z", "now"]),
    )


def test_csv_splitting_follows_rfc_4180(spark):
    expected = {
        "a,b": ["a", "b"],
        ",": [None, None],
        ' a ,"",\\': [" a ", None, "\\"],
        '"a,b","say ""hi""",': ["a,b", 'say "hi"', None],
        '""""': ['"'],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        '"a",' * 20_000: ["a"] * 20_000 + [None],
    }
    malformed = ["", None, '"open', 'a"b', '"a"b', ' "a"', '"a" ']
    assert_maps(
        spark,
        lambda line: transform(split_fields(line), field_value),
        expected | dict.fromkeys(malformed),
    )
