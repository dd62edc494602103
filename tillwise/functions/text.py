"""Lenient parsing of manually entered text. Unparseable values become null instead of raising.

These expressions run on every raw line and are deliberately short: the JVM does not JIT-compile
generated methods above 8,000 bytes, which would make the whole scan several times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    replace,
    substring,
    substring_index,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

from tillwise.functions.numeric import finite_or_null

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Spreadsheets represent integers of up to 15 digits exactly.
WHOLE_NUMBER_LIMIT = 1e15

_NUMBER_PATTERN = r"^[+-]?[0-9]++(?:[.][0-9]*+)?(?:[eE][+-]?[0-9]++)?\z"
_PLAIN_NUMBER_PATTERN = r"^[1-9][0-9]{0,14}+(?:[.][0-9]*+)?\z"
_NONZERO_PATTERN = r"^[+-]?[0.]*+[1-9]"
_OVER_15_DIGITS_PATTERN = _NONZERO_PATTERN + r"(?:[.]?[0-9]){14}[0.]*+[1-9]"
_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # Fast path: trimming a character set costs six times as much as checking that both ends are visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = (least(text, last_byte) >= "!") & (greatest(text, last_byte) <= "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer of up to 15 digits (`12`, `12.0`, `1.2e1`) as a bigint."""
    number = text.try_cast("double")
    loses_precision = text.rlike(_OVER_15_DIGITS_PATTERN) | (
        (number == 0) & text.rlike(_NONZERO_PATTERN)
    )
    is_integer = (
        (F.abs(number) < WHOLE_NUMBER_LIMIT) & (number % 1 == 0) & ~loses_precision
    )
    return when(text.rlike(_NUMBER_PATTERN) & is_integer, number.try_cast("bigint"))


def parse_timestamp(text: Column, seconds_optional: bool = False) -> Column:
    """Parse a valid `yyyy-MM-dd` date, optionally followed by ` HH:mm:ss` or `THH:mm:ss`, as `timestamp_ntz`."""
    time_pattern = "[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})" + (
        "?" if seconds_optional else ""
    )
    return when(
        text.rlike(rf"{_DATE_PATTERN}(?:{time_pattern})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_timestamp_as(text: Column, pattern: str) -> Column:
    """Parse text as `timestamp_ntz` using a Spark datetime pattern."""
    # Only the timezone-aware parser can return null on failure. UTC avoids daylight saving gaps.
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return timestamp_add(
        "microsecond",
        unix_micros(utc_timestamp),
        lit("1970-01-01").cast("timestamp_ntz"),
    )


def respell_number(text: Column) -> Column:
    """Normalise a numeric ID exported from a spreadsheet: `0731.7` and `7.31E2` both become `731`.

    Non-numeric text and numbers of more than 15 digits are left unchanged.
    """
    # The cast rounds to 23 decimal places. Break up long runs of nines so the carry cannot reach the integer part.
    unrounded = replace(text, lit("9" * 20), lit("9" * 19 + "0")).try_cast(
        "decimal(38,23)"
    )
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), substring_index(text, ".", 1))
        .when(~text.rlike(_NUMBER_PATTERN) | (magnitude > WHOLE_NUMBER_LIMIT), text)
        .when(magnitude < 1, "0")
        .otherwise(coalesce(unrounded.cast("bigint").cast("string"), text))
    )
