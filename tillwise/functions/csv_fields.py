"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader applies one header to all files and silently repairs invalid quoting. Each input file
has its own header and malformed lines must be quarantined, so lines are split with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null for a null, empty or incorrectly quoted line."""
    return when(~line.contains('"') & (line != ""), split(line, ",")).when(
        line.contains('"') & line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})")),
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from `split_fields`. Empty fields, quoted or not, become null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
