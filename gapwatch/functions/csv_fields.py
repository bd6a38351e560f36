"""Strict parsing of CSV lines whose last column may contain unquoted commas.

Both inputs end with a schedule column that many writers leave unquoted, so `* * * * 0,1` arrives
as two fields. Spark's CSV reader drops the extra fields and tolerates stray quotes. These
expressions preserve the extra fields and detect malformed lines.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long notes.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
# Lenient field pattern: quotes are significant only if the field starts with one.
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
# Scan long strings from quote to quote using atomic groups, which Java matches in a tight loop.
_IN_QUOTES = r'"(?:(?>[^"]+)|"")*+'
_STRAY_QUOTE = r'(?<=[^,\n])"'
# Match lenient fields up to an unquoted newline, or to the end of input if a quote is unclosed.
_RECORD = rf'(?:(?>[^"\n]+)|{_STRAY_QUOTE}|{_IN_QUOTES}"?+)*+'


class Reading(Enum):
    """How to handle fields beyond the last column."""

    FULL = "full"
    """Merge extra fields into the last column, joined with commas."""

    CUT = "cut"
    """Drop extra fields, as a standard CSV reader does."""


def is_well_formed(line: Column) -> Column:
    """Check that every field either contains no quotes or is fully quoted."""
    return ~line.contains('"') | line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def has_open_quote(record: Column) -> Column:
    """Check whether a record ends inside a quoted field, e.g. when truncated at a line break."""
    return record.contains('"') & record.rlike(
        rf'\A(?:{_ANY_FIELD},)*+"{_QUOTED_TEXT}\z'
    )


def has_extra_fields(record: Column, num_fields: int) -> Column:
    return record.rlike(rf"\A(?:{_ANY_FIELD},){{{num_fields}}}")


def ends_in_quotes(csv_text: Column) -> Column:
    """Like `has_open_quote`, but for text containing multiple records."""
    balanced_pattern = rf'(?:(?>[^"]+)|{_STRAY_QUOTE}|{_IN_QUOTES}")*+'
    return csv_text.contains('"') & csv_text.rlike(rf'\A{balanced_pattern}"')


def has_complete_record(csv_text: Column) -> Column:
    return csv_text.rlike(rf"\A{_RECORD}\n")


def split_first_record(csv_text: Column) -> tuple[Column, Column]:
    """Return the first record, including its newline, and the remaining text."""
    pattern = rf"\A{_RECORD}\n?"
    return F.regexp_extract(csv_text, pattern, 0), F.regexp_replace(
        csv_text, pattern, ""
    )


def split_records(csv_text: Column) -> Column:
    """Split text into possibly multiline records. Blank lines and end of input yield empty ones."""
    return F.regexp_extract_all(csv_text, F.lit(rf"({_RECORD})\n?"), 1)


def split_line(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the line is malformed."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed(line), quote_aware_fields
    )


def field_value(fields: Column, position: int) -> Column:
    """Return the unquoted field at a zero-based position, or null if it is empty or missing."""
    return unquoted(F.get(fields, position))


def last_column(fields: Column, position: int, reading: Reading) -> Column:
    """Return the value of the last column, which starts at the given zero-based position."""
    if reading is Reading.CUT:
        return field_value(fields, position)
    num_fields = F.array_size(fields)
    joined = _unquote_fields(
        F.array_join(F.slice(fields, position + 1, num_fields), ",")
    )
    return F.when(num_fields > position + 1, joined).otherwise(
        field_value(fields, position)
    )


def record_tail(record: Column, position: int) -> Column:
    """Return the rest of a possibly multiline record, starting at a zero-based field position."""
    pattern = (
        rf'(?s)\A[\r\n]*+(?:(?:"{_QUOTED_TEXT}")?+[^,]*+,){{{position}}}(.*?)\r?\n?\z'
    )
    return _unquote_fields(F.regexp_extract(record, pattern, 1))


def unquoted(field: Column) -> Column:
    """Strip a well-formed field's outer quotes and unescape inner ones. Return null if empty."""
    return _decode_field(field, F.substring(field, 2, F.length(field) - 2))


def _unquote_fields(fields: Column) -> Column:
    """Like `unquoted`, but for a string of comma-separated fields."""
    return _decode_field(fields, F.regexp_replace(fields, f'"({_QUOTED_TEXT})"', "$1"))


def _decode_field(raw_field: Column, inner_text: Column) -> Column:
    return (
        F.when(raw_field.isin("", '""'), None)
        .when(raw_field.contains('"'), F.replace(inner_text, F.lit('""'), F.lit('"')))
        .otherwise(raw_field)
    )
