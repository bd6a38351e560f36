"""Text column expressions and helpers to avoid name collisions with temporary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regexes treat only space, tab, LF, VT, FF and CR as whitespace.
WORD_PATTERN = r"\S+"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split a text column on whitespace, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def pack_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `temp_cols`."""
    return df.select(F.struct("*").alias("row"), *alias_columns(**temp_cols))


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the `row` struct and append `result_cols`, which replace fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
