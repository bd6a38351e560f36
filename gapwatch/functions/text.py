"""String expressions for table names and free-text notes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def trim_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def schema_of(table_name: Column | str) -> Column:
    """Return the schema name before the first dot, or the whole name if it is unqualified."""
    return F.substring_index(table_name, ".", 1)


def normalise_table_name(table_name: Column | str) -> Column:
    """Trim and ASCII-uppercase a name, as manually maintained lists vary in padding and case."""
    return F.translate(trim_whitespace(table_name), ascii_lowercase, ascii_uppercase)


def note_outline(note: Column | str) -> Column:
    """Return a note's first line with numbers masked as `#`, or an empty string for a null note.

    Masked notes have low cardinality, so grouping by this value leaves few rows for
    `normalise_note` to process.
    """
    first_line = F.substring_index(F.coalesce(note, F.lit("")), "\n", 1)
    return mask_numbers(first_line)


def mask_numbers(text: Column | str) -> Column:
    return F.regexp_replace(text, "[0-9]+", "#")


def normalise_note(text: Column | str) -> Column:
    """Normalise non-null text to Unicode NFC, lowercase A-Z, and collapse and trim whitespace."""
    # Spark has no Unicode normalisation function, but its bundled ICU keeps this step in the JVM.
    nfc_text = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    lowercased = F.translate(nfc_text, ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"\s+", " "))
