"""Strict parsing of the JSON result documents that alert jobs write for the notifier."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapwatch.functions.messages import NO_CHECKS_MARKER

TEXT_KEYS = ("status", "message", "timestamp")
LIST_KEYS = ("no_data_tables", "error_data_tables")

# Variants preserve the JSON type, whereas a string field would accept a number or an object.
_MEMBERS = ", ".join(f"`{key}` variant" for key in TEXT_KEYS + LIST_KEYS)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(body: Column) -> Column:
    """Parse the known fields as variants. Return null unless `body` is exactly one JSON object.

    `from_json` stops after the first value and ignores trailing content. To detect it, the body is
    wrapped in an array whose second element is a sentinel (`seal`) containing the body's hash. The
    parser reaches the sentinel only if nothing else follows the object.
    """
    body_hash = F.xxhash64(body)
    wrapped = F.concat(
        F.lit("["), body, F.lit(',{"seal":'), body_hash.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{_MEMBERS}, seal variant>>", _STRICT_JSON
    )

    def unwrap_if_valid(elements: Column) -> Column:
        sentinel_matches = F.get(elements, 1)["seal"].try_cast("bigint") == body_hash
        return F.when(sentinel_matches, F.get(elements, 0))

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def has_valid_types(parsed: Column) -> Column:
    """Check the types of a parsed object's string and string array fields. Never returns null."""
    string_checks = (
        _json_type(parsed[key]).isin("VOID", "STRING") for key in TEXT_KEYS
    )
    array_checks = (_is_string_array(parsed[key]) for key in LIST_KEYS)
    return reduce(and_, (*string_checks, *array_checks), parsed.isNotNull())


def as_text(variant: Column) -> Column:
    return variant.try_cast("string")


def as_list(variant: Column) -> Column:
    """Cast a variant to a string array, defaulting to an empty array if null or missing."""
    return F.coalesce(variant.try_cast("array<string>"), F.array())


def report_date(message: Column, written_at: Column) -> Column:
    """Return the first date in `message` as a string, falling back to the date of `written_at`."""
    message_date = F.regexp_substr(message, F.lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    return F.coalesce(message_date, written_at.cast("date").cast("string"))


def is_no_checks_marker(no_data_tables: Column) -> Column:
    """Check whether the array contains only the placeholder entry for a day with no checks."""
    return (F.size(no_data_tables) == 1) & F.get(no_data_tables, 0).contains(
        NO_CHECKS_MARKER
    )


def _json_type(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant), F.lit("VOID"))


def _is_string_array(variant: Column) -> Column:
    is_valid_type = _json_type(variant).isin("VOID", "ARRAY<VOID>", "ARRAY<STRING>")
    return is_valid_type & F.forall(
        as_list(variant), lambda element: element.isNotNull()
    )
