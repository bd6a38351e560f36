"""Tests for parsing timestamps, CSV lines, JSON and notes. All malformed input is synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from itertools import combinations, product
from random import Random

from pyspark.sql import functions as F

from gapwatch.functions import csv_fields, documents, messages, times
from gapwatch.functions.csv_fields import Reading
from gapwatch.functions.text import (
    normalise_table_name,
    normalise_note,
    note_outline,
    schema_of,
)
from tests import awkward, brute_force
from tests.builders import evaluated, text


def assert_evaluates(spark, expression, cases):
    assert (
        dict(zip(cases, evaluated(spark, expression, list(cases)), strict=True))
        == cases
    )


def test_parse_check_time_requires_exact_format(spark):
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00": datetime.min,
        "2023-02-29 00:00:00": None,
        "\uff12024-03-25 07:50:00": None,
        **dict.fromkeys(awkward.INVALID_TIMESTAMPS),
    }
    assert_evaluates(spark, times.parse_check_time(text()), cases)


def test_parse_check_time_matches_brute_force_on_two_character_mutations(spark):
    valid_ts = "0010-03-21 07:50:01"
    mutations = {
        f"{valid_ts[:i]}{char_i}{valid_ts[i + 1 : j]}{char_j}{valid_ts[j + 1 :]}"
        for i, j in combinations(range(len(valid_ts)), 2)
        for char_i, char_j in product([*"019 \t\0-+:.TZé", ""], repeat=2)
    }
    cases = {mutation: brute_force.check_time(mutation) for mutation in mutations}
    assert_evaluates(spark, times.parse_check_time(text()), cases)


def test_parse_export_time_handles_twelve_hour_clock(spark):
    cases = {
        "28-NOV-23 02.39.39.685463 PM": datetime(2023, 11, 28, 14, 39, 39, 685463),
        "01-jan-99 12.00.00.000001 am": datetime(2099, 1, 1, 0, 0, 0, 1),
        "01-Jan-00 12.00.00.000000 Pm": datetime(2000, 1, 1, 12),
        "2023-11-28 14:39:39": datetime(2023, 11, 28, 14, 39, 39),
        "31-NOV-23 02.39.39.685463 PM": None,
        "28-NOV-23 00.39.39.685463 AM": None,
        "28-NOV-23 02.60.39.685463 AM": None,
        "28-NOV-23 02.39.39.685 PM": None,
        "28-N0V-23 02.39.39.685463 PM": None,
    }
    assert_evaluates(spark, times.parse_export_time(text()), cases)


def test_csv_fields_round_trip(spark):
    rng = Random(3)

    def generate_field() -> str:
        return "".join(rng.choices('a ,"\\é', k=rng.randint(0, 5)))

    def to_csv_line(row: list[str]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
        return buffer.getvalue()

    rows = [[generate_field() for _ in range(rng.randint(2, 6))] for _ in range(1000)]
    rows.append(['", ' * 30_000, "after a very long note"])
    parsed_fields = F.transform(csv_fields.split_line(text()), csv_fields.unquoted)
    expected = [[field or None for field in row] for row in rows]
    assert (
        evaluated(spark, parsed_fields, [to_csv_line(row) for row in rows]) == expected
    )


def test_split_line_returns_null_for_malformed_quotes(spark):
    assert_evaluates(
        spark, csv_fields.split_line(text()), dict.fromkeys(awkward.MALFORMED_LINES)
    )


def test_last_column_merges_or_drops_extra_fields(spark):
    fields = csv_fields.split_line(text())
    last_column_per_mode = F.array(
        *(csv_fields.last_column(fields, 1, mode) for mode in Reading)
    )
    cases = {
        "T,* * * * 0,1": ["* * * * 0,1", "* * * * 0"],
        'T,"* * * * 0,1"': ["* * * * 0,1", "* * * * 0,1"],
        'T,"a""b","",c,': ['a"b,,c,', 'a"b'],
        "T,,": [",", None],
        'T,""': [None, None],
        "T": [None, None],
    }
    assert_evaluates(spark, last_column_per_mode, cases)


def test_document_must_be_single_json_object_with_valid_types(spark):
    valid_docs = [
        "{}",
        ' {"status": null}\n',
        '{"no_data_tables": [], "x": [1, {}], "seal": 1}',
    ]
    invalid_docs = [
        *(
            "",
            "null",
            "[{}]",
            "{},{}",
            "{} x",
            "{}]",
            '{},{"seal": 1}]',
            '{"status": "OK",}',
        ),
        *('{"x": NaN}', '{"status": "a\nb"}', "{status: 1}", '{"x": 01}', "{} // done"),
        *('{"status": {}}', '{"no_data_tables": ["a", 1]}', '{"no_data_tables": "[]"}'),
    ]
    cases = dict.fromkeys(valid_docs, True) | dict.fromkeys(invalid_docs, False)
    assert_evaluates(
        spark, documents.has_valid_types(documents.parse_object(text())), cases
    )


def test_note_patterns_ignore_numbers_case_spacing_and_unicode_form(spark):
    cases = {
        " Got  17 ROWS\tof 2024\nsecond line": "got # rows of #",
        "Thie\u0302\u0301u DỮ liệu": "thiếu dỮ liệu",
        "\nonly a second line": "",
        None: "",
    }
    assert_evaluates(spark, normalise_note(note_outline(text())), cases)


def test_extracts_schema_and_normalises_table_name(spark):
    assert_evaluates(
        spark, schema_of(text()), {"A.B.C": "A", "NODOT": "NODOT", ".T": ""}
    )
    assert_evaluates(spark, normalise_table_name(text()), {"\v a.đơn\t": "A.đơN"})


def test_escapes_html(spark):
    assert_evaluates(
        spark, messages.escaped_html(text()), {"<b>&lt;": "&lt;b&gt;&amp;lt;"}
    )
