"""Small input datasets with a high proportion of edge cases.

All data is synthetic, including the corrupted lines and documents. Values are sampled from short
lists so that ties and duplicates are common.
"""

from __future__ import annotations

import json
from calendar import SATURDAY
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from gapwatch.sources import datasets

HOT_TABLE = "LIVE.SCAN"
PLAIN_TABLES = [f"{schema}.T{i}" for schema in ("SALES", "HR") for i in range(7)]
# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
EDGE_CASE_TABLES = [
    *(
        "NODOT",
        "",
        " ",
        ".LEAD",
        "SALES.A.B",
        "SALES.T1 ",
        "\tsales.t2",
        'HR.<b>&"x",y',
    ),
    *("KHO.Đơn_hàng", "KHO.\U0001f4e6", "KHO.\uffe5"),
]
EDGE_CASE_STATUSES = ["WARNING", "ABORTED", "no_data", "HAS_DATA ", "", None]
NOTES = [
    *(
        None,
        "",
        "ok",
        "0 rows",
        "17  Rows\tlate",
        'said "no", twice',
        "C:\\in\\",
        "first\nsecond",
    ),
    *("Thiếu dữ liệu", "Thie\u0302\u0301u dữ liệu", "ÉTÉ 42", " "),
]
SCHEDULES = [
    *(None, None, None, "* * * * 0,1", "* * * * 1,0", "* * * * 0-1", "* * * * 2,3,4,5"),
    *(
        "* 0-7 * * *",
        "50-59 7 * * *",
        "* * 1-10,24 3,12 *",
        "* * * * *",
        " *\t*  * * 06 ",
    ),
    *(
        "",
        " ",
        "* * * *",
        "* * * * * *",
        "*/5 * * * *",
        "* * * * 6-0",
        "* * * * *,1",
        "* * * * 7",
    ),
    *("* * * * 1,,2,", "* * * * 1,0-1-2", "0-99 0-99 0-99 0-99 0-99999999999999999999"),
    *("* * 0 * *", "* * * * \u0661"),
]
# 02:30 doesn't exist on 2024-03-10 in the tests' time zone (DST gap).
CLOCK_TIMES = [
    "00:00:00",
    "02:30:00",
    "07:50:00",
    "08:00:00",
    "08:10:01",
    "12:00:00",
    "23:59:59",
]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "2024-03-25",
        "2024-03-25T07:50:00",
        " 2024-03-25 07:50:00",
        "2024-3-25 7:50:00",
    ),
    *(
        "2024-02-30 07:50:00",
        "2024-03-25 24:00:00",
        "2024-03-25 07:50:60",
        "2024-03-25 07:50:0Z",
    ),
    *(
        "2024-03-25 07:50:00\n",
        "2024-03-25 07:50:00.5",
        "0000-01-01 00:00:00",
        "yesterday",
    ),
]
EXTREME_TIMESTAMPS = [
    "1582-10-10 10:00:00",
    "1969-12-31 23:59:59",
    "9999-12-30 23:59:59",
]
MALFORMED_LINES = [
    '"unclosed,NO_DATA',
    'in"side,NO_DATA',
    '"a"b,c',
    ' "padded",x',
    'a,b,c,d,"e""',
]

LOG_HEADER = "TBL_NAME,STATUS,CHECK_DATE,NOTE,DATA_NON_EXISTS_TIME"
WATCH_LIST_HEADER = "full_tbl_schema_name,data_non_exists_time"

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<int>": pa.list_(pa.int32()),
    "timestamp_ntz": pa.timestamp("us"),
}


def days(start_date: str, count: int, step: int = 1) -> list[date]:
    return [
        date.fromisoformat(start_date) + timedelta(days=step * n) for n in range(count)
    ]


SATURDAYS = days("2024-01-06", 9, step=7)
MASS_FAILURE_DAY = SATURDAYS[-1]
LOG_DAYS = [
    *days("2023-11-30", 5),
    *SATURDAYS,
    *days("2024-03-09", 3),
    *days("2024-03-20", 6),
    date(2024, 3, 27),
]


def write_datasets(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    log = log_rows(rng, LOG_DAYS)
    tables = {
        datasets.CHECK_LOG: log,
        datasets.WATCH_LIST: list_rows(rng),
        datasets.CHECK_LOG_LINES: _generate_log_lines(rng, log),
        datasets.WATCH_LIST_LINES: _generate_watch_list_lines(rng),
        datasets.CHECK_EXPORT: _generate_export_rows(rng, log),
        datasets.RESULT_DOCUMENTS: _generate_documents(rng),
    }
    for dataset, rows in tables.items():
        write_parquet(Path(dataset.path(str(output_dir))), dataset.schema, rows)
    for name, (schema, rows) in _generate_warehouse_tables(rng).items():
        write_parquet(output_dir / f"{name}.parquet", schema, rows)


def write_parquet(path: Path, schema: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(schema, rows), path)


def to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in fields
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def log_rows(rng: Random, log_days: list[date]) -> list[tuple]:
    """Generate shuffled checks, skewed so a third belong to one table, plus some invalid rows."""

    def make_row(name: str | None, timestamp: str | None, status: str | None) -> tuple:
        return name, status, timestamp, rng.choice(NOTES), rng.choice(SCHEDULES)

    def sample_status() -> str | None:
        return rng.choice(
            ["HAS_DATA", "NO_DATA", "ERROR_DATA"] * 5 + EDGE_CASE_STATUSES
        )

    def get_baseline_status(name: str, day: date) -> str:
        is_correlated_failure = name.endswith(("T5", "T6")) and day.day % 4 == 0
        if is_correlated_failure or day == MASS_FAILURE_DAY:
            return "ERROR_DATA"
        return (
            "NO_DATA" if name == "HR.T0" and day.weekday() == SATURDAY else "HAS_DATA"
        )

    rows = []
    for day in log_days:
        for name in PLAIN_TABLES:
            clock_time = "23:00:00" if day == log_days[-2] else "07:50:00"
            rows.append(
                make_row(name, f"{day} {clock_time}", get_baseline_status(name, day))
            )
        flaky_tables = PLAIN_TABLES[1:4] + EDGE_CASE_TABLES + [None]
        for name in rng.choices(flaky_tables, k=24) + [HOT_TABLE] * 20:
            rows.append(
                make_row(name, f"{day} {rng.choice(CLOCK_TIMES)}", sample_status())
            )
    rows += [
        make_row(rng.choice(PLAIN_TABLES), ts, "NO_DATA") for ts in INVALID_TIMESTAMPS
    ]
    rows += [make_row("SALES.T3", ts, "NO_DATA") for ts in EXTREME_TIMESTAMPS]
    rows += [make_row("UNLISTED.T", "2024-03-13 07:50:00", "NO_DATA")]
    rows += [make_row("HR.T1", "2024-03-14 07:50:00", "HAS_DATA")]
    rows += [make_row("HR.T1", "2024-03-15 07:50:00", None)]
    rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def list_rows(rng: Random) -> list[tuple]:
    """Generate watch-list rows for most tables.

    Includes tables with multiple schedules, duplicate rows, and tables that are never checked.
    """
    watched_tables = (
        PLAIN_TABLES + EDGE_CASE_TABLES[:5] + EDGE_CASE_TABLES[7:] + [HOT_TABLE, None]
    )
    rows = [(name, rng.choice(SCHEDULES)) for name in watched_tables if name != "HR.T2"]
    rows += [(rng.choice(watched_tables), rng.choice(SCHEDULES)) for _ in range(10)]
    rows += [(f"NEVER.T{n}", schedule) for n, schedule in enumerate(SCHEDULES)]
    rows += [("HR.T2", "* * * * 6"), ("SALES.T2", "* * * * 0,1"), (HOT_TABLE, None)]
    return rows + rng.sample(rows, 5)


def _format_csv_line(rng: Random, row: tuple) -> str:
    """Format a row as CSV, quoting the last column whole, per comma-separated part, or not at all."""

    def format_field(value: str | None) -> str:
        text = (value or "").replace("\n", " ")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    *leading_values, last_value = row
    parts = [last_value] if rng.random() < 0.3 else (last_value or "").split(",")
    return ",".join(map(format_field, [*leading_values, *parts]))


def _generate_file_lines(
    rng: Random, file_stem: str, day: date, header: str, rows: list[tuple]
) -> list[tuple]:
    lines = [_format_csv_line(rng, row) for row in rows]
    if rows:
        lines += [*MALFORMED_LINES, "", header, "SHORT.LINE", ",", '""']
    shuffled = [header, *rng.sample(lines, len(lines))]
    return [
        (f"{day}/{file_stem}.csv", day, line_no, line)
        for line_no, line in enumerate(shuffled, 1)
    ]


def _generate_log_lines(rng: Random, log: list[tuple]) -> list[tuple]:
    lines = _generate_file_lines(rng, "header-only", date(2024, 3, 29), LOG_HEADER, [])
    for day in (
        date(2024, 3, 25),
        date(2024, 3, 26),
        date(2024, 3, 28),
        date(2024, 4, 1),
    ):
        late_rows = [
            row for row in log_rows(rng, LOG_DAYS[-4:-1]) if rng.random() < 0.2
        ]
        rows = log_rows(rng, [day, day]) + late_rows + rng.sample(log, 10)
        lines += _generate_file_lines(rng, "a", day, LOG_HEADER, rows[::2])
        lines += _generate_file_lines(rng, "b", day, LOG_HEADER, rows[1::2])
    redelivered_lines = [line for line in lines if line[0] == "2024-03-26/a.csv"]
    return lines + [
        ("again.csv", date(2024, 3, 27), *line[2:]) for line in redelivered_lines
    ]


def _generate_watch_list_lines(rng: Random) -> list[tuple]:
    base_rows = list_rows(rng)
    lines = _generate_file_lines(rng, "empty", date(2024, 1, 20), WATCH_LIST_HEADER, [])
    for day in (
        date(2023, 12, 2),
        date(2024, 1, 28),
        date(2024, 3, 10),
        date(2024, 3, 26),
    ):
        rows = [row for row in base_rows if rng.random() < 0.8] + list_rows(rng)[::6]
        lines += _generate_file_lines(rng, "a", day, WATCH_LIST_HEADER, rows[::2])
        lines += _generate_file_lines(rng, "b", day, WATCH_LIST_HEADER, rows[1::2])
    return lines


def _generate_export_rows(rng: Random, log: list[tuple]) -> list[tuple]:
    def format_timestamp(timestamp: str) -> str:
        parsed = datetime.fromisoformat(timestamp).replace(
            microsecond=rng.choice([0, 1, 999999])
        )
        text = parsed.strftime("%d-%b-%y %I.%M.%S.%f %p")
        return rng.choice([text.upper(), text.lower(), f" {text}\t", timestamp])

    overlap_rows = [
        row for row in log if (row[2] or "").startswith(("2023-11", "2023-12"))
    ]
    rows = [
        (
            name and f"{name} ",
            rng.choice([status] * 9 + ["NO_DATA"]),
            format_timestamp(ts),
            *rest,
        )
        for name, status, ts, *rest in rng.sample(
            overlap_rows, len(overlap_rows) * 9 // 10
        )
    ]
    edge_case_timestamps = [
        *("30-FEB-24 07.50.00.000000 AM", "01-DEC-23 00.10.00.000000 AM", "01-XYZ-23"),
        *(
            "01-DEC-23 13.10.00.000000 PM",
            "01-DEC-23 07.50.60.000000 AM",
            "01-DEC-23 07.50.00 AM",
        ),
        *(
            "01-XYZ-23 07.50.00.000000 AM",
            "29-Feb-96 12.00.00.000001 aM",
            *INVALID_TIMESTAMPS,
        ),
        *("10-MAR-24 02.30.00.000000 AM", "03-DEC-23 04.04.04.500000 PM"),
    ]
    return rows + [
        ("SALES.T1", "NO_DATA", ts, None, "* * * * 0,1") for ts in edge_case_timestamps
    ]


def _generate_documents(rng: Random) -> list[tuple]:
    sentinel = "No data quality check records found for 2024-03-01"
    table_lists = [
        None,
        [],
        [],
        ["B.T", "A.T", "B.T"],
        ["<i>Đ</i>", ""],
        [sentinel],
        [sentinel, "A.T"],
    ]
    field_values = {
        "status": ["OK", "NO_DATA", "ERROR_DATA", "ok", None],
        "message": [
            "ngày 2024-03-01",
            "9999-99-99, 2024-03-02",
            "12024-03-031",
            "a<b",
            "",
            None,
        ],
        "no_data_tables": table_lists,
        "error_data_tables": table_lists,
        "timestamp": [
            "2024-03-10T02:30:00",
            "2024-03-01T07:50:00.25",
            "2024-02-30T07:50:00",
            "x",
        ],
        "other": [{"status": 1}, [1, "two"], 3.5],
    }
    invalid_bodies = [
        *(
            "",
            " ",
            "null",
            "[]",
            '"text"',
            '[{"status": "OK"}]',
            '{"status": "OK"',
            "{} {}",
            "{}]",
        ),
        *(
            '{"status": 1}',
            '{"message": ["a"]}',
            '{"no_data_tables": "A.T"}',
            "{'status': 'OK'}",
        ),
        *(
            '{"no_data_tables": [1]}',
            '{"error_data_tables": ["A.T", null]}',
            '{"timestamp": true}',
        ),
        *(
            '{"no_data_tables": [["A.T"]]}',
            '{"no_data_tables": {}}',
            '{"no_data_tables": [null]}',
        ),
    ]

    def generate_body() -> str:
        selected_fields = rng.sample(
            sorted(field_values), rng.randint(3, len(field_values))
        )
        payload = {key: rng.choice(field_values[key]) for key in selected_fields}
        indent = rng.choice([None, 2])
        ensure_ascii = rng.choice([False, True])
        return json.dumps(payload, indent=indent, ensure_ascii=ensure_ascii)

    bodies = [generate_body() for _ in range(150)] + invalid_bodies + ["{}", "\n {} \n"]
    run_ids = rng.sample(range(-50, 1000), len(bodies))
    timestamps = [
        datetime(2024, 3, day, 2, 30) for day in (1, 2, 3, 10, 11, 20, 25, 26)
    ]
    sites = ["north", "north", "south", "", "Đông"] + [f"rare{n}" for n in range(3)]
    return [
        (run_id, rng.choice(sites), rng.choice(timestamps), body)
        for run_id, body in zip(run_ids, bodies, strict=True)
    ]


def _generate_warehouse_tables(rng: Random) -> dict[str, tuple[str, list[tuple]]]:
    timestamps = [
        datetime(2023, 12, 20, 23, 59) + timedelta(days=n) for n in range(30) if n % 9
    ]
    timestamps += [timestamps[-1]] * 8 + [datetime(2024, 3, 10, 2, 30), None]
    keys = [*range(2000), None]
    numbers = [1.0] * 30 + [0.0, -1.0, None]

    def generate_rows(*column_values: list) -> list[tuple]:
        sampled_rows = [tuple(map(rng.choice, column_values)) for _ in range(200)]
        return sampled_rows + sampled_rows[:3]

    return {
        "orders": (
            "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
            "o_orderdate timestamp_ntz",
            generate_rows(keys, keys, [*"FOP" * 9, "?", None], numbers, timestamps),
        ),
        "lineitem": (
            "l_orderkey bigint, l_linenumber bigint, l_partkey bigint, l_quantity double, "
            "l_extendedprice double, l_discount double, l_returnflag string, "
            "l_shipdate timestamp_ntz, l_suppkey bigint",
            generate_rows(
                keys[:40],
                [1, 2, None],
                keys,
                numbers,
                numbers,
                numbers,
                [*"ANR?"],
                timestamps,
                keys,
            ),
        ),
        "events": (
            "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
            generate_rows(keys, [None], keys, ["click", None], numbers),
        ),
        "customer": ("c_custkey bigint", [(key,) for key in keys[100:] * 2]),
        "part": ("p_partkey bigint", [(key,) for key in keys]),
        "supplier": ("s_suppkey bigint", []),
    }
