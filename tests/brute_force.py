"""Row-by-row Python reference implementation of the rules, used to verify Spark results."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

FIELD_RANGES = (range(60), range(24), range(1, 32), range(1, 13), range(7))
WEEKDAY_NAMES = ["Sat", "Sun", "Mon", "Tue", "Wed", "Thu", "Fri"]


@dataclass(frozen=True)
class Check:
    name: str
    status: str | None
    time: datetime
    note: str | None
    schedule: str | None

    @property
    def day(self) -> date:
        return self.time.date()

    @property
    def failing(self) -> bool:
        return self.status not in (None, "HAS_DATA")


def parse_schedule(schedule: str | None) -> list[set[int]] | None:
    """Return the allowed values for each field, or None unless there are exactly five fields."""
    fields = re.findall(r"\S+", schedule or "", re.ASCII)
    if len(fields) != len(FIELD_RANGES):
        return None
    return [
        set(_expand_schedule_field(*pair))
        for pair in zip(fields, FIELD_RANGES, strict=True)
    ]


def schedule_covers(schedule: str | None, timestamp: datetime) -> bool:
    parts = (
        timestamp.minute,
        timestamp.hour,
        timestamp.day,
        timestamp.month,
        weekday(timestamp),
    )
    allowed_values = parse_schedule(schedule)
    return allowed_values is not None and all(
        map(set.__contains__, allowed_values, parts)
    )


def check_time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return (
        timestamp
        if timestamp.replace(tzinfo=None).isoformat(" ", "seconds") == text
        else None
    )


def weekday(day: date) -> int:
    return WEEKDAY_NAMES.index(day.strftime("%a"))


def get_schema_name(table_name: str) -> str:
    return table_name.partition(".")[0]


def read_rows(data_dir: str, dataset_name: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{dataset_name}.parquet"))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def read_checks(data_dir: str) -> list[Check]:
    return [
        Check(name, status, timestamp, note, schedule)
        for name, status, raw_time, note, schedule in read_rows(data_dir, "check_log")
        if name is not None and (timestamp := check_time(raw_time))
    ]


def read_watch_list(data_dir: str) -> dict[str, list[str | None]]:
    """Map each watched table name to all of its watch list schedules."""
    rows = read_rows(data_dir, "watched_tables")
    return group_by_key((name, schedule) for name, schedule in rows if name is not None)


def watched_checks(data_dir: str) -> list[Check]:
    watch_list = read_watch_list(data_dir)
    return [check for check in read_checks(data_dir) if check.name in watch_list]


def find_unexpected_failures(data_dir: str) -> list[Check]:
    """Return NO_DATA and ERROR_DATA checks unexpected under at least one effective schedule."""
    watch_list = read_watch_list(data_dir)
    return [
        check
        for check in watched_checks(data_dir)
        if check.status in ("NO_DATA", "ERROR_DATA")
        and not all(
            _is_expected_gap(check, schedule)
            for schedule in _get_effective_schedules(check, watch_list)
        )
    ]


def alerts(data_dir: str) -> dict[tuple[str, date], str]:
    """Return the status of each alert, keyed by table name and day."""
    watch_list = read_watch_list(data_dir)
    candidates = group_by_key(
        ((check.name, check.day), (check, schedule))
        for check in watched_checks(data_dir)
        if check.failing
        for schedule in _get_effective_schedules(check, watch_list)
    )

    def sort_key(candidate: tuple[Check, str | None]) -> tuple:
        check, schedule = candidate
        tiebreakers = (check.status, check.note, schedule)
        return datetime.max - check.time, [
            (text is not None, text or "") for text in tiebreakers
        ]

    latest_failures = {
        key: min(pairs, key=sort_key) for key, pairs in candidates.items()
    }
    return {
        key: check.status
        for key, (check, schedule) in latest_failures.items()
        if check.status in ("NO_DATA", "ERROR_DATA")
        and not _is_expected_gap(check, schedule)
    }


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def _expand_schedule_field(field: str, values: range) -> Iterator[int]:
    ranges = re.findall(r"(?:^|(?<=,))([0-9]+)(?:-([0-9]+))?(?=,|$)", field)
    bounds = [(int(low), int(high or low)) for low, high in ranges]
    return (
        v
        for v in values
        if field == "*" or any(low <= v <= high for low, high in bounds)
    )


def _get_effective_schedules(
    check: Check, watch_list: dict[str, list[str | None]]
) -> list[str | None]:
    return [
        check.schedule if schedule is None else schedule
        for schedule in watch_list[check.name]
    ]


def _is_expected_gap(check: Check, schedule: str | None) -> bool:
    return schedule_covers(schedule, check.time - timedelta(days=1))
