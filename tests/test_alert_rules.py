"""Table-driven tests for the daily alert rule and the unresolved-failure rule."""

from __future__ import annotations

from datetime import date

import pytest

from gapwatch.operators import mails, unresolved, verdicts
from gapwatch.operators.checks import filter_dated_rows
from gapwatch.plans.inputs import read_checks_and_watch_list
from tests import brute_force
from tests.builders import WEEKENDS, make_check, checks, log, watch_list
from tests.comparing import assert_same_rows

MONDAY = date(2024, 3, 25)
EARLY = "2024-03-25 07:00:00"
LATE = "2024-03-25 09:00:00"
MONDAYS, MORNINGS = "* * * * 2", "* 0-7 * * *"

# Maps each table name to: its checks as (status, time, note, logged schedule); its watch list
# schedules; the expected daily alert status; and whether the unresolved-failure rule reports it.
CASES = {
    "plain failure": ([("NO_DATA", EARLY)], [None], "NO_DATA", True),
    "gap on the day before": ([("NO_DATA", EARLY)], [WEEKENDS], None, True),
    "gap on the day itself": ([("NO_DATA", EARLY)], [MONDAYS], "NO_DATA", False),
    "day and weekday must both fit": (
        [("NO_DATA", EARLY)],
        ["* * 24 * 2"],
        "NO_DATA",
        True,
    ),
    "later success": (
        [("ERROR_DATA", EARLY), ("HAS_DATA", LATE)],
        [None],
        "ERROR_DATA",
        False,
    ),
    "success at the same time": (
        [("NO_DATA", LATE), ("HAS_DATA", LATE)],
        [None],
        "NO_DATA",
        True,
    ),
    "later check without status": (
        [("NO_DATA", EARLY), (None, LATE)],
        [None],
        "NO_DATA",
        False,
    ),
    "later warning": ([("NO_DATA", EARLY), ("WARNING", LATE)], [None], None, True),
    "newest decides": (
        [("ERROR_DATA", EARLY), ("NO_DATA", LATE)],
        [MORNINGS],
        "NO_DATA",
        True,
    ),
    "tie": ([("NO_DATA", LATE), ("ERROR_DATA", LATE)], [None], "ERROR_DATA", True),
    "own schedule": ([("NO_DATA", EARLY, None, "* * * * *")], [None], None, True),
    "blank listed schedule wins": (
        [("NO_DATA", EARLY, None, WEEKENDS)],
        [""],
        "NO_DATA",
        True,
    ),
    "least of two schedules": ([("NO_DATA", EARLY)], [MONDAYS, WEEKENDS], None, True),
    "no schedule is the least": (
        [("NO_DATA", EARLY)],
        ["* * * * *", None],
        "NO_DATA",
        True,
    ),
    "malformed schedule": ([("NO_DATA", EARLY)], ["* * * * 0-1-2"], "NO_DATA", True),
    "bad time": ([("NO_DATA", "2024-03-25 7:00")], [None], None, False),
    "not watched": ([("NO_DATA", EARLY)], [], None, False),
}
LOG_ROWS = [
    make_check(name, *row) for name, (rows, *_) in CASES.items() for row in rows
]
WATCH_LIST_ROWS = [
    (name, schedule)
    for name, (_, schedules, *_) in CASES.items()
    for schedule in schedules
]


def test_daily_rule(spark):
    alerts_df = verdicts.alerts(
        checks(spark, *LOG_ROWS), watch_list(spark, *WATCH_LIST_ROWS)
    )
    expected = [(name, status) for name, (_, _, status, _) in CASES.items() if status]
    assert_same_rows(alerts_df.select("tbl_name", "alert_status"), expected)


def test_unresolved_rule(spark):
    dated_df = filter_dated_rows(log(spark, *LOG_ROWS))
    alert = unresolved.unresolved_alert(
        dated_df, watch_list(spark, *WATCH_LIST_ROWS), MONDAY
    ).first()
    assert alert.body.split("\n") == sorted(
        name for name, case in CASES.items() if case[-1]
    )


def test_evaluates_all_tables_with_logged_schedules_without_watch_list(spark):
    rows = [
        make_check("A", "NO_DATA", EARLY),
        make_check("B", "NO_DATA", EARLY, schedule=WEEKENDS),
    ]
    assert_same_rows(
        verdicts.alerts(checks(spark, *rows), None).select("tbl_name"), [("A",)]
    )


def test_daily_rule_matches_brute_force(spark, awkward_dir):
    alerts_df = verdicts.alerts(*read_checks_and_watch_list(spark, awkward_dir))
    expected = [
        (*key, status) for key, status in brute_force.alerts(awkward_dir).items()
    ]
    assert_same_rows(
        alerts_df.select("tbl_name", "check_day", "alert_status"), expected
    )


@pytest.mark.parametrize("tables_per_mail", [1, 3])
def test_split_emails_list_each_alert_exactly_once(spark, awkward_dir, tables_per_mail):
    alerts_df = verdicts.alerts(*read_checks_and_watch_list(spark, awkward_dir))
    actual = []
    for email in mails.split_alert_mails(alerts_df, tables_per_mail).collect():
        sections = email.body.split("\n\nStatus = ")[1:]
        email_alerts = [
            (name, email.check_day, status)
            for status, _caption, *names in (
                section.split("\n") for section in sections
            )
            for name in names
        ]
        assert len(email_alerts) == email.tables <= tables_per_mail
        assert {brute_force.get_schema_name(name) for name, *_ in email_alerts} == {
            email.schema_name
        }
        actual += email_alerts
    expected = [
        (*key, status) for key, status in brute_force.alerts(awkward_dir).items()
    ]
    assert_same_rows(actual, expected)
