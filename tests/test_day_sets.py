"""Round-trip test for encoding days as one bitmask per month."""

from __future__ import annotations

from datetime import date

from gapwatch.functions.statuses import is_failing
from gapwatch.operators.day_sets import explode_days, aggregate_table_months
from tests import awkward
from tests.builders import make_check, checks
from tests.comparing import assert_same_rows


def test_round_trip_preserves_distinct_days_and_flags(spark):
    days = [date.min, date(1582, 10, 10), *awkward.days("2024-01-01", 60), date.max]
    rows = [
        make_check("A", status, f"{day} 23:59:59")
        for day in days
        for status in (None, "HAS_DATA")
    ]
    rows += [make_check("A", "NO_DATA", f"{day} 00:00:00") for day in days[::2]] * 2
    months_df = aggregate_table_months(checks(spark, *rows), failed=is_failing())
    assert months_df.count() == 5
    expected = [("A", day, day in days[::2]) for day in days]
    assert_same_rows(
        explode_days(months_df, "failed").select("tbl_name", "check_day", "failed"),
        expected,
    )
