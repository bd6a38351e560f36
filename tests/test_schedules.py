"""Tests for parsing and matching schedule expressions."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from gapwatch.functions import schedules
from gapwatch.functions.schedules import (
    WEEKDAYS,
    WeekdayNumbering,
    allowed_values,
    compile_schedule,
)
from gapwatch.functions.times import weekday
from tests import brute_force
from tests.builders import evaluated, make_df, text

WEEKDAY_FIELDS = {
    "*": [0, 1, 2, 3, 4, 5, 6],
    "1-3,5": [1, 2, 3, 5],
    "*,1": [1],
    "0001": [1],
    "1,,2,": [1, 2],
    "1,0-1-2": [1],
    "0-99": [0, 1, 2, 3, 4, 5, 6],
    "5-" + "9" * 40: [5, 6],
    "0" * 40 + "2": [2],
    **{
        field: []
        for field in ("6-0", "*/5", "+1", "7", "64", "SAT", "-5", "5-", "1.0", "\u0661")
    },
}


def generate_schedule(rng: Random) -> str:
    def generate_item(field_range: range) -> str:
        low, high = (rng.randint(0, field_range.stop + 1) for _ in range(2))
        return rng.choice(
            [f"{low}", f"0{low}", f"{low}-{high}", f"0-{high}", "", "*", "1-2-3"]
        )

    def generate_field(field_range: range) -> str:
        items = [generate_item(field_range) for _ in range(rng.randint(1, 5))]
        return "*" if rng.random() < 0.6 else ",".join(items)

    fields = [generate_field(field_range) for field_range in brute_force.FIELD_RANGES]
    return rng.choice([" ", "\t", " \v", "\r\n"]).join(fields) + rng.choice(["", "\f"])


def test_weekday_field_expands_to_allowed_values(spark):
    masks = compile_schedule(F.concat(F.lit("* * * * "), text()))
    allowed_weekdays = evaluated(
        spark, allowed_values(masks, WEEKDAYS), list(WEEKDAY_FIELDS)
    )
    assert dict(zip(WEEKDAY_FIELDS, allowed_weekdays, strict=True)) == WEEKDAY_FIELDS


def test_schedule_requires_exactly_five_fields(spark):
    invalid_schedules = [None, "", " ", "* * * *", "* * * * * *", "* * *\u00a0* *"]
    assert evaluated(spark, compile_schedule(text()), invalid_schedules) == [
        None
    ] * len(invalid_schedules)


def test_week_starts_on_saturday(spark):
    saturday_to_friday = [f"2024-03-{day}" for day in range(23, 30)]
    assert evaluated(spark, weekday(text().cast("date")), saturday_to_friday) == list(
        range(7)
    )


def test_cron_weekdays_map_to_saturday_based_numbering(spark):
    masks = compile_schedule(F.concat(F.lit("* * * * "), text()), WeekdayNumbering.CRON)
    allowed_weekdays = evaluated(
        spark, allowed_values(masks, WEEKDAYS), ["0", "7", "6", "1-5", "8"]
    )
    assert allowed_weekdays == [[1], [1], [0], [2, 3, 4, 5, 6], []]


def test_random_schedules_match_brute_force(spark):
    rng = Random(5)
    timestamps = [
        datetime(2023, 12, 1) + timedelta(seconds=n) for n in range(0, 10**8, 25_013)
    ]
    cases = [(generate_schedule(rng), ts) for ts in timestamps]
    cases_df = make_df(spark, "schedule string, moment timestamp_ntz", cases)
    masks, ts = F.col("masks"), F.col("moment")
    result_df = cases_df.withColumn(
        "masks", compile_schedule(F.col("schedule"))
    ).select(
        "schedule",
        ts,
        schedules.matches_timestamp(masks, ts),
        schedules.is_gap_expected(masks, ts),
    )
    results = result_df.collect()
    for schedule, ts, is_match, gap_expected in results:
        assert is_match == brute_force.schedule_covers(schedule, ts), (schedule, ts)
        assert gap_expected == brute_force.schedule_covers(
            schedule, ts - timedelta(1)
        ), (schedule, ts)
    assert 500 < sum(is_match for _, _, is_match, _ in results) < 3500


def test_detects_reversed_ranges_with_arbitrarily_large_bounds(spark):
    long_prefix = "9" * 30
    items = [
        "2-10",
        "10-2",
        "02-1",
        f"{long_prefix}8-{long_prefix}9",
        f"{long_prefix}9-{long_prefix}8",
        "3-2-1",
    ]
    is_reversed = schedules.has_reversed_range(F.concat(F.lit("* * * * "), text()))
    assert evaluated(spark, is_reversed, items) == [
        False,
        True,
        True,
        False,
        True,
        False,
    ]
