"""Expand and validate schedules, and compare them with the check log."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions import schedules
from gapwatch.functions.schedules import FIELDS, HOURS, MINUTES, masks_of
from gapwatch.functions.statuses import ERROR_DATA, HAS_DATA, NO_DATA, has_status
from gapwatch.functions.times import weekday
from gapwatch.operators import verdicts
from gapwatch.operators.checks import LOGGED_SCHEDULE_COLUMN
from gapwatch.operators.day_sets import (
    TABLE_MONTH,
    explode_days,
    aggregate_table_months,
    aggregate_watched_months,
)
from gapwatch.operators.relational import (
    with_column_computed_once,
    skew_safe_join,
    spread_by,
)
from gapwatch.operators.snapshots import resolve_schedules
from gapwatch.operators.watch_list import checks_in_gaps, list_rows
from gapwatch.period import Period

MINUTES_PER_DAY = 24 * 60


def expand_schedule_fields(log: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return each distinct schedule in either input with the allowed values of its five fields."""
    all_schedules = (
        log.select(LOGGED_SCHEDULE_COLUMN)
        .union(watch_list.select(LOGGED_SCHEDULE_COLUMN))
        .toDF("schedule")
    )
    schedule = F.col("schedule")
    distinct_schedules = all_schedules.filter(schedule.isNotNull()).distinct()
    return distinct_schedules.withColumn("masks", masks_of("schedule")).select(
        "schedule",
        F.size(schedules.split_fields(schedule)).alias("field_count"),
        *(
            schedules.allowed_values(F.col("masks"), field).alias(field.name)
            for field in FIELDS
        ),
    )


def validate_schedules(watch_list: DataFrame) -> DataFrame:
    """Return one row per watch list schedule and validation `problem`.

    * `conflict`: the table is also listed with a different schedule, or with none.
    * `field_count`: the schedule does not have five fields.
    * `bad_item`, `reversed_range`, `out_of_range`: part of the schedule is ignored.
    * `never`: the schedule never matches, so it suppresses no alerts.
    * `always`: the schedule always matches, so it suppresses all of the table's alerts.
    """
    schedule = F.col("listed_schedule")
    masks = F.col("masks")
    conflicts = resolve_schedules(watch_list).select("tbl_name", "conflicting")
    table_schedules = list_rows(watch_list).filter(schedule.isNotNull()).distinct()
    field_rules = {
        "bad_item": schedules.has_invalid_item(schedule),
        "reversed_range": schedules.has_reversed_range(schedule),
        "out_of_range": schedules.has_number_out_of_range(schedule),
        "never": schedules.never_matches(masks),
        "always": schedules.always_matches(masks),
    }
    rules = {
        "conflict": F.col("conflicting"),
        "field_count": masks.isNull(),
        **{
            problem: masks.isNotNull() & condition
            for problem, condition in field_rules.items()
        },
    }
    problems = F.array(
        *(F.when(condition, problem) for problem, condition in rules.items())
    )
    return (
        skew_safe_join(table_schedules, conflicts, ["tbl_name"])
        .withColumn("masks", masks_of("listed_schedule"))
        .select(
            "tbl_name", schedule.alias("schedule"), F.explode(problems).alias("problem")
        )
        .filter(F.col("problem").isNotNull())
    )


def build_gap_calendar(watch_list: DataFrame, period: Period) -> DataFrame:
    """Count the minutes covered by expected gaps, per table and data day in the period.

    A table's minute masks are combined with a bitwise OR for each hour, so overlaps count once.
    """
    masks = F.col("masks")
    table_schedules = (
        list_rows(watch_list).filter(F.col("listed_schedule").isNotNull()).distinct()
    )
    days = F.explode(F.sequence(F.lit(period.first), F.lit(period.last)))

    def count_gap_minutes(hour: int) -> Column:
        matches_hour = schedules.matches_field(masks, HOURS, F.lit(hour))
        return F.bit_count(
            F.bit_or(F.when(matches_hour, masks[MINUTES.position]).otherwise(0))
        )

    gap_minutes = sum(
        count_gap_minutes(hour) for hour in range(HOURS.low, HOURS.high + 1)
    )
    return (
        with_column_computed_once(table_schedules, "masks", masks_of("listed_schedule"))
        .filter(~schedules.never_matches(masks))
        .withColumn("data_day", days)
        .filter(schedules.matches_day(masks, F.col("data_day")))
        .groupBy("tbl_name", "data_day")
        .agg(
            F.date_add("data_day", 1).alias("check_day"),
            gap_minutes.alias("covered_minutes"),
        )
        .withColumn("whole_day", F.col("covered_minutes") == MINUTES_PER_DAY)
    )


def detect_schedule_drift(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return logged schedules whose text differs from the watch list, flagging equivalent ones."""
    logged_schedule = F.col("own_schedule")
    listed_schedule = F.col("listed_schedule")
    schedule_usage = (
        checks.withColumnRenamed(LOGGED_SCHEDULE_COLUMN, "own_schedule")
        .groupBy("tbl_name", "own_schedule")
        .agg(
            F.count("*").alias("checks"),
            F.min("check_time").alias("first_check_time"),
            F.max("check_time").alias("last_check_time"),
        )
    )
    same_values = F.coalesce(
        masks_of("own_schedule") == masks_of("listed_schedule"), F.lit(False)
    )
    return (
        skew_safe_join(schedule_usage, list_rows(watch_list).distinct(), ["tbl_name"])
        .filter(logged_schedule != listed_schedule)
        .select(
            "tbl_name",
            listed_schedule,
            logged_schedule,
            "checks",
            "first_check_time",
            "last_check_time",
            same_values.alias("same_values"),
        )
    )


def find_stale_gaps(
    checks: DataFrame,
    watch_list: DataFrame,
    min_gap_days: int = 4,
    min_data_share: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Return tables that usually receive data in expected gaps, where an outage would not alert."""
    gap_checks = checks_in_gaps(checks, watch_list)
    table_days = explode_days(
        aggregate_table_months(gap_checks, had_data=has_status(HAS_DATA)), "had_data"
    )
    gap_days = F.count("*")
    days_with_data = F.count_if("had_data")
    table_stats = table_days.groupBy("tbl_name").agg(
        gap_days.alias("gap_days"),
        days_with_data.alias("days_with_data"),
        (days_with_data / gap_days).alias("data_share"),
        F.max(F.when(F.col("had_data"), F.col("check_day"))).alias(
            "last_day_with_data"
        ),
    )
    return table_stats.filter(
        _meets_frequency_threshold(
            "days_with_data", "gap_days", min_gap_days, min_data_share
        )
    )


def suggest_gaps(
    checks: DataFrame, min_days: int = 4, min_empty_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Suggest a schedule for each table that regularly has no data on some, but not all, weekdays.

    Only `HAS_DATA` and `NO_DATA` checks are used. Each check describes the previous day's data.
    """
    presence_checks = checks.filter(F.col("status").isin(HAS_DATA, NO_DATA))
    table_months = spread_by(
        aggregate_table_months(presence_checks, had_data=has_status(HAS_DATA)),
        "tbl_name",
    )
    weekday_stats = (
        explode_days(table_months, "had_data")
        .groupBy("tbl_name", weekday(F.date_sub("check_day", 1)).alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            F.count_if(~F.col("had_data")).alias("empty_days"),
        )
    )
    is_gap = _meets_frequency_threshold("empty_days", "days", min_days, min_empty_share)
    table_stats = weekday_stats.groupBy("tbl_name").agg(
        F.sort_array(
            F.collect_list(F.when(is_gap, F.col("weekday").cast("string")))
        ).alias("gaps"),
        F.sum("empty_days").alias("empty_days"),
        F.sum(F.when(is_gap, F.col("empty_days"))).alias("explained_days"),
    )
    return table_stats.filter(F.size("gaps").between(1, 6)).select(
        "tbl_name",
        F.concat(F.lit("* * * * "), F.array_join("gaps", ",")).alias(
            "suggested_schedule"
        ),
        "empty_days",
        "explained_days",
    )


def backtest_gaps(
    suggestions: DataFrame, checks: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """Backtest `suggest_gaps` output on held-out checks, per watched table that has any.

    `days_with_data` counts false positives: checked days in a suggested gap that did have data.
    `silenced` counts the table's `alerts` that adding the gap would have suppressed, and
    `silenced_errors` is the subset that reports bad data rather than missing data.
    """
    checked_months = aggregate_watched_months(
        checks, watch_list, had_data=has_status(HAS_DATA)
    )
    alerted_months = aggregate_table_months(
        verdicts.alerts(checks, watch_list), error=has_status(ERROR_DATA)
    )
    table_months = checked_months.join(
        alerted_months.withColumnRenamed("checked", "alerted"), TABLE_MONTH, "left"
    )
    compiled_suggestions = suggestions.withColumn(
        "masks", masks_of("suggested_schedule")
    )
    in_gap = schedules.matches_day(F.col("masks"), F.date_sub("check_day", 1))
    return (
        explode_days(
            table_months.join(compiled_suggestions, "tbl_name"),
            "had_data",
            "alerted",
            "error",
        )
        .groupBy("tbl_name", "suggested_schedule")
        .agg(
            F.count_if(in_gap).alias("gap_days"),
            F.count_if(in_gap & F.col("had_data")).alias("days_with_data"),
            F.count_if("alerted").alias("alerts"),
            F.count_if(in_gap & F.col("alerted")).alias("silenced"),
            F.count_if(in_gap & F.col("error")).alias("silenced_errors"),
        )
    )


def _meets_frequency_threshold(
    count_col: str, total_col: str, min_total: int, min_share: Fraction
) -> Column:
    """Check that total >= `min_total` and count / total >= `min_share`, using exact arithmetic."""
    meets_min_share = (
        F.col(count_col) * min_share.denominator
        >= F.col(total_col) * min_share.numerator
    )
    return (F.col(total_col) >= min_total) & meets_min_share
