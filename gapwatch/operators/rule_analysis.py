"""Analyze failures missed by the daily alert rule and its sensitivity to other assumptions.

Each comparison aggregates the log once and evaluates the result twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.csv_fields import Reading
from gapwatch.functions.schedules import WeekdayNumbering
from gapwatch.functions.statuses import is_alertable, is_failing
from gapwatch.operators import unresolved
from gapwatch.operators.checks import (
    LOGGED_SCHEDULE_COLUMN,
    TABLE_DAY,
    with_schema_name,
)
from gapwatch.operators.deliveries import parse_delivered_checks
from gapwatch.operators.relational import newest, reduce_by, flatten_struct
from gapwatch.operators.snapshots import get_latest_watch_list
from gapwatch.operators.verdicts import (
    VERDICT_COLUMNS,
    get_deciding_checks,
    is_alerted,
    evaluate_checks,
    evaluate_checks_with_entries,
    judge_failures,
    latest_check,
    aggregate_table_days,
)
from gapwatch.operators.watch_list import (
    get_min_schedule_entries,
    get_intersected_schedule_entries,
)


def find_rule_disagreements(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the tables and days on which exactly one of the two alert rules fires.

    `fired` is `job` for the daily alert rule and `requirement` for the unresolved-failure rule,
    which is replayed as of the end of each day.
    """
    evaluated = evaluate_checks(
        aggregate_table_days(checks, *unresolved.latest_state_aggregates()), watch_list
    )
    table_days = evaluated.join(
        get_intersected_schedule_entries(watch_list), "tbl_name"
    )
    return table_days.filter(is_alerted() != unresolved.should_report()).select(
        *TABLE_DAY,
        F.when(is_alerted(), "job").otherwise("requirement").alias("fired"),
        "last_check_time",
        "still_failing",
    )


def find_masked_failures(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the days on which a later failure suppressed the alert for an unexpected failure.

    The `cause` is `excused` if the deciding check fell in an expected gap, and `other_status` if
    its status is not alertable.
    """
    masked_time = F.when(F.col("unexpected") & is_alertable(), F.col("check_time"))
    table_days = get_deciding_checks(
        judge_failures(checks, watch_list),
        F.min(masked_time).alias("first_hidden_time"),
        F.count_distinct(masked_time).alias("hidden_times"),
    )
    return (
        evaluate_checks(table_days.filter(F.col("hidden_times") > 0), watch_list)
        .filter(~is_alerted())
        .select(
            *TABLE_DAY,
            "first_hidden_time",
            "hidden_times",
            F.col("status").alias("deciding_status"),
            F.col("check_time").alias("deciding_time"),
            F.when(is_alertable(), "excused").otherwise("other_status").alias("cause"),
        )
    )


def compute_truncation_impact(
    log_lines: DataFrame, watch_list_lines: DataFrame
) -> DataFrame:
    """Return the verdicts that change if unquoted schedules are truncated at their first comma."""
    truncated_schedule = newest("check_time", "status", "note", "cut_schedule")[
        "cut_schedule"
    ]
    failures = get_deciding_checks(
        parse_delivered_checks(log_lines), truncated_schedule.alias("own_cut")
    )
    full_verdicts = (
        evaluate_checks(failures, get_latest_watch_list(watch_list_lines))
        .withColumnsRenamed(
            {"alert_status": "full_status", "schedule": "full_schedule"}
        )
        .drop(*VERDICT_COLUMNS)
    )
    comparison = evaluate_checks(
        full_verdicts.withColumn(LOGGED_SCHEDULE_COLUMN, F.col("own_cut")),
        get_latest_watch_list(watch_list_lines, Reading.CUT),
    )
    return comparison.filter(
        ~F.col("full_status").eqNullSafe(F.col("alert_status"))
    ).select(
        *TABLE_DAY,
        "full_status",
        F.col("alert_status").alias("cut_status"),
        "full_schedule",
        F.col("schedule").alias("cut_schedule"),
    )


def compute_numbering_impact(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the tables whose alerted days would change under cron weekday numbering."""
    baseline = evaluate_checks(get_deciding_checks(checks), watch_list).withColumn(
        "actual", is_alerted()
    )
    cron_verdicts = evaluate_checks(
        baseline.drop(*VERDICT_COLUMNS), watch_list, WeekdayNumbering.CRON
    )
    return _compare_alert_counts(
        cron_verdicts.withColumn("common", is_alerted()), "actual", "common"
    )


def compute_list_change_impact(
    checks: DataFrame, current: DataFrame, proposed: DataFrame
) -> DataFrame:
    """Return the tables whose alerted days would have differed under a proposed watch list."""
    combined_lists = current.withColumn("proposed", F.lit(False)).unionByName(
        proposed.withColumn("proposed", F.lit(True))
    )
    entries = get_min_schedule_entries(combined_lists, ["tbl_name", "proposed"])
    table_days = (
        evaluate_checks_with_entries(get_deciding_checks(checks), entries, ["tbl_name"])
        .filter(is_alerted())
        .groupBy(*TABLE_DAY)
        .agg(
            (~F.bool_and("proposed")).alias("current"),
            F.bool_or("proposed").alias("proposed"),
        )
    )
    return _compare_alert_counts(table_days, "current", "proposed")


def compute_run_hour_impact(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Count the alerts a daily run would have raised, per schema and `run_hour` from 1 to 24.

    A run includes only earlier checks. `premature` counts its `alerts` that are no longer active
    at the end of the day, and `missed` counts those that arise only after the run. Each table's
    alert state is tracked as a delta per hour with failures, so the log is evaluated once for all
    24 runs.
    """
    failures = checks.filter(is_failing()).withColumn("hour", F.hour("check_time"))
    hourly = reduce_by(failures, [*TABLE_DAY, "hour"], latest_check().alias("deciding"))
    hour_window = Window.partitionBy(*TABLE_DAY).orderBy("hour")
    full_day_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    alert_flag = is_alerted().cast("int")
    active_at_day_end = F.col("stands")
    state_columns = {
        "step": alert_flag - F.lag(alert_flag, 1, 0).over(hour_window),
        "stands": F.last(is_alerted()).over(full_day_window),
    }
    before_run = F.col("hour") < F.col("run_hour")

    def sum_deltas(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("step")).otherwise(0))

    return (
        with_schema_name(
            evaluate_checks(flatten_struct(hourly, "deciding"), watch_list).withColumns(
                state_columns
            )
        )
        .groupBy("schema_name", "hour", active_at_day_end)
        .agg(F.sum("step").alias("step"))
        .withColumn("run_hour", F.explode(F.sequence(F.lit(1), F.lit(24))))
        .groupBy("schema_name", "run_hour")
        .agg(
            sum_deltas(before_run).alias("alerts"),
            sum_deltas(before_run & ~active_at_day_end).alias("premature"),
            sum_deltas(~before_run & active_at_day_end).alias("missed"),
        )
    )


def _compare_alert_counts(
    table_days: DataFrame, before_col: str, after_col: str
) -> DataFrame:
    """Count alerted days under two flag columns, for tables where the flags differ on any day."""
    alerted_before = F.col(before_col)
    alerted_after = F.col(after_col)
    return (
        table_days.groupBy("tbl_name")
        .agg(
            F.count_if(alerted_before).alias(f"alerts_{before_col}"),
            F.count_if(alerted_after).alias(f"alerts_{after_col}"),
            F.count_if(alerted_before & ~alerted_after).alias("days_silenced"),
            F.count_if(alerted_after & ~alerted_before).alias("days_added"),
        )
        .filter(F.col("days_silenced") + F.col("days_added") > 0)
    )
