"""The unresolved-failure rule, a stricter variant of the daily alert rule in `verdicts`.

A table is reported only if its latest check of any status is a failure, so a successful recheck
clears it. All failing statuses count, schedules are matched against the check time rather than the
previous day, and only watch list schedules can suppress the alert.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions import messages
from gapwatch.functions.schedules import matches_timestamp
from gapwatch.functions.statuses import is_failing
from gapwatch.operators.checks import LOGGED_SCHEDULE_COLUMN
from gapwatch.operators.relational import skew_safe_join
from gapwatch.operators.results import NO_CHECKS, has_outcome
from gapwatch.operators.watch_list import list_rows, get_intersected_schedule_entries

ALERT = "alert"
COMPLETE = "complete"


def latest_state_aggregates() -> tuple[Column, Column]:
    """Return aggregates for `last_check_time` and `still_failing` (any failure at that time)."""
    last_check_time = F.max("check_time")
    last_failure_time = F.max(F.when(is_failing(), F.col("check_time")))
    return (
        last_check_time.alias("last_check_time"),
        last_failure_time.eqNullSafe(last_check_time).alias("still_failing"),
    )


def should_report() -> Column:
    """Return the alert condition for rows with the latest-state aggregates and `shared_masks`."""
    is_suppressed = ~F.col("inherits") & matches_timestamp(
        F.col("shared_masks"), F.col("last_check_time")
    )
    return F.col("still_failing") & ~is_suppressed


def find_unresolved_checks(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the failures at each table's latest check time, once per matching watch list row."""
    latest_check_times = checks.groupBy("tbl_name").agg(
        F.max("check_time").alias("check_time")
    )
    watched_tables = skew_safe_join(
        list_rows(watch_list), latest_check_times, ["tbl_name"]
    )
    return skew_safe_join(
        checks.filter(is_failing()), watched_tables, ["tbl_name", "check_time"]
    ).select(
        "tbl_name",
        "status",
        "check_time",
        "note",
        F.col(LOGGED_SCHEDULE_COLUMN).alias("own_schedule"),
        "listed_schedule",
    )


def unresolved_alert(
    dated_rows: DataFrame, watch_list: DataFrame, run_day: date
) -> DataFrame:
    """Summarize the log rows since the run day as one row with `outcome`, `subject` and `body`.

    Any row counts as evidence that the checker ran, even if its table name is null or unwatched.
    """
    latest_states = dated_rows.groupBy("tbl_name").agg(*latest_state_aggregates())
    tables = latest_states.join(
        get_intersected_schedule_entries(watch_list), "tbl_name", "left"
    )
    reported_table = F.when(
        F.col("inherits").isNotNull() & should_report(), F.col("tbl_name")
    )
    summary = tables.agg(
        F.count("*").alias("tables"),
        F.sort_array(F.collect_list(reported_table)).alias("reported"),
    )
    outcome = (
        F.when(F.col("tables") == 0, NO_CHECKS)
        .when(F.size("reported") > 0, ALERT)
        .otherwise(COMPLETE)
    )
    subject = (
        F.when(has_outcome(NO_CHECKS), messages.UNRESOLVED_NO_CHECKS_SUBJECT % run_day)
        .when(has_outcome(ALERT), messages.UNRESOLVED_ALERT_SUBJECT % run_day)
        .otherwise(messages.UNRESOLVED_COMPLETE_SUBJECT % run_day)
    )
    return summary.withColumn("outcome", outcome).select(
        F.lit(run_day).alias("check_day"),
        "outcome",
        subject.alias("subject"),
        F.when(has_outcome(ALERT), F.array_join("reported", "\n")).alias("body"),
    )
