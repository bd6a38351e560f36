"""Aggregate evaluated table-days into one result per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions import messages
from gapwatch.functions.statuses import ERROR_DATA, NO_DATA, is_failing, worst_status
from gapwatch.functions.times import format_iso_time

# Possible outcomes of a day's evaluation.
NO_FILE = "no_file"
NO_CHECKS = "no_checks"
NO_FAILURES = "no_failures"
EVALUATED = "evaluated"

TABLE_LISTS = ("no_data_tables", "error_data_tables")


def with_checked_days(
    evaluated_failures: DataFrame, checked_days: DataFrame
) -> DataFrame:
    """Append a placeholder row per checked day to represent that day's passing tables."""
    return evaluated_failures.unionByName(checked_days, allowMissingColumns=True)


def aggregate_checked_day_outcomes(evaluated: DataFrame) -> DataFrame:
    """Aggregate evaluated table-days into each day's `outcome`, `status` and alerted table lists.

    The lists hold all of the day's alerted table names, as the result format requires. Nothing else
    is collected per day. Use `mails.split_alert_mails` for rows that stay small at any scale.
    """
    return _aggregate_by_day(evaluated, without_failures=F.lit(NO_FAILURES))


def build_daily_outcomes(evaluated: DataFrame, days: DataFrame) -> DataFrame:
    """Like `aggregate_checked_day_outcomes`, but also return a row for any `days` without checks.

    `days` has `check_day` and `has_file` columns. A log without watched checks means the checker
    didn't run, which raises an alert. A day whose log was never delivered is reported as OK.
    """
    df = evaluated.withColumn("checked", F.lit(True)).unionByName(
        days, allowMissingColumns=True
    )
    without_failures = (
        F.when(F.bool_or("checked"), NO_FAILURES)
        .when(F.bool_or("has_file"), NO_CHECKS)
        .otherwise(NO_FILE)
    )
    return _aggregate_by_day(df, without_failures)


def collect_alerted_tables(status: str) -> Column:
    """Collect the names of the group's tables with the given alert status, in ascending order."""
    return F.sort_array(
        F.collect_list(F.when(F.col("alert_status") == status, F.col("tbl_name")))
    )


def has_outcome(outcome: str) -> Column:
    return F.col("outcome") == outcome


def has_alerted_tables() -> Column:
    """Return whether either of the row's table lists is non-empty."""
    return (F.size("no_data_tables") > 0) | (F.size("error_data_tables") > 0)


def result_documents(outcomes: DataFrame) -> DataFrame:
    """Build the fields of each day's JSON result in the format the notifier expects.

    A day without checks lists the no-checks marker instead of table names. Only fully evaluated
    days have a `timestamp`, which is the time of this run.
    """
    day = F.col("check_day")
    message = (
        F.when(has_outcome(NO_FILE), messages.RESULT_NO_FILE)
        .when(
            has_outcome(NO_CHECKS),
            messages.format_template(messages.RESULT_NO_CHECKS, day),
        )
        .when(has_outcome(NO_FAILURES), messages.RESULT_NO_FAILURES)
        .otherwise(messages.format_template(messages.RESULT_EVALUATED, day))
    )
    placeholder = F.array(messages.format_template(messages.NO_CHECKS_ENTRY, day))
    no_data_tables = F.when(has_outcome(NO_CHECKS), placeholder).otherwise(
        F.col("no_data_tables")
    )
    return outcomes.select(
        "check_day",
        "status",
        message.alias("message"),
        no_data_tables.alias("no_data_tables"),
        "error_data_tables",
        F.when(has_outcome(EVALUATED), format_iso_time(F.localtimestamp())).alias(
            "timestamp"
        ),
    )


def _aggregate_by_day(df: DataFrame, without_failures: Column) -> DataFrame:
    days = df.groupBy("check_day").agg(
        F.when(F.bool_or(is_failing()), EVALUATED)
        .otherwise(without_failures)
        .alias("outcome"),
        collect_alerted_tables(NO_DATA).alias("no_data_tables"),
        collect_alerted_tables(ERROR_DATA).alias("error_data_tables"),
    )
    worst_alert_status = worst_status(*map(F.col, TABLE_LISTS))
    status = F.when(has_outcome(NO_CHECKS), NO_DATA).otherwise(worst_alert_status)
    return days.select("check_day", "outcome", status.alias("status"), *TABLE_LISTS)
