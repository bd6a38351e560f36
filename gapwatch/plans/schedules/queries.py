"""Queries that analyze schedules and compare alerts under alternative rules or parsing modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.operators import exports, rule_analysis, schedule_analysis, snapshots
from gapwatch.period import Period
from gapwatch.plans.defaults import COMING_DAYS, MODEL_TEST_DAYS, MODEL_TRAINING_DAYS
from gapwatch.plans.inputs import read_checks_and_watch_list, read_checks
from gapwatch.sources.datasets import (
    CHECK_EXPORT,
    CHECK_LOG,
    CHECK_LOG_LINES,
    WATCH_LIST,
    WATCH_LIST_LINES,
)


def schedule_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each schedule in use into the minutes, hours, days, months and weekdays it matches."""
    log = CHECK_LOG.read(spark, data_dir)
    watch_list = WATCH_LIST.read(spark, data_dir)
    return schedule_analysis.expand_schedule_fields(log, watch_list)


def schedule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watch list schedules that are malformed, partly ignored, conflicting or always active."""
    return schedule_analysis.validate_schedules(WATCH_LIST.read(spark, data_dir))


def expected_gap_calendar(
    spark: SparkSession, data_dir: str, *, period: Period = COMING_DAYS
) -> DataFrame:
    """Return the upcoming days on which each watched table is expected to receive no data."""
    return schedule_analysis.build_gap_calendar(
        WATCH_LIST.read(spark, data_dir), period
    )


def schedule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose logged schedule differs from the watch list, and report the impact."""
    return schedule_analysis.detect_schedule_drift(
        *read_checks_and_watch_list(spark, data_dir)
    )


def stale_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that usually receive data during their expected gaps."""
    return schedule_analysis.find_stale_gaps(
        *read_checks_and_watch_list(spark, data_dir)
    )


def suggest_gap_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a schedule for each table that regularly receives no data on certain weekdays."""
    return schedule_analysis.suggest_gaps(read_checks(spark, data_dir))


def suggested_schedule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = MODEL_TRAINING_DAYS,
    period: Period = MODEL_TEST_DAYS,
) -> DataFrame:
    """Backtest schedules derived from `training`, reporting alerts they would suppress in `period`."""
    suggestions = schedule_analysis.suggest_gaps(read_checks(spark, data_dir, training))
    return schedule_analysis.backtest_gaps(
        suggestions, *read_checks_and_watch_list(spark, data_dir, period)
    )


def export_schedule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate exported failures against their schedules at check time and one day earlier."""
    return exports.evaluate_export_failures(CHECK_EXPORT.read(spark, data_dir))


def alert_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where the daily alert rule and the unresolved-failure rule disagree."""
    return rule_analysis.find_rule_disagreements(
        *read_checks_and_watch_list(spark, data_dir)
    )


def hidden_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unexpected failures that raised no alert because a later failure masked them."""
    return rule_analysis.find_masked_failures(
        *read_checks_and_watch_list(spark, data_dir)
    )


def alert_run_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per schema and hour of day, the alerts a run at that hour would raise and miss."""
    return rule_analysis.compute_run_hour_impact(
        *read_checks_and_watch_list(spark, data_dir)
    )


def csv_truncation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts added or suppressed when a naive CSV parser truncates unquoted schedules."""
    return rule_analysis.compute_truncation_impact(
        CHECK_LOG_LINES.read(spark, data_dir), WATCH_LIST_LINES.read(spark, data_dir)
    )


def weekday_numbering_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose alerts would change if schedules used cron's weekday numbering."""
    return rule_analysis.compute_numbering_impact(
        *read_checks_and_watch_list(spark, data_dir)
    )


def point_in_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute historical alerts using the watch list snapshot in effect on each day."""
    lines = WATCH_LIST_LINES.read(spark, data_dir)
    return snapshots.alerts_as_of_snapshots(read_checks(spark, data_dir), lines)


def watch_list_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the latest snapshot to find historical alerts it would have suppressed or added."""
    proposed = snapshots.get_latest_watch_list(WATCH_LIST_LINES.read(spark, data_dir))
    return rule_analysis.compute_list_change_impact(
        *read_checks_and_watch_list(spark, data_dir), proposed
    )
