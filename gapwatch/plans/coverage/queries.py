"""Queries that find gaps in check and watch list coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapwatch.operators import coverage, documents, exports, mails
from gapwatch.operators.checks import filter_dated_rows, filter_log_since
from gapwatch.period import Period
from gapwatch.plans.defaults import EXPORT_OVERLAP, HISTORY, RUN_DAY
from gapwatch.plans.inputs import read_checks_and_watch_list, read_checks
from gapwatch.sources.datasets import (
    CHECK_EXPORT,
    CHECK_LOG,
    RESULT_DOCUMENTS,
    WATCH_LIST,
)


def day_coverage(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Report whether the checker ran each day and how much of the watch list it covered."""
    dated_rows = filter_dated_rows(
        filter_log_since(CHECK_LOG.read(spark, data_dir), period.first)
    )
    return coverage.compute_daily_coverage(
        dated_rows, WATCH_LIST.read(spark, data_dir), period
    )


def weekday_missing_check_alerts(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Build alert emails for days without checks, suppressing weekend alerts."""
    unchecked_days = coverage.find_unchecked_days(
        *read_checks_and_watch_list(spark, data_dir, period), period
    )
    return mails.build_missing_check_mails(unchecked_days, quiet_weekends=True)


def unchecked_watched_tables(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Return the watched tables that the checker skipped on days when it ran."""
    return coverage.find_skipped_tables(
        *read_checks_and_watch_list(spark, data_dir), period
    )


def unwatched_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checked tables missing from the watch list, including whitespace or case mismatches."""
    return coverage.find_unlisted_tables(*read_checks_and_watch_list(spark, data_dir))


def table_freshness(
    spark: SparkSession, data_dir: str, *, run_day: date = RUN_DAY
) -> DataFrame:
    """Report when each watched table last had data and how many expected loads it has missed."""
    return coverage.compute_freshness(
        *read_checks_and_watch_list(spark, data_dir), run_day
    )


def export_log_reconciliation(
    spark: SparkSession, data_dir: str, *, period: Period = EXPORT_OVERLAP
) -> DataFrame:
    """Return the checks that differ between the database export and the log."""
    export = CHECK_EXPORT.read(spark, data_dir)
    return exports.reconcile(read_checks(spark, data_dir, period), export, period)


def silent_sites(
    spark: SparkSession, data_dir: str, *, run_day: date = RUN_DAY
) -> DataFrame:
    """Return date ranges in which a site produced no readable result and so could not alert."""
    decoded = documents.decode_documents(RESULT_DOCUMENTS.read(spark, data_dir))
    return documents.find_reporting_gaps(decoded, run_day)
