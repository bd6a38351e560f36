"""Queries that run the daily alert, its backfills and the notifier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapwatch.jobs import backfill, csv_results, daily, notifications
from gapwatch.jobs.inputs import AlertInputs
from gapwatch.operators import documents, mails, results, unresolved, verdicts
from gapwatch.operators.checks import filter_log_since, parse_checks
from gapwatch.operators.watch_list import pair_with_list_rows
from gapwatch.period import Period
from gapwatch.plans.defaults import DELIVERY_DAYS, ENVELOPE, HISTORY, RUN_DAY
from gapwatch.plans.inputs import get_alert_inputs, read_checks_and_watch_list
from gapwatch.sources.datasets import (
    CHECK_LOG,
    CHECK_LOG_LINES,
    RESULT_DOCUMENTS,
    WATCH_LIST,
    WATCH_LIST_LINES,
)
from gapwatch.workspace import create_scratch_dir


def watched_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check of a watched table with its schedule and whether a gap was expected."""
    joined = pair_with_list_rows(*read_checks_and_watch_list(spark, data_dir))
    return joined.drop("check_day", "data_non_exists_time")


def latest_failures(
    spark: SparkSession, data_dir: str, *, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the latest failing check for each watched table on the run day."""
    checks, watch_list = read_checks_and_watch_list(
        spark, data_dir, Period.of_day(run_day)
    )
    evaluated_checks = verdicts.evaluate_checks(
        verdicts.get_deciding_checks(checks), watch_list
    )
    return evaluated_checks.select(
        "tbl_name", "status", "check_time", "note", "schedule"
    )


def unresolved_failures(
    spark: SparkSession, data_dir: str, *, run_day: date = RUN_DAY
) -> DataFrame:
    """Return failing checks since the run day that have no later check for the same table."""
    checks = parse_checks(filter_log_since(CHECK_LOG.read(spark, data_dir), run_day))
    return unresolved.find_unresolved_checks(checks, WATCH_LIST.read(spark, data_dir))


def schedule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the latest failure per watched table and day was an expected gap."""
    checks, watch_list = read_checks_and_watch_list(spark, data_dir)
    return verdicts.explain_verdicts(
        verdicts.evaluate_checks(verdicts.get_deciding_checks(checks), watch_list)
    )


def daily_html_alert_job(
    spark: SparkSession, data_dir: str, *, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the run day's route and HTML email, built from its stored JSON result."""
    output_dir = create_scratch_dir(spark, "html-alert")
    email = daily.run_html_alert(
        spark, run_day, get_alert_inputs(data_dir), output_dir, ENVELOPE
    )
    return email.select("check_day", "route", "subject", "html")


def unresolved_alert_job(
    spark: SparkSession, data_dir: str, *, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the run day's email listing tables whose latest check failed, or a success notice."""
    output_dir = create_scratch_dir(spark, "unresolved-alert")
    email = daily.run_unresolved_alert(
        spark, run_day, get_alert_inputs(data_dir), output_dir, ENVELOPE
    )
    return email.select("check_day", "outcome", "subject", "body")


def csv_files_result_job(
    spark: SparkSession, data_dir: str, *, period: Period = DELIVERY_DAYS
) -> DataFrame:
    """Return one result per day from the raw CSV deliveries, including days with a missing file."""
    return csv_results.run_delivery_results(
        CHECK_LOG_LINES.read(spark, data_dir),
        WATCH_LIST_LINES.read(spark, data_dir),
        period,
        create_scratch_dir(spark, "delivery-results"),
    )


def results_without_watch_list(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Return daily results without a watch list, evaluating every logged table."""
    missing_list_path = WATCH_LIST.path(create_scratch_dir(spark, "no-watch-list"))
    inputs = AlertInputs(
        CHECK_LOG.path(data_dir), missing_list_path, file_format="parquet"
    )
    has_checks = ~results.has_outcome(results.NO_CHECKS)
    return daily.evaluate(spark, period, inputs).outcomes.select(
        "check_day", has_checks.alias("has_checks"), "status", *results.TABLE_LISTS
    )


def result_backfill_job(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Backfill the daily JSON results for a period and read them back."""
    output_dir = create_scratch_dir(spark, "result-backfill")
    stored_results = backfill.backfill_results(
        spark, period, get_alert_inputs(data_dir), output_dir
    )
    return stored_results.drop("timestamp")


def alert_outbox_backfill_job(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Backfill the plain-text emails for a period and read them back from the outbox."""
    output_dir = create_scratch_dir(spark, "outbox-backfill")
    outbox = backfill.backfill_outbox(
        spark, period, get_alert_inputs(data_dir), output_dir, ENVELOPE
    )
    return outbox.select("check_day", "subject", "body")


def verdict_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of why alerts were raised or suppressed per evaluated table and day."""
    return backfill.backfill_audit(
        spark, get_alert_inputs(data_dir), create_scratch_dir(spark, "audit")
    )


def alert_mail_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each day's alerts into per-schema emails that stay readable when many tables fail."""
    return mails.split_alert_mails(
        verdicts.alerts(*read_checks_and_watch_list(spark, data_dir))
    )


def result_notification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored result document's route and its HTML email, if one is required."""
    outbox = notifications.run_notifications(
        RESULT_DOCUMENTS.read(spark, data_dir),
        create_scratch_dir(spark, "notifications"),
        ENVELOPE,
    )
    return outbox.select("run_id", "site", "route", "subject", "html")


def site_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one digest per report date across all sites, using only each site's latest run."""
    return documents.digest(
        documents.decode_documents(RESULT_DOCUMENTS.read(spark, data_dir))
    )
