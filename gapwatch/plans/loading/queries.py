"""Queries that ingest raw inputs or update tables, and return the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.jobs import archive, ingest, late_deliveries, watch_list_upkeep
from gapwatch.operators.checks import LOGGED_SCHEDULE_COLUMN
from gapwatch.operators.deliveries import get_delivery_dates
from gapwatch.period import Period
from gapwatch.plans.defaults import HISTORY
from gapwatch.sources.datasets import (
    CHECK_EXPORT,
    CHECK_LOG,
    CHECK_LOG_LINES,
    RESULT_DOCUMENTS,
    WATCH_LIST,
    WATCH_LIST_LINES,
)
from gapwatch.workspace import create_scratch_dir


def check_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest check log CSV lines as typed rows, repairing unquoted schedules."""
    scratch_dir = create_scratch_dir(spark, "log-lines")
    return ingest.load_log_lines(
        CHECK_LOG_LINES.read(spark, data_dir), scratch_dir
    ).drop("file_date")


def check_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check log CSV lines that fail strict validation, with the rejection reason."""
    scratch_dir = create_scratch_dir(spark, "strict-log-lines")
    rejected = ingest.validate_log_lines(
        CHECK_LOG_LINES.read(spark, data_dir), scratch_dir
    )
    return rejected.drop("file_date")


def watch_list_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest watch list CSV lines, with schedules in full and as a naive parser truncates them."""
    scratch_dir = create_scratch_dir(spark, "list-lines")
    return ingest.load_list_lines(WATCH_LIST_LINES.read(spark, data_dir), scratch_dir)


def check_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the database export as typed checks, with table names matching the watch list."""
    export = CHECK_EXPORT.read(spark, data_dir)
    watch_list = WATCH_LIST.read(spark, data_dir)
    return ingest.load_export(
        export, watch_list, create_scratch_dir(spark, "export")
    ).drop("check_day")


def check_log_day_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated checks and their occurrence counts into a typed, day-partitioned table."""
    return ingest.load_log(
        CHECK_LOG.read(spark, data_dir), create_scratch_dir(spark, "day-store")
    )


def result_documents_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest result documents as typed rows, flagging malformed or inconsistent ones."""
    scratch_dir = create_scratch_dir(spark, "documents")
    documents = ingest.load_documents(
        RESULT_DOCUMENTS.read(spark, data_dir), scratch_dir
    )
    return documents.drop("written_on")


def check_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered CSV checks into the stored log and return each row with its origin."""
    scratch_dir = create_scratch_dir(spark, "merged-log")
    late_deliveries.seed_merged_log(CHECK_LOG.read(spark, data_dir), scratch_dir)
    merged = late_deliveries.merge_into_log(
        CHECK_LOG_LINES.read(spark, data_dir), scratch_dir
    )
    return merged.select(
        "tbl_name", "check_time", "status", "note", LOGGED_SCHEDULE_COLUMN, "origin"
    )


def table_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed one current-status row per table from the log, then upsert the delivered checks."""
    scratch_dir = create_scratch_dir(spark, "table-status")
    late_deliveries.seed_table_status(CHECK_LOG.read(spark, data_dir), scratch_dir)
    return late_deliveries.upsert_table_status(
        CHECK_LOG_LINES.read(spark, data_dir), scratch_dir
    )


def late_check_restatement(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Return historical alerts that are changed by late-arriving checks."""
    scratch_dir = create_scratch_dir(spark, "restatement")
    log = CHECK_LOG.read(spark, data_dir)
    watch_list = WATCH_LIST.read(spark, data_dir)
    late_deliveries.seed_judged_days(log, watch_list, period, scratch_dir)
    lines = CHECK_LOG_LINES.read(spark, data_dir)
    return late_deliveries.restate_alerts(lines, watch_list, period, scratch_dir).drop(
        "delivered_by"
    )


def watch_list_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-table changes needed to sync the watch list with its latest snapshot."""
    scratch_dir = create_scratch_dir(spark, "watch-list")
    watch_list_upkeep.seed_watch_list(WATCH_LIST.read(spark, data_dir), scratch_dir)
    return watch_list_upkeep.sync_watch_list(
        WATCH_LIST_LINES.read(spark, data_dir), scratch_dir
    )


def watch_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each table's schedule history, with validity intervals, from successive snapshots."""
    scratch_dir = create_scratch_dir(spark, "watch-list-history")
    return watch_list_upkeep.record_history(
        WATCH_LIST_LINES.read(spark, data_dir), scratch_dir
    )


def overwritten_log_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log files after each daily overwrite and return the version ledger."""
    lines = CHECK_LOG_LINES.read(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "log-archive")
    for delivery_date in get_delivery_dates(lines):
        archive.archive_versions(
            lines.filter(lines["file_date"] == delivery_date), scratch_dir
        )
    return archive.version_ledger(spark, scratch_dir).read().drop("content")
