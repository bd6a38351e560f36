"""Streaming queries that run until all available input has been processed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gapwatch.plans.defaults import END_OF_RUN_DAY
from gapwatch.sources.datasets import CHECK_LOG, RESULT_DOCUMENTS, WATCH_LIST
from gapwatch.streaming import alerts, monitoring, notifications
from gapwatch.workspace import create_scratch_dir


def stream_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each watched table from the streaming status board."""
    scratch_dir = create_scratch_dir(spark, "status-board")
    return monitoring.live_status_board(
        *_read_log_stream_and_watch_list(spark, data_dir), scratch_dir
    ).catch_up()


def stream_day_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily results, updated incrementally as checks arrive."""
    scratch_dir = create_scratch_dir(spark, "live-results")
    return alerts.live_day_results(
        *_read_log_stream_and_watch_list(spark, data_dir), scratch_dir
    ).catch_up()


def stream_first_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per table and day, raised on the first unexpected failure."""
    scratch_dir = create_scratch_dir(spark, "first-alerts")
    return alerts.live_first_alerts(
        *_read_log_stream_and_watch_list(spark, data_dir), scratch_dir
    ).catch_up()


def stream_recovery_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recovery notices for tables that failed and received data later the same day."""
    scratch_dir = create_scratch_dir(spark, "recovery-notices")
    return alerts.live_recovery_notices(
        *_read_log_stream_and_watch_list(spark, data_dir), scratch_dir
    ).catch_up()


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of check statuses per schema and hour."""
    log = CHECK_LOG.read_stream(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "hourly-counts")
    return monitoring.live_hourly_counts(log, scratch_dir).catch_up().drop("check_day")


def stream_silent_tables(
    spark: SparkSession, data_dir: str, *, horizon: datetime = END_OF_RUN_DAY
) -> DataFrame:
    """Return intervals longer than 36 hours in which a watched table was not checked."""
    log, watch_list = _read_log_stream_and_watch_list(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "silences")
    return monitoring.live_silences(log, watch_list, scratch_dir, horizon).catch_up()


def stream_result_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending notification for each site and day, accounting for reruns."""
    documents = RESULT_DOCUMENTS.read_stream(spark, data_dir)
    job = notifications.live_notifications(
        documents, create_scratch_dir(spark, "live-notifications")
    )
    return job.catch_up().select("site", "report_date", "run_id", "subject")


def _read_log_stream_and_watch_list(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return CHECK_LOG.read_stream(spark, data_dir), WATCH_LIST.read(spark, data_dir)
