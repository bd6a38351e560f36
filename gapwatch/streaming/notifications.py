"""Streaming notifications derived from the result documents that sites write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.jobs.outputs import document_quarantine_table
from gapwatch.operators.documents import decode_documents, get_latest_runs
from gapwatch.operators.mails import html_subject
from gapwatch.sources.tables import HashBucketedTable
from gapwatch.streaming.running import (
    LiveJob,
    Stream,
    as_feed,
    build_foreach_batch_writer,
)
from gapwatch.workspace import cached


def live_notifications(documents: Stream, folder: str) -> LiveJob:
    """Maintain one pending notification per site and report date, based on the latest run.

    A run that lists no tables cancels the notification. Its row stays in the outbox as a tombstone
    (`due` is false), so that an older run arriving out of order cannot reactivate it.
    """
    feed = as_feed(documents)
    spark = feed.spark
    schema = (
        "site string, report_date string, run_id bigint, subject string, due boolean, "
        "written_at timestamp_ntz"
    )
    # The report date is untrusted text from a message, so it is unsafe as a directory name.
    outbox = HashBucketedTable(
        spark, f"{folder}/pending_notifications", schema, "report_date", buckets=64
    )
    quarantine = document_quarantine_table(spark, folder, "pending_notifications")

    def merge_latest_runs(existing_df: DataFrame, runs_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(runs_df.select(*existing_df.columns))
        return get_latest_runs(combined_df, F.col("subject"), F.col("due"))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(_runs(batch_df)) as runs_df:
            outbox.merge(runs_df.filter("readable"), merge_latest_runs)
            quarantine.add_missing(runs_df.filter(~F.col("readable")), ["run_id"])

    return LiveJob(
        build_foreach_batch_writer(feed, process_batch, outbox.path),
        lambda: outbox.read().filter("due"),
    )


def _runs(documents: DataFrame) -> DataFrame:
    return decode_documents(documents).select(
        *documents.columns,
        "written_on",
        "readable",
        "report_date",
        html_subject().alias("subject"),
        html_subject().isNotNull().alias("due"),
    )
