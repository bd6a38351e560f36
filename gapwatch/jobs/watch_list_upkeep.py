"""Sync the watch list table and its history with the delivered snapshots."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapwatch.jobs.ledger import FileLedger
from gapwatch.jobs.outputs import line_quarantine_table
from gapwatch.operators import deliveries, snapshots
from gapwatch.sources.datasets import WATCH_LIST
from gapwatch.sources.tables import HashBucketedTable, Table
from gapwatch.workspace import checkpoint_eagerly

logger = logging.getLogger(__name__)


def watch_list_table(spark: SparkSession, folder: str) -> HashBucketedTable:
    """Return the watch list table, keyed by `tbl_name`; `conflicting` flags multiple schedules."""
    schema = "tbl_name string, schedule string, conflicting boolean"
    return HashBucketedTable(spark, f"{folder}/watch_list", schema)


def action_table(spark: SparkSession, folder: str) -> HashBucketedTable:
    """Return the table that records the latest sync's action for each table name."""
    schema = "tbl_name string, action string, old_schedule string, new_schedule string"
    return HashBucketedTable(spark, f"{folder}/watch_list_actions", schema)


def history_table(spark: SparkSession, folder: str) -> HashBucketedTable:
    schema = "tbl_name string, valid_from date, valid_to date, schedule string"
    return HashBucketedTable(spark, f"{folder}/watch_list_history", schema)


def snapshot_table(spark: SparkSession, folder: str) -> Table:
    """Return the history's source table. Each file, even if empty, has a null-name marker row."""
    schema = f"file_name string, {WATCH_LIST.schema}, file_date date"
    return Table(spark, f"{folder}/watch_list_snapshots", schema, "file_date")


def seed_watch_list(watch_list: DataFrame, folder: str) -> None:
    """Overwrite the watch list table with the given watch list."""
    watch_list_table(watch_list.sparkSession, folder).overwrite(
        snapshots.resolve_schedules(watch_list)
    )


def sync_watch_list(list_lines: DataFrame, folder: str) -> DataFrame:
    """Sync the watch list table to the latest snapshot and return the action per table name.

    A header-only file is a snapshot of an empty list. If `list_lines` is empty, no snapshot was
    delivered and the table is left unchanged.
    """
    spark = list_lines.sparkSession
    target_table = watch_list_table(spark, folder)
    audit_table = action_table(spark, folder)
    if list_lines.isEmpty():
        logger.warning(
            "No snapshot was delivered; %s stays as it is.", target_table.path
        )
        return snapshots.compute_sync_actions(target_table.read(), target_table.read())
    lines_df = snapshots.get_latest_snapshot_lines(list_lines)
    line_quarantine_table(spark, folder, "watch_list").replace(
        deliveries.broken_lines(lines_df), lines_df
    )
    latest_df = checkpoint_eagerly(
        snapshots.resolve_schedules(deliveries.parse_watch_list_records(lines_df))
    )
    audit_table.overwrite(
        snapshots.compute_sync_actions(target_table.read(), latest_df)
    )
    target_table.overwrite(latest_df)
    if conflict_count := latest_df.filter("conflicting").count():
        logger.warning(
            "Names with several schedules: %d, marked in %s.",
            conflict_count,
            target_table.path,
        )
    return audit_table.read()


def get_conflicting_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return table names that had schedule conflicts in the last sync, with the chosen schedule."""
    return (
        watch_list_table(spark, folder).read().filter("conflicting").drop("conflicting")
    )


def record_history(list_lines: DataFrame, folder: str) -> DataFrame:
    """Update the SCD Type 2 history from unprocessed snapshot files.

    Files may arrive out of order, and a snapshot may span several files. The history is rebuilt
    from the earliest date with a new or modified file.
    """
    spark = list_lines.sparkSession
    file_key = list(deliveries.FILE_KEY)
    target_table = history_table(spark, folder)
    source_table = snapshot_table(spark, folder)
    ledger = FileLedger(spark, f"{folder}/watch_list_history_files")
    target_table.recover()
    pending_df = ledger.pending(list_lines)
    if changed_dates := deliveries.get_delivery_dates(pending_df):
        records_df = deliveries.parse_watch_list_records(
            list_lines.join(pending_df, file_key, "left_semi")
        )
        source_table.upsert(
            records_df.unionByName(pending_df, allowMissingColumns=True), file_key
        )
        replay_dates = [
            day
            for day in map(date.fromisoformat, source_table.partitions())
            if day >= changed_dates[0]
        ]
        rolled_back_df = snapshots.roll_back_history(
            target_table.read(), changed_dates[0]
        )
        history_df = snapshots.extend_history(
            rolled_back_df, source_table.read(replay_dates), replay_dates
        )
        target_table.rewrite(history_df, target_table.partitions())
        ledger.record(pending_df)
    return target_table.read()
