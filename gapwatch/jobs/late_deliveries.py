"""Update stored tables incrementally from CSV deliveries, without rereading the log.

Each table is seeded once from the log. Deliveries can then be applied idempotently, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.jobs.ledger import FileLedger
from gapwatch.jobs.outputs import line_quarantine_table
from gapwatch.operators import deliveries, merges, verdicts
from gapwatch.operators.checks import TABLE_DAY, is_valid_check, parse_checks
from gapwatch.period import Period
from gapwatch.sources.tables import HashBucketedTable, RangePartitionedTable, Table
from gapwatch.workspace import cached, checkpoint_eagerly


def merged_log_table(spark: SparkSession, folder: str) -> Table:
    return RangePartitionedTable(
        spark, f"{folder}/merged_log", merges.MERGED_LOG_SCHEMA
    )


def status_table(spark: SparkSession, folder: str) -> Table:
    return HashBucketedTable(
        spark, f"{folder}/table_status", merges.TABLE_STATUS_SCHEMA
    )


def evaluated_day_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of deciding checks by day. Rows with an `alert_status` are alerts."""
    return Table(spark, f"{folder}/judged_days", merges.EVALUATED_CHECK_SCHEMA)


def restatement_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of changed alerts, partitioned by each run's latest delivery date."""
    schema = (
        "tbl_name string, check_day date, old_status string, new_status string, change string, "
        "delivered_by date"
    )
    return Table(spark, f"{folder}/restatements", schema, "delivered_by")


def seed_merged_log(log: DataFrame, folder: str) -> None:
    """Write the log partitioned by day, deduplicated on table, time and status."""
    merged_log_table(log.sparkSession, folder).replace(
        merges.build_initial_merged_log(parse_checks(log))
    )


def merge_into_log(log_lines: DataFrame, folder: str) -> DataFrame:
    """Upsert delivered checks into the stored log, rewriting only the affected day partitions."""
    spark = log_lines.sparkSession
    table = merged_log_table(spark, folder)
    with cached(deliveries.parse_log_records(log_lines)) as records:
        rejected = deliveries.get_rejected_lines(records)
        line_quarantine_table(spark, folder, "merged_log").add_missing(
            rejected, deliveries.LINE_COLUMNS
        )
        table.merge(
            merges.as_merged_log(records.filter(is_valid_check())), merges.merge_logs
        )
    return table.read().withColumn("origin", merges.origin())


def seed_table_status(log: DataFrame, folder: str) -> None:
    """Aggregate the log to one row per table and merge it into the status table."""
    changes = merges.table_status(parse_checks(log))
    status_table(log.sparkSession, folder).merge(changes, merges.merge_table_status)


def upsert_table_status(
    log_lines: DataFrame, folder: str, deliveries_per_step: int = 31
) -> DataFrame:
    """Apply unprocessed files to the status table, oldest delivery first.

    Files are recorded only after their batch is upserted, so a retry repeats at most one batch.
    """
    spark = log_lines.sparkSession
    table = status_table(spark, folder)
    ledger = FileLedger(spark, f"{folder}/table_status_files")
    pending = ledger.pending(log_lines)
    dates = deliveries.get_delivery_dates(pending)
    for start in range(0, len(dates), deliveries_per_step):
        in_batch = F.col("file_date").isin(dates[start : start + deliveries_per_step])
        changes = merges.table_status(
            deliveries.parse_delivered_checks(log_lines.filter(in_batch))
        )
        table.merge(changes, merges.merge_table_status)
        ledger.record(pending.filter(in_batch))
    return table.read()


def seed_judged_days(
    log: DataFrame, watch_list: DataFrame, period: Period, folder: str
) -> None:
    """Evaluate and store a period's deciding checks, including its alerts."""
    evaluated = verdicts.evaluate_checks(
        verdicts.get_deciding_checks(parse_checks(log, period)), watch_list
    )
    evaluated_day_table(log.sparkSession, folder).replace(evaluated, period.days())


def restate_alerts(
    log_lines: DataFrame, watch_list: DataFrame, period: Period, folder: str
) -> DataFrame:
    """Apply late-arriving checks to a period's stored days and report the alerts that changed.

    Only table-days that received a failing check are re-evaluated. The report is written first, so
    an interrupted run never leaves corrected days without a report.
    """
    spark = log_lines.sparkSession
    table = evaluated_day_table(spark, folder)
    report = restatement_table(spark, folder)
    table.recover()
    delivered_by = deliveries.get_delivery_dates(log_lines)[-1:]
    late_checks = deliveries.parse_delivered_checks(log_lines).filter(
        period.contains(F.col("check_day"))
    )
    failures = checkpoint_eagerly(verdicts.get_deciding_checks(late_checks))
    if affected_days := table.partitions_of(failures):
        existing = table.read(affected_days).join(failures, TABLE_DAY, "left_semi")
        updated = checkpoint_eagerly(merges.rejudge(existing, failures, watch_list))
        changes = merges.diff_alerts(existing, updated)
        report.upsert(
            changes.withColumn("delivered_by", F.lit(delivered_by[0])), TABLE_DAY
        )
        table.upsert(updated, TABLE_DAY)
    return report.read(delivered_by)
