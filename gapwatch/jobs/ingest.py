"""Load raw inputs into typed tables, each with a quarantine table for invalid records.

Loading CSV lines overwrites the deliveries they belong to, so always pass complete deliveries. Logs
and exports overlap and contain late-arriving rows, so loading one only adds rows not yet stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.csv_fields import Reading
from gapwatch.jobs.outputs import (
    document_quarantine_table,
    line_quarantine_table,
    rejected_row_table,
)
from gapwatch.operators import checks, deliveries, exports
from gapwatch.operators.checks import CHECK_SCHEMA
from gapwatch.operators.documents import decode_documents
from gapwatch.period import Period
from gapwatch.sources.tables import RangePartitionedTable, Table
from gapwatch.workspace import cached


def log_row_table(spark: SparkSession, folder: str, name: str = "log_rows") -> Table:
    schema = (
        "file_name string, line_no bigint, tbl_name string, status string, "
        "check_time timestamp_ntz, note string, data_non_exists_time string, repaired boolean, "
        "file_date date"
    )
    return Table(spark, f"{folder}/{name}", schema, "file_date")


def list_row_table(spark: SparkSession, folder: str) -> Table:
    schema = (
        "file_name string, line_no bigint, file_date date, full_tbl_schema_name string, "
        "data_non_exists_time string, cut_schedule string, repaired boolean"
    )
    return Table(spark, f"{folder}/list_rows", schema, "file_date")


def exported_check_table(spark: SparkSession, folder: str) -> Table:
    schema = f"{CHECK_SCHEMA}, watched boolean, watched_untrimmed boolean, exported_name string"
    return Table(spark, f"{folder}/exported_checks", schema)


def day_store(spark: SparkSession, folder: str) -> Table:
    """Return the table of deduplicated checks by day. Its `read` returns a checks DataFrame."""
    return RangePartitionedTable(
        spark, f"{folder}/checks", f"{CHECK_SCHEMA}, copies bigint"
    )


def row_quarantine_table(spark: SparkSession, folder: str, name: str) -> Table:
    return rejected_row_table(spark, f"{folder}/{name}")


def document_table(spark: SparkSession, folder: str) -> Table:
    schema = (
        "run_id bigint, site string, written_at timestamp_ntz, readable boolean, status string, "
        "message string, no_data_tables array<string>, error_data_tables array<string>, "
        "completed_at timestamp_ntz, consistent boolean, written_on date"
    )
    return Table(spark, f"{folder}/documents", schema, "written_on")


def load_log_lines(
    log_lines: DataFrame, folder: str, reading: Reading = Reading.FULL
) -> DataFrame:
    """Load all parseable lines from the log's CSV files, repairing unquoted schedules."""
    table = log_row_table(log_lines.sparkSession, folder)
    records = deliveries.parse_log_records(log_lines, reading)
    return _load_valid_records(log_lines, records, table, folder, "log_rows")


def load_list_lines(list_lines: DataFrame, folder: str) -> DataFrame:
    """Load all parseable watch list snapshot lines, with both full and truncated schedules."""
    table = list_row_table(list_lines.sparkSession, folder)
    records = deliveries.parse_watch_list_records(list_lines)
    return _load_valid_records(list_lines, records, table, folder, "list_rows")


def validate_log_lines(log_lines: DataFrame, folder: str) -> DataFrame:
    """Load only the log lines that need no repair, and return the rest with a rejection reason."""
    spark = log_lines.sparkSession
    records = deliveries.parse_log_records(log_lines)
    accepted = records.filter(deliveries.strict_rejection_reason().isNull())
    log_row_table(spark, folder, "strict_log_rows").replace(accepted, log_lines)
    quarantine = line_quarantine_table(spark, folder, "strict_log_rows")
    quarantine.replace(deliveries.get_strictly_rejected_lines(records), log_lines)
    return quarantine.read()


def load_export(export: DataFrame, watch_list: DataFrame, folder: str) -> DataFrame:
    """Load the database export as checks by day, normalizing names to match the watch list.

    Each row is stored as many times as its highest count in any single export, so overlapping
    exports neither drop nor double-count rows.
    """
    spark = export.sparkSession
    table = exported_check_table(spark, folder)
    rows = exports.export_rows(export).withColumn(
        "reason", exports.export_rejection_reason()
    )
    with_raw_names = rows.withColumn("tbl_name", F.col("exported_name"))
    rejected = with_raw_names.filter(F.col("reason").isNotNull())
    row_quarantine_table(spark, folder, "exported_checks").top_up(rejected)
    accepted = rows.filter(F.col("reason").isNull()).select(
        *checks.CHECK_COLUMNS, "exported_name"
    )
    new_rows = accepted.exceptAll(table.read(accepted).select(*accepted.columns))
    table.append(exports.with_watch_flags(new_rows, watch_list))
    return table.read().drop("exported_name")


def load_log(log: DataFrame, folder: str, period: Period | None = None) -> DataFrame:
    """Merge deduplicated checks into the day-partitioned table, or overwrite a period's partitions.

    Without a period, existing checks are preserved and `copies` is the highest count seen in any
    single load.
    """
    spark = log.sparkSession
    table = day_store(spark, folder)
    rows = log if period is None else checks.filter_log_by_period(log, period)
    row_quarantine_table(spark, folder, "checks").top_up(checks.get_rejected_rows(rows))
    parsed = checks.parse_checks(rows)
    if period is not None:
        table.replace(checks.deduplicate_checks(parsed), period.days())
        return table.read(period.days())
    table.merge(
        parsed, lambda existing, new: checks.deduplicate_checks(new, earlier=existing)
    )
    return table.read()


def load_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Upsert result documents as typed rows, quarantining the raw bodies of unparseable ones."""
    spark = documents.sparkSession
    table = document_table(spark, folder)
    quarantine = document_quarantine_table(spark, folder, "documents")
    with cached(decode_documents(documents)) as decoded:
        table.upsert(decoded, ["run_id"])
        quarantine.add_missing(decoded.filter(~F.col("readable")), ["run_id"])
    return table.read()


def _load_valid_records(
    lines: DataFrame, records: DataFrame, table: Table, folder: str, name: str
) -> DataFrame:
    table.replace(records.filter(~deliveries.is_malformed()), lines)
    line_quarantine_table(table.spark, folder, name).replace(
        deliveries.broken_lines(lines), lines
    )
    return table.read()
