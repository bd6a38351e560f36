"""Incrementally merge new checks into stored state.

Each merge takes stored and new rows with the same schema and is idempotent and order-independent,
so deliveries can arrive late, be batched in any way or be replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.statuses import HAS_DATA, has_status, is_failing
from gapwatch.operators.checks import (
    CHECK_COLUMNS,
    CHECK_SCHEMA,
    LOGGED_SCHEDULE_COLUMN,
    TABLE_DAY,
)
from gapwatch.operators.relational import (
    range_partition,
    newest,
    reduce_by,
    flatten_struct,
)
from gapwatch.operators.verdicts import evaluate_checks, aggregate_table_days

MERGED_LOG_SCHEMA = (
    f"{CHECK_SCHEMA}, in_log boolean, "
    "delivery struct<file_date: date, file_name: string, line_no: bigint>"
)
TABLE_STATUS_SCHEMA = (
    "tbl_name string, check_time timestamp_ntz, status string, note string, "
    "first_check_time timestamp_ntz, last_data_time timestamp_ntz, last_failure_time timestamp_ntz"
)
EVALUATED_CHECK_SCHEMA = (
    f"{CHECK_SCHEMA}, schedule string, gap_expected boolean, alert_status string"
)

_MERGE_KEY = ["check_day", "tbl_name", "check_time", "status"]


def build_initial_merged_log(checks: DataFrame) -> DataFrame:
    """Deduplicate by table, time and status, keeping the minimum (note, logged schedule) pair."""
    details = F.min(F.struct("note", LOGGED_SCHEDULE_COLUMN)).alias("details")
    null_delivery = F.lit(None).cast(
        "struct<file_date: date, file_name: string, line_no: bigint>"
    )
    return _aggregate_by_merge_key(checks, details).withColumns(
        {"in_log": F.lit(True), "delivery": null_delivery}
    )


def as_merged_log(delivered_checks: DataFrame) -> DataFrame:
    """Convert delivered checks to the merged log schema, recording their source file and line."""
    delivery = F.struct("file_date", "file_name", "line_no")
    return delivered_checks.select(
        *CHECK_COLUMNS, F.lit(False).alias("in_log"), delivery.alias("delivery")
    )


def merge_logs(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert by table, time and status, taking the other columns from the latest delivered line."""
    details = F.max(F.struct("delivery", "note", LOGGED_SCHEDULE_COLUMN)).alias(
        "details"
    )
    in_log = F.bool_or("in_log").alias("in_log")
    return _aggregate_by_merge_key(stored.unionByName(delivered), details, in_log)


def origin() -> Column:
    """Return the source of a merged log row: `stored`, `delivered` or `both`."""
    return (
        F.when(F.col("delivery").isNull(), "stored")
        .when(F.col("in_log"), "both")
        .otherwise("delivered")
    )


def table_status(checks: DataFrame) -> DataFrame:
    """Return each table's latest check with its first check, last data and last failure times."""
    check_time = F.col("check_time")
    time_columns = {
        "first_check_time": check_time,
        "last_data_time": F.when(has_status(HAS_DATA), check_time),
        "last_failure_time": F.when(is_failing(), check_time),
    }
    return _aggregate_table_status(checks.withColumns(time_columns))


def merge_table_status(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _aggregate_table_status(stored.unionByName(changes))


def rejudge(stored: DataFrame, checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Re-evaluate the stored table-days together with new checks.

    Each stored row retains its deciding check, so the source log doesn't need to be read again.
    """
    all_checks = stored.select(*CHECK_COLUMNS).unionByName(
        checks.select(*CHECK_COLUMNS)
    )
    return evaluate_checks(aggregate_table_days(all_checks), watch_list)


def diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the table-days whose alert was `raised`, `withdrawn` or `changed`."""

    def select_alerts(evaluated: DataFrame, status_alias: str) -> DataFrame:
        status = F.col("alert_status")
        return evaluated.filter(status.isNotNull()).select(
            *TABLE_DAY, status.alias(status_alias)
        )

    old = F.col("old_status")
    new = F.col("new_status")
    change = (
        F.when(old.isNull(), "raised")
        .when(new.isNull(), "withdrawn")
        .otherwise("changed")
    )
    return (
        select_alerts(before, "old_status")
        .join(select_alerts(after, "new_status"), TABLE_DAY, "full")
        .filter(~old.eqNullSafe(new))
        .withColumn("change", change)
    )


def _aggregate_by_merge_key(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Range-partition and aggregate by merge key, so the write by day can reuse the shuffle."""
    return flatten_struct(
        range_partition(df, _MERGE_KEY).groupBy(*_MERGE_KEY).agg(*aggregates), "details"
    )


def _aggregate_table_status(df: DataFrame) -> DataFrame:
    aggregated = reduce_by(
        df,
        ["tbl_name"],
        newest("check_time", "status", "note").alias("newest"),
        F.min("first_check_time").alias("first_check_time"),
        F.max("last_data_time").alias("last_data_time"),
        F.max("last_failure_time").alias("last_failure_time"),
    )
    return flatten_struct(aggregated, "newest")
