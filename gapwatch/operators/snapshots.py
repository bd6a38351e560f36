"""Watch list snapshots and history. Files with the same `file_date` form one full snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.csv_fields import Reading
from gapwatch.functions.statuses import is_alertable
from gapwatch.operators.checks import TABLE_DAY
from gapwatch.operators.deliveries import (
    parse_delivered_checks,
    get_delivery_dates,
    parse_watch_list_records,
)
from gapwatch.operators.relational import (
    with_column_computed_once,
    reduce_by,
    flatten_struct,
)
from gapwatch.operators.verdicts import (
    get_deciding_checks,
    is_alerted,
    evaluate_checks_with_entries,
    judge_failures,
)
from gapwatch.operators.watch_list import get_min_schedule_entries, list_rows

DELETE = "delete"
KEEP = "keep"


def get_latest_snapshot_lines(lines: DataFrame) -> DataFrame:
    latest_date = lines.agg(F.max("file_date")).scalar()
    return lines.filter(F.col("file_date") == latest_date)


def get_latest_watch_list(
    lines: DataFrame, reading: Reading = Reading.FULL
) -> DataFrame:
    """Return the latest snapshot in the two-column watch list schema."""
    records = parse_watch_list_records(get_latest_snapshot_lines(lines), reading)
    return records.select("full_tbl_schema_name", "data_non_exists_time")


def resolve_schedules(watch_list: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by table name and `extra_keys`, keeping the minimum non-null `schedule`, if any.

    `conflicting` flags groups with more than one schedule, counting null as a distinct value.
    """
    min_schedule = F.min("listed_schedule")
    max_schedule = F.max("listed_schedule")
    has_null = F.bool_or(F.col("listed_schedule").isNull())
    return (
        list_rows(watch_list)
        .groupBy("tbl_name", *extra_keys)
        .agg(
            min_schedule.alias("schedule"),
            (
                min_schedule.isNotNull() & (has_null | (min_schedule != max_schedule))
            ).alias("conflicting"),
        )
    )


def compute_sync_actions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two resolved watch lists into an insert, update, delete or keep `action` per table."""

    def prepare_join_side(df: DataFrame, label: str) -> DataFrame:
        schedule = F.col("schedule").alias(f"{label}_schedule")
        return df.select("tbl_name", schedule, F.lit(True).alias(f"in_{label}"))

    action = (
        F.when(F.col("in_old").isNull(), "insert")
        .when(F.col("in_new").isNull(), DELETE)
        .when(F.col("old_schedule").eqNullSafe(F.col("new_schedule")), KEEP)
        .otherwise("update")
    )
    return (
        prepare_join_side(old, "old")
        .join(prepare_join_side(new, "new"), "tbl_name", "full")
        .select("tbl_name", action.alias("action"), "old_schedule", "new_schedule")
    )


def roll_back_history(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the history as it was before any snapshot from `cutoff_date` onward was applied."""
    restored_valid_to = F.when(F.col("valid_to") < cutoff_date, F.col("valid_to"))
    return history.filter(F.col("valid_from") < cutoff_date).withColumn(
        "valid_to", restored_valid_to
    )


def extend_history(
    history: DataFrame, records: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Merge the snapshot records for `dates` into the SCD Type 2 history in one pass.

    All `dates` must be later than the existing history. A history row holds a table's `schedule`
    from `valid_from` (inclusive) to `valid_to` (exclusive, null while current). Open rows act as
    snapshot number 0, and each run of consecutive snapshot numbers with the same schedule becomes
    one validity interval.
    """
    snapshot_dates = _date_array(dates)
    snapshot_rows = resolve_schedules(records, "file_date").select(
        "tbl_name",
        "schedule",
        F.col("file_date").alias("valid_from"),
        F.array_position(snapshot_dates, F.col("file_date"))
        .cast("int")
        .alias("number"),
    )
    is_open = F.col("valid_to").isNull()
    open_rows = history.filter(is_open).drop("valid_to").withColumn("number", F.lit(0))
    schedule_window = Window.partitionBy("tbl_name", "schedule").orderBy("number")
    intervals = (
        open_rows.unionByName(snapshot_rows)
        .withColumn("run", F.col("number") - F.row_number().over(schedule_window))
        .groupBy("tbl_name", "schedule", "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.get(snapshot_dates, F.max("number")).alias("valid_to"),
        )
    )
    return history.filter(~is_open).unionByName(intervals.drop("run"))


def alerts_as_of_snapshots(checks: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each day's alerts under the snapshot in effect that day, identified by `list_date`.

    Resolving the snapshot date first turns the as-of lookup into an equi-join.
    """
    snapshot_date = _effective_snapshot_date(lines, "check_day")
    join_keys = ["tbl_name", "list_date"]
    entries = get_min_schedule_entries(
        parse_watch_list_records(lines).withColumnRenamed("file_date", "list_date"),
        join_keys,
    )
    failures = with_column_computed_once(
        get_deciding_checks(checks), "list_date", snapshot_date
    )
    return (
        evaluate_checks_with_entries(failures, entries, join_keys)
        .filter(is_alerted())
        .select(*TABLE_DAY, "status", "check_time", "schedule", "list_date")
    )


def find_delivery_triggers(
    log_lines: DataFrame, watch_list_lines: DataFrame
) -> DataFrame:
    """Find alert triggers, evaluating each check under the snapshot in effect at its delivery.

    Triggers are deduplicated with `get_earliest_delivered_triggers`.
    """
    alertable = parse_delivered_checks(log_lines).filter(is_alertable())
    failures = with_column_computed_once(
        alertable, "list_date", _effective_snapshot_date(watch_list_lines, "file_date")
    )
    snapshot_dates = [
        day for (day,) in failures.select("list_date").dropna().distinct().collect()
    ]
    records = parse_watch_list_records(
        watch_list_lines.filter(F.col("file_date").isin(snapshot_dates))
    )
    join_keys = ["tbl_name", "list_date"]
    evaluated = judge_failures(
        failures, records.withColumnRenamed("file_date", "list_date"), join_keys
    )
    column_renames = {
        "file_date": "raised_on",
        "check_time": "trigger_time",
        "status": "trigger_status",
    }
    return get_earliest_delivered_triggers(
        evaluated.filter("unexpected").withColumnsRenamed(column_renames)
    )


def get_earliest_delivered_triggers(triggers: DataFrame) -> DataFrame:
    """Return the earliest unexpected failure in the first delivery with one, per table and day."""
    earliest_trigger = F.min(
        F.struct("raised_on", "list_date", "trigger_time", "trigger_status")
    )
    return flatten_struct(
        reduce_by(triggers, TABLE_DAY, earliest_trigger.alias("first")), "first"
    )


def _effective_snapshot_date(lines: DataFrame, date_col: str) -> Column:
    """Return the latest snapshot date on or before `date_col`, or null if there is none."""
    snapshot_dates = _date_array(get_delivery_dates(lines))
    return F.array_max(
        F.filter(snapshot_dates, lambda snapshot_date: snapshot_date <= F.col(date_col))
    )


def _date_array(dates: Sequence[date]) -> Column:
    return F.lit(list(dates)).cast("array<date>")
