"""The daily alert rule.

A watched table's *deciding check* is its latest failing check of the day, with ties broken by
ascending status, note and schedule. The table is *alerted* if that check is NO_DATA or ERROR_DATA
and the effective schedule expects no gap one day before the check. A later HAS_DATA check doesn't
clear the failure.

The log is aggregated to one row per table and day before it is joined to the watch list, so
frequently checked tables don't skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions import messages
from gapwatch.functions.schedules import WeekdayNumbering, gap_expected_by, masks_of
from gapwatch.functions.statuses import is_alertable, is_failing, verdict
from gapwatch.functions.times import data_time, weekday
from gapwatch.operators.checks import LOGGED_SCHEDULE_COLUMN, TABLE_DAY
from gapwatch.operators.relational import (
    with_column_computed_once,
    newest,
    reduce_by,
    skew_safe_join,
    flatten_struct,
)
from gapwatch.operators.watch_list import (
    get_min_schedule_entries,
    get_intersected_schedule_entries,
)

VERDICT_COLUMNS = ("schedule", "gap_expected", "alert_status")


def latest_check(among: Column | None = None) -> Column:
    """Return an aggregate that selects the latest check using the rule's tie-breaking order.

    The minimum logged schedule also yields the minimum effective schedule, regardless of the watch
    list, so the check can be selected before the join.
    """
    return newest("check_time", "status", "note", LOGGED_SCHEDULE_COLUMN, among=among)


def aggregate_table_days(checks: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per table and check day, with its deciding check and any extra aggregates.

    The check's columns are null on days without failures. The result is itself a valid checks
    DataFrame, so stored table days can be re-aggregated incrementally with new checks.
    """
    # Most checks pass, so null out their unused text columns to reduce the data being sorted.
    text_columns = {
        name: F.when(is_failing(), F.col(name))
        for name in ("note", LOGGED_SCHEDULE_COLUMN)
    }
    deciding_check = latest_check(among=is_failing()).alias("deciding")
    table_days = reduce_by(
        checks.withColumns(text_columns), TABLE_DAY, deciding_check, *aggregates
    )
    return flatten_struct(table_days, "deciding")


def get_deciding_checks(checks: DataFrame, *aggregates: Column) -> DataFrame:
    """Apply `aggregate_table_days` to failing checks only, omitting days without failures."""
    return aggregate_table_days(checks.filter(is_failing()), *aggregates)


def evaluate_checks(
    checks: DataFrame,
    watch_list: DataFrame | None,
    numbering: WeekdayNumbering = WeekdayNumbering.SATURDAY_ZERO,
) -> DataFrame:
    """Filter deciding checks to watched tables and add the `VERDICT_COLUMNS`.

    These are the effective `schedule`, `gap_expected`, and `alert_status`, which is the check's
    status if it triggers an alert and null otherwise. If `watch_list` is None, every table is
    evaluated against its logged schedule.
    """
    if watch_list is None:
        return _with_verdict(
            checks,
            F.col(LOGGED_SCHEDULE_COLUMN),
            masks_of(LOGGED_SCHEDULE_COLUMN, numbering),
        )
    entries = get_min_schedule_entries(watch_list, numbering=numbering)
    return evaluate_checks_with_entries(checks, entries, ["tbl_name"], numbering)


def evaluate_checks_with_entries(
    checks: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    numbering: WeekdayNumbering = WeekdayNumbering.SATURDAY_ZERO,
) -> DataFrame:
    """Like `evaluate_checks`, but join on `keys` to the output of `get_min_schedule_entries`."""
    logged = F.col(LOGGED_SCHEDULE_COLUMN)
    listed = F.col("listed_schedule")
    use_logged = F.col("inherits") & (
        listed.isNull() | logged.isNull() | (logged < listed)
    )
    return _with_verdict(
        checks.join(entries, list(keys)),
        F.when(use_logged, logged).otherwise(listed),
        F.when(use_logged, masks_of(LOGGED_SCHEDULE_COLUMN, numbering)).otherwise(
            F.col("listed_masks")
        ),
    ).drop("listed_schedule", "listed_masks", "inherits")


def is_alerted() -> Column:
    return F.col("alert_status").isNotNull()


def alerts(checks: DataFrame, watch_list: DataFrame | None) -> DataFrame:
    """Return the deciding check for each alerted table and day."""
    return evaluate_checks(get_deciding_checks(checks), watch_list).filter(is_alerted())


def judge_failures(
    checks: DataFrame, watch_list: DataFrame, keys: Sequence[str] = ("tbl_name",)
) -> DataFrame:
    """Return the failing checks of watched tables, each evaluated independently of other checks.

    A failure is `unexpected` if at least one of its effective schedules expects no gap.
    """
    failures = skew_safe_join(
        checks.filter(is_failing()),
        get_intersected_schedule_entries(watch_list, keys),
        keys,
    )
    logged_masks = F.when(F.col("inherits"), masks_of(LOGGED_SCHEDULE_COLUMN))
    expected_by_all = gap_expected_by("shared_masks") & (
        ~F.col("inherits") | gap_expected_by("own_masks")
    )
    return with_column_computed_once(failures, "own_masks", logged_masks).select(
        *checks.columns, (~expected_by_all).alias("unexpected")
    )


def get_first_unexpected_failures(
    checks: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """Return the earliest unexpected NO_DATA or ERROR_DATA check per watched table and day."""
    unexpected = judge_failures(checks.filter(is_alertable()), watch_list).filter(
        "unexpected"
    )
    trigger = F.struct(
        F.col("check_time").alias("trigger_time"),
        F.col("status").alias("trigger_status"),
    )
    return flatten_struct(
        reduce_by(unexpected, TABLE_DAY, F.min(trigger).alias("trigger")), "trigger"
    )


def explain_verdicts(evaluated_checks: DataFrame) -> DataFrame:
    """Return evaluated checks with their data timestamp, its weekday and a verdict label."""
    data_timestamp = data_time(F.col("check_time"))
    return evaluated_checks.select(
        *TABLE_DAY,
        "status",
        "check_time",
        "note",
        "schedule",
        data_timestamp.alias("data_time"),
        weekday(data_timestamp).alias("data_weekday"),
        verdict(F.col("gap_expected")).alias("verdict"),
    )


def build_audit_lines(evaluated_checks: DataFrame) -> DataFrame:
    """Build an audit message per alertable failure explaining why it was alerted or suppressed."""
    template_args = (
        F.col("tbl_name"),
        F.date_sub("check_day", 1),
        F.coalesce("schedule", F.lit("")),
    )
    reason = F.when(
        F.col("gap_expected"),
        messages.format_template(messages.AUDIT_MATCH, *template_args),
    ).otherwise(messages.format_template(messages.AUDIT_UNMATCH, *template_args))
    return evaluated_checks.filter(is_alertable()).select(
        *TABLE_DAY,
        "status",
        verdict(F.col("gap_expected")).alias("verdict"),
        reason.alias("reason"),
    )


def _with_verdict(checks: DataFrame, schedule: Column, masks: Column) -> DataFrame:
    gap_expected = gap_expected_by("_masks")
    alert_status = F.when(is_alertable() & ~gap_expected, F.col("status"))
    columns = dict(
        zip(VERDICT_COLUMNS, (schedule, gap_expected, alert_status), strict=True)
    )
    return (
        with_column_computed_once(checks, "_masks", masks)
        .withColumns(columns)
        .drop("_masks")
    )
