"""Alert and failure trends over time.

All metrics start from one row per table and day or per schema and day, so window sizes are bounded
by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.statuses import (
    ERROR_DATA,
    HAS_DATA,
    KNOWN_STATUSES,
    NO_DATA,
    has_status,
    is_failing,
)
from gapwatch.functions.text import schema_of
from gapwatch.functions.times import second_of_day, weekday
from gapwatch.operators.checks import SCHEMA_DAY, TABLE_DAY, with_schema_name
from gapwatch.operators.day_sets import explode_days, aggregate_watched_months
from gapwatch.operators.relational import fill_missing_days, newest, reduce_by
from gapwatch.operators.verdicts import (
    is_alerted,
    evaluate_checks,
    aggregate_table_days,
)
from gapwatch.operators.watch_list import filter_watched
from gapwatch.period import Period


def flag_failed_days(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return one row per watched table and checked day, flagging whether any check `failed`."""
    return explode_days(
        aggregate_watched_months(checks, watch_list, failed=is_failing()), "failed"
    )


def compute_failure_volumes(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Count `failing_tables` for each schema and day on which a watched table was checked."""
    return (
        with_schema_name(flag_failed_days(checks, watch_list))
        .groupBy(*SCHEMA_DAY)
        .agg(F.count_if("failed").alias("failing_tables"))
    )


def find_alert_streaks(
    alerts: DataFrame, period: Period, min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive alerted days in the period, marked `ongoing` if they reach its end."""
    row_number = F.row_number().over(
        Window.partitionBy("tbl_name").orderBy("check_day")
    )
    return (
        alerts.filter(period.contains(F.col("check_day")))
        .withColumn("streak", F.date_sub("check_day", row_number))
        .groupBy("tbl_name", "streak")
        .agg(
            F.min("check_day").alias("first_day"),
            F.max("check_day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.count_if(has_status(ERROR_DATA)).cast("int").alias("error_days"),
            (F.max("check_day") == period.last).alias("ongoing"),
        )
        .filter(F.col("days") >= min_days)
        .drop("streak")
    )


def detect_alert_changes(evaluated: DataFrame, period: Period) -> DataFrame:
    """Classify the day-over-day change in each table's alert status during the period.

    `evaluated` must include the day before the period. An alert that is no longer raised is
    `cleared` only if the table was checked again; otherwise it is `unchecked`.
    """
    table_window = Window.partitionBy("tbl_name").orderBy("check_day")

    def is_checked(day_offset: int) -> Column:
        adjacent_day = F.lead("check_day", day_offset).over(table_window)
        return adjacent_day.eqNullSafe(F.date_add("check_day", day_offset))

    status = F.col("alert_status")
    previous_status = F.col("previous_status")
    change = (
        F.when(previous_status.isNull(), "new")
        .when(status.isNull(), "cleared")
        .when(status == previous_status, "ongoing")
        .otherwise("changed")
    )
    current_day = F.struct(
        "check_day", status.alias("status"), previous_status, change.alias("change")
    )
    unchecked_next_day = F.struct(
        F.date_add("check_day", 1).alias("check_day"),
        F.lit(None).cast("string").alias("status"),
        status.alias("previous_status"),
        F.lit("unchecked").alias("change"),
    )
    window_columns = {
        "previous_status": F.when(is_checked(-1), F.lag(status).over(table_window)),
        "skipped_next": ~is_checked(1),
    }
    change_rows = F.array(
        current_day, F.when(F.col("skipped_next"), unchecked_next_day)
    )
    return (
        evaluated.withColumns(window_columns)
        .select("tbl_name", F.inline(change_rows))
        .filter(
            period.contains(F.col("check_day"))
            & F.coalesce("status", previous_status).isNotNull()
        )
    )


def compute_monthly_availability(evaluated: DataFrame) -> DataFrame:
    """Compute the monthly share of alert-free checked days at table, schema and overall level."""
    counts = {
        "checked_days": F.count("*"),
        "no_data_days": F.count_if(F.col("alert_status") == NO_DATA),
        "error_days": F.count_if(F.col("alert_status") == ERROR_DATA),
    }
    table_months = evaluated.groupBy(
        F.trunc("check_day", "month").alias("month"), "tbl_name"
    ).agg(*(count.alias(name) for name, count in counts.items()))
    group_keys = ["month", "schema_name", "tbl_name"]
    rollup = (
        with_schema_name(table_months)
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    level = (
        F.when(F.col("tbl_name").isNotNull(), "table")
        .when(F.col("schema_name").isNotNull(), "schema")
        .otherwise("all")
    )
    available_days = F.col("checked_days") - F.col("no_data_days") - F.col("error_days")
    return rollup.select(
        "month",
        level.alias("level"),
        "schema_name",
        "tbl_name",
        *counts,
        (available_days / F.col("checked_days")).alias("availability"),
    )


def aggregate_schema_days(evaluated: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `checked_tables`, `alerted_tables` and any extra aggregates per schema and day."""
    return (
        with_schema_name(evaluated)
        .groupBy(*SCHEMA_DAY)
        .agg(
            F.count("*").alias("checked_tables"),
            F.count("alert_status").alias("alerted_tables"),
            *extra_aggs,
        )
    )


def compute_rolling_alert_rates(
    evaluated: DataFrame, period: Period, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute the share of tables alerted in each trailing window, per schema and day in `period`."""
    schema_window = Window.partitionBy("schema_name").orderBy("check_day")

    def compute_rate(days: int) -> Column:
        trailing_window = schema_window.rowsBetween(1 - days, Window.currentRow)
        return F.try_divide(
            F.sum("alerted_tables").over(trailing_window),
            F.sum("checked_tables").over(trailing_window),
        )

    schema_days = fill_missing_days(
        aggregate_schema_days(evaluated), "schema_name", period
    )
    return schema_days.withColumns(
        {f"rate_{size}d": compute_rate(size) for size in window_sizes}
    )


def rank_most_alerted_tables(
    checks: DataFrame, watch_list: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each schema's `top_n` tables by alerted days.

    `recovered_days` counts the alerted days on which data arrived after the deciding failure.
    """
    last_data_time = F.max(F.when(has_status(HAS_DATA), F.col("check_time"))).alias(
        "last_data_time"
    )
    failures = aggregate_table_days(checks, last_data_time).filter(is_failing())
    alerts = evaluate_checks(failures, watch_list).filter(is_alerted())
    table_stats = alerts.groupBy("tbl_name").agg(
        F.count("*").alias("alert_days"),
        F.count_if(F.col("last_data_time") > F.col("check_time")).alias(
            "recovered_days"
        ),
    )
    # Add the schema subtotal as a row with a null table name, which always ranks first.
    # It provides the denominator for the share without a window over all of a schema's tables.
    group_keys = ["schema_name", "tbl_name"]
    with_totals = (
        with_schema_name(table_stats)
        .groupingSets([group_keys, group_keys[:1]], *group_keys)
        .agg(*(F.sum(name).alias(name) for name in ("alert_days", "recovered_days")))
    )
    rank_window = Window.partitionBy("schema_name").orderBy(
        F.desc("alert_days"), "tbl_name"
    )
    return (
        with_totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n + 1)
        .select(
            "schema_name",
            (F.col("place") - 1).alias("position"),
            "tbl_name",
            "alert_days",
            "recovered_days",
            (F.col("alert_days") / F.max("alert_days").over(rank_window)).alias(
                "alert_share"
            ),
        )
        .filter(F.col("position") > 0)
    )


def count_status_transitions(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Count transitions between a table's final statuses on consecutive days, per schema."""
    last_status = newest("check_time", "status")["status"]
    daily_statuses = reduce_by(
        checks.filter(F.col("status").isNotNull()),
        TABLE_DAY,
        F.when(last_status.isin(KNOWN_STATUSES), last_status)
        .otherwise("OTHER")
        .alias("status"),
    )
    table_window = Window.partitionBy("tbl_name").orderBy("check_day")
    transitions = filter_watched(daily_statuses, watch_list).select(
        schema_of("tbl_name").alias("schema_name"),
        F.col("status").alias("from_status"),
        F.lead("status").over(table_window).alias("to_status"),
        F.datediff(F.lead("check_day").over(table_window), "check_day").alias(
            "days_apart"
        ),
    )
    from_status_window = Window.partitionBy("schema_name", "from_status")
    return (
        transitions.filter(F.col("days_apart") == 1)
        .groupBy("schema_name", "from_status", "to_status")
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "probability",
            F.col("transitions") / F.sum("transitions").over(from_status_window),
        )
    )


def detect_failure_spikes(
    volumes: DataFrame,
    lookback_weeks: int = 8,
    min_history: int = 4,
    factor: int = 2,
    margin: int = 3,
) -> DataFrame:
    """Return days with at least `factor` times the baseline count of failing tables, plus `margin`.

    The baseline is the median for the same weekday over the previous `lookback_weeks`.
    """
    baseline_window = (
        Window.partitionBy("schema_name", weekday(F.col("check_day")))
        .orderBy(F.unix_date("check_day"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    with_baseline = volumes.withColumns(
        {
            "history_days": F.count("*").over(baseline_window).cast("int"),
            "usual": F.percentile("failing_tables", 0.5).over(baseline_window),
        }
    )
    return with_baseline.filter(
        (F.col("history_days") >= min_history)
        & (F.col("failing_tables") >= F.col("usual") * factor + margin)
    )


def arrivals(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the time data was first confirmed, per watched table and day with data."""
    daily_arrivals = (
        checks.filter(has_status(HAS_DATA))
        .groupBy(*TABLE_DAY)
        .agg(F.min("check_time").alias("arrived_at"))
    )
    return filter_watched(daily_arrivals, watch_list)


def find_delayed_arrivals(
    arrivals: DataFrame,
    lookback_rows: int = 14,
    min_history: int = 7,
    min_delay_seconds: int = 3600,
) -> DataFrame:
    """Return arrivals that are at least `min_delay_seconds` later than the table's baseline.

    The baseline is the latest time of day among the table's previous `lookback_rows` arrivals.
    """
    baseline_window = (
        Window.partitionBy("tbl_name")
        .orderBy("check_day")
        .rowsBetween(-lookback_rows, -1)
    )
    with_delay = arrivals.withColumn(
        "second", second_of_day(F.col("arrived_at"))
    ).select(
        *arrivals.columns,
        F.count("*").over(baseline_window).alias("compared_days"),
        (F.col("second") - F.max("second").over(baseline_window)).alias(
            "delay_seconds"
        ),
    )
    return with_delay.filter(
        (F.col("compared_days") >= min_history)
        & (F.col("delay_seconds") >= min_delay_seconds)
    )
