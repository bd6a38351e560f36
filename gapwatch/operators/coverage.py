"""Find coverage gaps between the checker and the watch list that the daily alert cannot detect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.schedules import matches_timestamp
from gapwatch.functions.statuses import HAS_DATA, has_status, is_failing
from gapwatch.functions.text import normalise_table_name
from gapwatch.functions.times import date_range
from gapwatch.operators.checks import TABLE_DAY
from gapwatch.operators.day_sets import explode_days, aggregate_watched_months
from gapwatch.operators.relational import skew_safe_join
from gapwatch.operators.watch_list import (
    list_rows,
    filter_watched,
    get_watched_names,
    with_listed_masks,
)
from gapwatch.period import Period
from gapwatch.workspace import checkpoint_eagerly


def compute_daily_coverage(
    dated_rows: DataFrame, watch_list: DataFrame, period: Period
) -> DataFrame:
    """Return log row counts and watch list coverage for each day of the period."""
    watched_names = get_watched_names(watch_list)
    table_counts = dated_rows.groupBy(*TABLE_DAY).count()
    flagged = table_counts.join(
        watched_names.withColumn("watched", F.lit(1)), "tbl_name", "left"
    )
    daily_counts = checkpoint_eagerly(
        flagged.groupBy("check_day").agg(
            F.sum("count").alias("log_rows"),
            F.sum(F.col("count") * F.col("watched")).alias("watched_checks"),
            F.count("watched").alias("checked_tables"),
        )
    )
    num_watched = watched_names.agg(F.count("*")).scalar()
    latest_day = daily_counts.agg(F.max("check_day")).scalar()
    coverage = (
        period.calendar(dated_rows.sparkSession)
        .join(daily_counts, "check_day", "left")
        .fillna(0)
    )
    return coverage.withColumns(
        {
            "unchecked_tables": num_watched - F.col("checked_tables"),
            "has_checks": F.col("watched_checks") > 0,
            "has_rows_since": F.coalesce(
                F.col("check_day") <= latest_day, F.lit(False)
            ),
        }
    )


def checked_days(checks: DataFrame, watch_list: DataFrame | None) -> DataFrame:
    """Return each `check_day` on which at least one watched table was checked."""
    months = aggregate_watched_months(checks, watch_list)
    return explode_days(
        months.groupBy("month").agg(F.bit_or("checked").alias("checked"))
    )


def find_unchecked_days(
    checks: DataFrame, watch_list: DataFrame | None, period: Period
) -> DataFrame:
    """Return each `check_day` in the period on which no watched table was checked."""
    calendar = period.calendar(checks.sparkSession)
    return calendar.join(checked_days(checks, watch_list), "check_day", "left_anti")


def find_skipped_tables(
    checks: DataFrame, watch_list: DataFrame, period: Period
) -> DataFrame:
    """Return the unchecked watched tables for each day in the period on which the checker ran.

    Rows are generated by exploding the gaps between a table's checked days, so the cost scales with
    the output size rather than tables times days. Each table gets a sentinel row with a null date
    to cover the gap before its first check.
    """
    daily_checks = checks.groupBy("tbl_name", F.col("check_day").alias("last_day")).agg(
        F.max("check_time").alias("last_check_time")
    )
    timeline = filter_watched(daily_checks, watch_list).unionByName(
        get_watched_names(watch_list), allowMissingColumns=True
    )
    next_day = F.lead("last_day").over(
        Window.partitionBy("tbl_name").orderBy("last_day")
    )
    gap_days = date_range(
        F.greatest(F.date_add("last_day", 1), F.lit(period.first)),
        F.least(F.date_sub(next_day, 1), F.lit(period.last)),
    )
    skipped = timeline.withColumn("gap", gap_days).withColumn(
        "check_day", F.explode("gap")
    )
    active_days = checked_days(checks, watch_list).filter(
        period.contains(F.col("check_day"))
    )
    # Safe to broadcast: `active_days` has at most one row per day of the period.
    return skipped.join(F.broadcast(active_days), "check_day", "left_semi").select(
        *TABLE_DAY,
        "last_check_time",
        F.datediff("check_day", "last_day").alias("days_unchecked"),
    )


def find_unlisted_tables(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return checked tables that are not on the watch list.

    `likely_name` is a watched name that differs only in case or surrounding whitespace, if any.
    """
    table_stats = checks.groupBy("tbl_name").agg(
        F.count("*").alias("checks"),
        F.count_if(is_failing()).alias("failing_checks"),
        F.max("check_time").alias("last_check_time"),
    )
    watched_names = get_watched_names(watch_list)
    name_lookup = watched_names.groupBy(
        normalise_table_name("tbl_name").alias("folded")
    ).agg(F.min("tbl_name").alias("likely_name"))
    # Spark would push an anti join below the aggregation and sort a table's checks in one task.
    flagged = table_stats.join(
        watched_names.withColumn("watched", F.lit(True)), "tbl_name", "left"
    )
    unlisted = flagged.filter(F.col("watched").isNull()).drop("watched")
    normalised = unlisted.withColumn("folded", normalise_table_name("tbl_name"))
    return skew_safe_join(normalised, name_lookup, ["folded"], "left").drop("folded")


def compute_freshness(
    checks: DataFrame, watch_list: DataFrame, run_day: date
) -> DataFrame:
    """Return when each watched table last had data and the loads missed since, as of `run_day`.

    A load is due daily at the same time of day as the last success, unless a watch list schedule
    expects a gap at that time.
    """
    latest_checks = (
        checks.filter(F.col("check_day") <= run_day)
        .groupBy("tbl_name")
        .agg(
            F.max("check_time").alias("last_check_time"),
            F.max(F.when(has_status(HAS_DATA), F.col("check_time"))).alias(
                "last_data_time"
            ),
        )
        .withColumn(
            "days_stale",
            F.datediff(F.lit(run_day), F.col("last_data_time").cast("date")),
        )
    )
    schedules = with_listed_masks(list_rows(watch_list).distinct())
    days_stale = F.col("days_stale")
    offsets = F.when(days_stale > 0, F.sequence(F.lit(0), days_stale - 1))
    is_scheduled_gap = matches_timestamp(
        F.col("listed_masks"), F.col("last_data_time"), days_later=F.col("offset")
    )
    gap_offset = F.when(is_scheduled_gap, F.col("offset"))
    return (
        skew_safe_join(schedules, latest_checks, ["tbl_name"], "left")
        .withColumn("offset", F.explode_outer(offsets))
        .groupBy(*latest_checks.columns)
        .agg(
            (days_stale - F.count_distinct(gap_offset))
            .cast("int")
            .alias("missed_loads")
        )
    )
