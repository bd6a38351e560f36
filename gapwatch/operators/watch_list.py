"""Operators for joining checks to the watch list.

The list is maintained manually, so a table may appear several times with different schedules. It
also grows with the warehouse, so nothing here forces a broadcast.

A table can have any number of checks, so checks are joined with `skew_safe_join`. Rows already
aggregated by table and day use a plain join, whose partitioning later per-table steps reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions import schedules
from gapwatch.functions.reuse import built_once
from gapwatch.functions.schedules import WeekdayNumbering
from gapwatch.operators.checks import LOGGED_SCHEDULE_COLUMN
from gapwatch.operators.relational import skew_safe_join


def list_rows(watch_list: DataFrame) -> DataFrame:
    """Rename columns to `tbl_name` and `listed_schedule` and drop null names, keeping duplicates."""
    renamed = watch_list.withColumnsRenamed(
        {"full_tbl_schema_name": "tbl_name", "data_non_exists_time": "listed_schedule"}
    )
    return renamed.filter(F.col("tbl_name").isNotNull())


def with_listed_masks(
    entries: DataFrame, numbering: WeekdayNumbering = WeekdayNumbering.SATURDAY_ZERO
) -> DataFrame:
    """Compile `listed_schedule` to masks before the join to avoid recompiling it for each check."""
    return entries.withColumn(
        "listed_masks", schedules.masks_of("listed_schedule", numbering)
    )


def get_watched_names(watch_list: DataFrame) -> DataFrame:
    return list_rows(watch_list).select("tbl_name").distinct()


def filter_watched(df: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Filter rows already aggregated by table and day to watched tables, without duplicating any."""
    # Spark would push a semi join below the aggregation and look up every individual check.
    return df.join(get_watched_names(watch_list), "tbl_name")


def get_min_schedule_entries(
    watch_list: DataFrame,
    keys: Sequence[str] = ("tbl_name",),
    numbering: WeekdayNumbering = WeekdayNumbering.SATURDAY_ZERO,
) -> DataFrame:
    """Return one row per key with its minimum schedule, following the tie-breaking order.

    `inherits` is true if any row for the key has no schedule and so falls back to the logged one.
    """
    entries = (
        list_rows(watch_list)
        .groupBy(*keys)
        .agg(F.min("listed_schedule").alias("listed_schedule"), _inherits_schedule())
    )
    return with_listed_masks(entries, numbering)


def get_intersected_schedule_entries(
    watch_list: DataFrame, keys: Sequence[str] = ("tbl_name",)
) -> DataFrame:
    """Return one row per key with `inherits` and `shared_masks`, the intersection of its schedules.

    This lets callers test whether *any* schedule excludes a timestamp without a row per schedule.
    """
    shared_masks = schedules.intersection(
        F.col("listed_masks"), F.col("listed_schedule").isNotNull()
    )
    return (
        with_listed_masks(list_rows(watch_list))
        .groupBy(*keys)
        .agg(shared_masks.alias("shared_masks"), _inherits_schedule())
    )


def pair_with_list_rows(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return one row per check and matching watch list row, with the effective `schedule`.

    `schedule_source` records where the schedule came from, and `gap_expected` whether it matches
    the check's data timestamp.
    """
    joined = skew_safe_join(
        checks, with_listed_masks(list_rows(watch_list)), ["tbl_name"]
    )
    logged = F.col(LOGGED_SCHEDULE_COLUMN)
    listed = F.col("listed_schedule")
    source = (
        F.when(listed.isNotNull(), "list")
        .when(logged.isNotNull(), "log")
        .otherwise("none")
    )
    return joined.select(
        *checks.columns,
        F.coalesce(listed, logged).alias("schedule"),
        source.alias("schedule_source"),
        _pair_expects_gap().alias("gap_expected"),
    )


def checks_in_gaps(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return watched checks for which any effective schedule expects a gap, once per check."""
    entries = with_listed_masks(list_rows(watch_list).distinct())
    return skew_safe_join(
        checks, entries, ["tbl_name"], "left_semi", also=_pair_expects_gap()
    )


@built_once
def _pair_expects_gap() -> Column:
    """Return whether the listed schedule, or the logged one as a fallback, expects a gap."""
    logged_masks = F.array(schedules.masks_of(LOGGED_SCHEDULE_COLUMN))
    logged_expects_gap = F.exists(
        logged_masks,
        lambda masks: schedules.is_gap_expected(masks, F.col("check_time")),
    )
    use_logged = (
        F.col("listed_schedule").isNull() & F.col(LOGGED_SCHEDULE_COLUMN).isNotNull()
    )
    return F.when(use_logged, logged_expects_gap).otherwise(
        schedules.gap_expected_by("listed_masks")
    )


def _inherits_schedule() -> Column:
    return F.bool_or(F.col("listed_schedule").isNull()).alias("inherits")
