"""Parse, validate and reconcile the warehouse database's export of the check log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.schedules import matches_timestamp, is_gap_expected, masks_of
from gapwatch.functions.statuses import is_failing, verdict
from gapwatch.functions.text import trim_whitespace
from gapwatch.functions.times import parse_export_time, truncate_to_seconds
from gapwatch.operators.checks import (
    NO_NAME,
    LOGGED_SCHEDULE_COLUMN,
    is_valid_check,
    check_rejection_reason,
)
from gapwatch.operators.relational import (
    with_column_computed_once,
    reduce_by,
    skew_safe_join,
)
from gapwatch.operators.watch_list import get_watched_names
from gapwatch.period import Period


def export_rows(export: DataFrame) -> DataFrame:
    """Trim `tbl_name`, keeping the original as `exported_name`, and parse the check time."""
    trimmed = export.withColumns(
        {"exported_name": F.col("tbl_name"), "_time": trim_whitespace("check_date")}
    ).withColumn("tbl_name", trim_whitespace("tbl_name"))
    parsed = with_column_computed_once(
        trimmed, "check_time", parse_export_time(F.col("_time"))
    )
    return parsed.withColumn("check_day", F.col("check_time").cast("date")).drop(
        "_time"
    )


def export_rejection_reason() -> Column:
    """Return an exported row's rejection reason, or null if valid. Blank names count as missing."""
    return F.when(F.col("tbl_name") == "", NO_NAME).otherwise(check_rejection_reason())


def with_watch_flags(df: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Flag watch list matches on the trimmed (`watched`) and raw (`watched_untrimmed`) names."""
    watched_names = get_watched_names(watch_list)
    for join_key, flag in (
        ("tbl_name", "watched"),
        ("exported_name", "watched_untrimmed"),
    ):
        lookup = watched_names.select(
            F.col("tbl_name").alias(join_key), F.lit(True).alias(flag)
        )
        df = skew_safe_join(df, lookup, [join_key], "left").fillna({flag: False})
    return df


def evaluate_export_failures(export: DataFrame) -> DataFrame:
    """Evaluate each exported failure against its own schedule, at check time and a day earlier."""
    failures = export_rows(export).filter(is_valid_check() & is_failing())
    masks = F.col("masks")
    check_time = F.col("check_time")
    return with_column_computed_once(
        failures, "masks", masks_of(LOGGED_SCHEDULE_COLUMN)
    ).select(
        "tbl_name",
        "status",
        "check_time",
        F.col(LOGGED_SCHEDULE_COLUMN).alias("schedule"),
        verdict(matches_timestamp(masks, check_time)).alias("same_day_verdict"),
        verdict(is_gap_expected(masks, check_time)).alias("prior_day_verdict"),
    )


def reconcile(checks: DataFrame, export: DataFrame, period: Period) -> DataFrame:
    """Return log/export mismatches in the period by table and second, classified in `finding`.

    Both sources share one aggregation, so duplicates are combined map-side before the only shuffle.
    """

    def normalise_source(df: DataFrame, is_export: bool) -> DataFrame:
        return df.filter(is_valid_check() & period.contains(F.col("check_day"))).select(
            trim_whitespace("tbl_name").alias("tbl_name"),
            truncate_to_seconds(F.col("check_time")).alias("check_time"),
            "status",
            F.lit(is_export).alias("exported"),
        )

    def collect_statuses(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("status"))))

    is_export = F.col("exported")
    comparison = reduce_by(
        normalise_source(checks, False).unionByName(
            normalise_source(export_rows(export), True)
        ),
        ["tbl_name", "check_time"],
        collect_statuses(~is_export).alias("log_statuses"),
        collect_statuses(is_export).alias("export_statuses"),
        F.count_if(~is_export).alias("log_rows"),
        F.count_if(is_export).alias("export_rows"),
    )
    finding = (
        F.when(F.col("export_rows") == 0, "log_only")
        .when(F.col("log_rows") == 0, "export_only")
        .when(F.col("log_statuses") != F.col("export_statuses"), "status_differs")
    )
    return comparison.filter(finding.isNotNull()).select(
        "tbl_name",
        "check_time",
        finding.alias("finding"),
        "log_statuses",
        "export_statuses",
        "log_rows",
        "export_rows",
    )
