"""Encode each table's daily flags as monthly bitmasks.

Whether a table was checked, failed or had data on a day takes one bit. Packing a month into one
row lets the log be aggregated without sorting, with up to 31 times fewer rows to shuffle and join.
`explode_days` converts the bitmasks back to daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.operators.watch_list import filter_watched

TABLE_MONTH = ["tbl_name", "month"]


def aggregate_table_months(checks: DataFrame, **conditions: Column) -> DataFrame:
    """Aggregate by table and month into a bitmask of `checked` days and one per condition.

    A day meets a condition if any of its checks does.
    """
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("check_day")
    )
    masks = (
        F.bit_or(F.when(condition, day_bit).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    month = F.trunc("check_day", "month").alias("month")
    return checks.groupBy("tbl_name", month).agg(
        F.bit_or(day_bit).alias("checked"), *masks
    )


def aggregate_watched_months(
    checks: DataFrame, watch_list: DataFrame | None, **conditions: Column
) -> DataFrame:
    """Return `aggregate_table_months` for watched tables, or all tables if `watch_list` is None."""
    months = aggregate_table_months(checks, **conditions)
    return months if watch_list is None else filter_watched(months, watch_list)


def explode_days(months: DataFrame, *mask_cols: str) -> DataFrame:
    """Explode `checked` into one row per `check_day`, converting `mask_cols` to boolean flags."""

    def is_day_bit_set(mask_col: str) -> Column:
        return F.bit_get(mask_col, "_day") == 1

    return (
        months.withColumn("_day", F.explode(F.sequence(F.lit(1), F.lit(31))))
        .filter(is_day_bit_set("checked"))
        .withColumn("check_day", F.date_add("month", F.col("_day") - 1))
        .withColumns({name: is_day_bit_set(name) for name in mask_cols})
        .drop("_day", "month", "checked")
    )
