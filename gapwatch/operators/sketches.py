"""Approximate aggregations that use bounded-size sketches to avoid large shuffles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.statuses import is_failing
from gapwatch.functions.times import second_of_day
from gapwatch.operators.checks import with_schema_name
from gapwatch.period import Period

# 2^14 registers: at most 16 KiB per day and a standard error of 0.8%.
_HLL_PRECISION = 14

# Pre-merge the per-partition sketches into this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def build_failing_table_sketches(checks: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the failing tables for each day with failures."""
    # Hash the table names because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("tbl_name"), _HLL_PRECISION)
    return checks.filter(is_failing()).groupBy("check_day").agg(sketch.alias("sketch"))


def estimate_failing_tables(daily_sketches: DataFrame, period: Period) -> DataFrame:
    """Return one row with the estimated number of distinct `tables` that failed in the period."""
    period_sketches = daily_sketches.filter(period.contains(F.col("check_day")))
    return period_sketches.agg(
        _estimate_distinct_tables(F.col("sketch")).alias("tables")
    )


def estimate_trailing_failing_tables(
    daily_sketches: DataFrame, period: Period, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate the distinct failing tables in each trailing window, per day in the period."""
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
    lookback_calendar = period.calendar(daily_sketches.sparkSession).withColumn(
        "age", day_offsets
    )
    sketches = daily_sketches.withColumnRenamed("check_day", "summary_day")

    def estimate_for_window(days: int) -> Column:
        window_sketches = F.when(F.col("age") < days, F.col("sketch"))
        return _estimate_distinct_tables(window_sketches).alias(f"tables_{days}d")

    return (
        lookback_calendar.join(
            sketches, F.col("summary_day") == F.date_sub("check_day", "age"), "left"
        )
        .groupBy("check_day")
        .agg(*map(estimate_for_window, window_sizes))
    )


def estimate_arrival_quantiles(
    arrivals: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of the second of day when data is first confirmed, per schema and month.

    Each quantile is an observed arrival time with a relative rank error of at most `1 / accuracy`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        second_of_day(F.col("arrived_at")), probabilities, accuracy
    )
    return (
        with_schema_name(arrivals)
        .groupBy("schema_name", F.trunc("check_day", "month").alias("month"))
        .agg(
            F.count("*").alias("arrivals"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_notes(checks: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the notes that make up at least `min_share` of all failure notes, in one pass.

    The frequent-items sketch is sized to keep the frequency error below `min_share / 5`. A cutoff
    of `0.75 * min_share` therefore includes every frequent note and none below `min_share / 2`.
    The long tail of one-off notes is never shuffled.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
        "sketch"
    )
    global_summary = (
        checks.filter(is_failing() & F.col("note").isNotNull())
        .select("note", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(note, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("checks"),
        )
        # Use a constant key: on an empty log, a global aggregate would merge zero sketches and fail.
        .groupBy(F.lit("all"))
        .agg(merged_sketch, F.sum("checks").alias("total_checks"))
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return global_summary.select(
        estimates.alias("note", "estimated_checks"), "total_checks"
    ).filter(F.col("estimated_checks") >= F.col("total_checks") * 0.75 * min_share)


def _estimate_distinct_tables(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
