"""Detect outages, recoveries and flapping from each table's up/down timeline.

A check time is *down* if any check at that time fails, and *up* otherwise; checks with a null
status are ignored. Times have second precision, so a window over one table's distinct times within
a fixed number of days is bounded in size, however often the table is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.statuses import HAS_DATA, has_status, is_failing
from gapwatch.functions.text import schema_of
from gapwatch.functions.times import seconds_between
from gapwatch.operators.checks import TABLE_DAY
from gapwatch.operators.relational import with_positions
from gapwatch.operators.verdicts import judge_failures
from gapwatch.operators.watch_list import filter_watched
from gapwatch.workspace import checkpoint_eagerly

RECOVERY_SCHEMA = (
    "tbl_name string, check_day date, first_failed_at timestamp_ntz, "
    "last_failed_at timestamp_ntz, recovered_at timestamp_ntz, up_times array<timestamp_ntz>"
)


def build_status_timeline(checks: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per table and distinct check time, with `down` and any extra `aggregates`."""
    return (
        checks.filter(F.col("status").isNotNull())
        .groupBy(*TABLE_DAY, "check_time")
        .agg(F.bool_or(is_failing()).alias("down"), *aggregates)
    )


def outages(
    checks: DataFrame, watch_list: DataFrame, block_days: int = 16
) -> DataFrame:
    """Return each watched table's outages: runs of down times ending at the next up time.

    An outage is `unexpected` if any of its failing checks is. Runs are first found within blocks
    of `block_days`. Only a block's first and last segments can cross its boundaries, so only those
    are then sorted and merged across the table's full history.
    """
    # Only failures are joined to the watch list; unwatched tables end up with no down times.
    successes = checks.filter(has_status(HAS_DATA)).withColumn(
        "unexpected", F.lit(False)
    )
    evaluated = judge_failures(checks, watch_list).unionByName(successes)
    down_time = F.when(F.col("down"), F.col("check_time"))
    timeline = build_status_timeline(
        evaluated, F.bool_or("unexpected").alias("unexpected")
    ).select(
        "tbl_name",
        F.floor(F.unix_date("check_day") / block_days).alias("block"),
        F.col("check_time").alias("begins_at"),
        down_time.alias("started_at"),
        down_time.alias("last_down_at"),
        F.when(~F.col("down"), F.col("check_time")).alias("recovered_at"),
        F.col("down").cast("bigint").alias("down_times"),
        "unexpected",
    )
    is_boundary = (F.col("recoveries_before") == 0) | F.col("recovered_at").isNull()
    segments = _merge_outage_segments(timeline, ["tbl_name", "block"]).withColumn(
        "inside_block", F.when(~is_boundary, F.col("block"))
    )
    return (
        _merge_outage_segments(segments, ["tbl_name", "inside_block"])
        .filter(F.col("down_times") > 0)
        .select(
            "tbl_name",
            "started_at",
            "last_down_at",
            "recovered_at",
            "down_times",
            seconds_between(F.col("started_at"), F.col("recovered_at")).alias(
                "duration_seconds"
            ),
            "unexpected",
        )
    )


def compute_recovery_statistics(outages: DataFrame) -> DataFrame:
    """Compute the count and exact duration statistics of unexpected outages per schema."""
    duration = F.col("duration_seconds")
    count = F.col("count")
    histogram = checkpoint_eagerly(
        outages.filter("unexpected")
        .groupBy(schema_of("tbl_name").alias("schema_name"), duration)
        .count()
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("position") * 100 >= F.col("total") * percent, duration)
        )

    return (
        with_positions(histogram, "schema_name", "duration_seconds")
        .groupBy("schema_name")
        .agg(
            F.sum(count).alias("outages"),
            (F.sum(count) - F.max("total")).alias("open_outages"),
            F.try_divide(F.sum(duration * count), F.max("total")).alias("mean_seconds"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            F.max(duration).alias("max_seconds"),
        )
    )


def find_flapping_days(
    checks: DataFrame, watch_list: DataFrame, min_flips: int = 3
) -> DataFrame:
    """Find days when a watched table switched between up and down at least `min_flips` times."""
    was_down = F.lag("down").over(Window.partitionBy(*TABLE_DAY).orderBy("check_time"))
    daily_stats = (
        build_status_timeline(checks)
        .withColumn("flipped", F.col("down") != was_down)
        .groupBy(*TABLE_DAY)
        .agg(
            F.count("*").alias("times"),
            F.count_if("down").alias("down_times"),
            F.count_if("flipped").alias("flips"),
            F.max_by("down", "check_time").alias("ends_down"),
        )
    )
    return filter_watched(daily_stats.filter(F.col("flips") >= min_flips), watch_list)


def aggregate_recovery_states(checks: DataFrame) -> DataFrame:
    """Return each table-day's first and last failure times and the distinct times it had data."""
    failed_at = F.when(is_failing(), F.col("check_time"))
    return checks.groupBy(*TABLE_DAY).agg(
        F.min(failed_at).alias("first_failed_at"),
        F.max(failed_at).alias("last_failed_at"),
        F.collect_set(F.when(has_status(HAS_DATA), F.col("check_time"))).alias(
            "up_times"
        ),
    )


def merge_recovery_states(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge matching `stored` states into the `new` states and compute `recovered_at`.

    Only up times after the last failure are kept, as earlier ones can't affect any future merge.
    """
    previous = stored.select(*TABLE_DAY, F.struct("*").alias("earlier"))
    last_failure = F.col("last_failed_at")
    up_times = F.array_union("up_times", F.coalesce("earlier.up_times", F.array()))
    after_failure = F.filter(
        up_times, lambda time: last_failure.isNull() | (time > last_failure)
    )
    return (
        new.join(previous, TABLE_DAY, "left")
        .withColumn(
            "first_failed_at", F.least("first_failed_at", "earlier.first_failed_at")
        )
        .withColumn(
            "last_failed_at", F.greatest(last_failure, "earlier.last_failed_at")
        )
        .withColumn("up_times", F.sort_array(after_failure))
        .withColumn(
            "recovered_at", F.when(last_failure.isNotNull(), F.get("up_times", 0))
        )
        .drop("earlier")
    )


def _merge_outage_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive timeline segments up to and including each recovery.

    An up time that follows another up time doesn't end an outage and is dropped.
    """
    window = Window.partitionBy(*keys).orderBy("begins_at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    window_columns = {
        "recoveries_before": F.count("recovered_at").over(preceding),
        "was_up": F.lag("recovered_at").over(window).isNotNull(),
    }
    return (
        segments.withColumns(window_columns)
        .filter((F.col("down_times") > 0) | ~F.col("was_up"))
        .groupBy(*keys, "recoveries_before")
        .agg(
            F.min("begins_at").alias("begins_at"),
            F.min("started_at").alias("started_at"),
            F.max("last_down_at").alias("last_down_at"),
            F.max("recovered_at").alias("recovered_at"),
            F.sum("down_times").alias("down_times"),
            F.bool_or("unexpected").alias("unexpected"),
        )
    )
