"""Queries that analyze patterns across the whole check log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.jobs import summaries
from gapwatch.operators import activity, co_failures, log_quality, sketches, trends
from gapwatch.period import Period
from gapwatch.plans.defaults import HISTORY
from gapwatch.plans.inputs import read_checks_and_watch_list, read_checks
from gapwatch.sources.datasets import CHECK_LOG, CHECK_LOG_LINES
from gapwatch.workspace import create_scratch_dir, use_small_splits, stored


def check_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log defects per schema that the alert jobs silently drop or misinterpret."""
    with use_small_splits(spark):
        return stored(
            log_quality.count_defects_by_schema(CHECK_LOG.read(spark, data_dir))
        )


def delivery_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed, repaired and late lines per delivered log file, and flag duplicate files."""
    return log_quality.build_file_report(CHECK_LOG_LINES.read(spark, data_dir))


def failure_note_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the notes of failed checks by pattern to identify common causes."""
    return log_quality.summarize_note_patterns(read_checks(spark, data_dir))


def check_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the start times and durations of checker runs for each schema."""
    return activity.summarize_checker_runs(read_checks(spark, data_dir))


def co_failing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tables within a schema that have bad data on the same days."""
    return co_failures.find_co_failing_pairs(read_checks(spark, data_dir))


def co_failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of tables linked by having bad data on the same days."""
    return co_failures.find_co_failure_groups(read_checks(spark, data_dir))


def approx_similar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each error-prone table to a table in another schema with a similar error history."""
    return co_failures.find_cross_schema_matches(read_checks(spark, data_dir))


def approx_failing_table_counts(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Estimate distinct failing tables over the trailing 1, 7 and 28 days from daily summaries."""
    scratch_dir = create_scratch_dir(spark, "failure-summaries")
    daily_summaries = summaries.summarise_failures(
        CHECK_LOG.read(spark, data_dir), scratch_dir
    )
    return sketches.estimate_trailing_failing_tables(daily_summaries, period)


def approx_arrival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-of-day quantiles of confirmed data arrival per schema and month."""
    return sketches.estimate_arrival_quantiles(
        trends.arrivals(*read_checks_and_watch_list(spark, data_dir))
    )


def approx_frequent_failure_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent failure notes with approximate counts."""
    return sketches.find_frequent_notes(read_checks(spark, data_dir))
