"""Compact daily summaries for querying any date range without scanning the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.operators import sketches
from gapwatch.operators.checks import parse_checks
from gapwatch.period import Period
from gapwatch.sources.tables import SmallDailyTable, Table


def summary_table(spark: SparkSession, folder: str) -> Table:
    return SmallDailyTable(
        spark, f"{folder}/failure_summaries", "check_day date, sketch binary"
    )


def summarise_failures(
    log: DataFrame, folder: str, period: Period | None = None
) -> DataFrame:
    """Write a sketch of the failing tables for each day in a period, or in the whole log."""
    checks = parse_checks(log, period)
    table = summary_table(log.sparkSession, folder)
    partitions = checks if period is None else period.days()
    table.replace(sketches.build_failing_table_sketches(checks), partitions)
    return table.read()


def count_failing_tables(spark: SparkSession, folder: str, period: Period) -> int:
    """Estimate the number of distinct tables that failed in a period."""
    summaries = summary_table(spark, folder).read(period.days())
    return sketches.estimate_failing_tables(summaries, period).first()["tables"]
