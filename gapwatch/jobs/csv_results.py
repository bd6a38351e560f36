"""Compute daily results directly from raw CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.csv_fields import Reading
from gapwatch.jobs.outputs import line_quarantine_table
from gapwatch.operators import deliveries, results, snapshots, verdicts
from gapwatch.period import Period
from gapwatch.sources.tables import SmallDailyTable, Table


def delivery_result_table(spark: SparkSession, folder: str) -> Table:
    schema = (
        "check_day date, outcome string, status string, no_data_tables array<string>, "
        "error_data_tables array<string>"
    )
    return SmallDailyTable(
        spark, f"{folder}/delivery_results", schema, file_format="json"
    )


def run_delivery_results(
    log_lines: DataFrame,
    list_lines: DataFrame,
    period: Period,
    folder: str,
    reading: Reading = Reading.FULL,
) -> DataFrame:
    """Write one JSON result per day, based on that day's files and the latest watch list."""
    spark = log_lines.sparkSession
    lines = log_lines.filter(period.contains(F.col("file_date")))
    snapshot = snapshots.get_latest_snapshot_lines(list_lines)
    line_quarantine_table(spark, folder, "delivery_results_log").replace(
        deliveries.broken_lines(lines), period.days()
    )
    line_quarantine_table(spark, folder, "delivery_results_list").replace(
        deliveries.broken_lines(snapshot), snapshot
    )
    on_time_checks = deliveries.parse_delivered_checks(lines, reading).filter(
        "check_day = file_date"
    )
    watch_list = snapshots.get_latest_watch_list(list_lines, reading)
    evaluated = verdicts.evaluate_checks(
        verdicts.aggregate_table_days(on_time_checks), watch_list
    )
    table = delivery_result_table(spark, folder)
    table.replace(
        results.build_daily_outcomes(
            evaluated, deliveries.build_delivery_calendar(lines, period)
        )
    )
    return table.read(period.days())
