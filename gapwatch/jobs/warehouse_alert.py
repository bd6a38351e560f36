"""Warehouse alert job: run and log table checks, evaluate them and write emails to the outbox."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.statuses import is_alertable
from gapwatch.jobs import checker, daily
from gapwatch.jobs.outputs import RESULT_SCHEMA, Envelope
from gapwatch.operators import mails, results, verdicts, warehouse_checks
from gapwatch.operators.checks import parse_checks
from gapwatch.operators.warehouse_checks import TableSpec
from gapwatch.period import Period
from gapwatch.sources.tables import SmallDailyTable, Table
from gapwatch.workspace import stored


def result_table(spark: SparkSession, folder: str) -> Table:
    """Return the daily JSON result table, with an extra column for tables with expected gaps."""
    schema = f"{RESULT_SCHEMA}, excused_tables array<string>"
    return SmallDailyTable(spark, f"{folder}/results", schema, file_format="json")


def run_warehouse_alert(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    watch_list: DataFrame,
    folder: str,
    envelope: Envelope,
    period: Period | None = None,
) -> DataFrame:
    """Run presence and content checks on the tables, then write each day's result and HTML email.

    If `period` is omitted, it is inferred from the date range across all tables. A rerun overwrites
    the checks, results and emails for the days it covers. Returns each day's result with its email.
    """
    output_table = result_table(spark, folder)
    period = period or _infer_check_period(spark, data_dir, specs)
    checker.check_content(spark, data_dir, specs, folder, period)
    if period is None:
        return mails.with_daily_mail(output_table.read([]))
    checker.check_presence(spark, data_dir, specs, folder, period)

    results_df = stored(
        _build_result_documents(
            checker.read_log(spark, folder, period), watch_list, period
        )
    )
    output_table.replace(results_df)
    emails_df = mails.with_daily_mail(results_df)
    daily.html_outbox(spark, folder).replace(envelope.address(emails_df))
    return emails_df


def _infer_check_period(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec]
) -> Period | None:
    counts_df = checker.run_table_checks(
        spark, data_dir, specs, warehouse_checks.row_counts
    )
    first_day, last_day = counts_df.agg(F.min("data_day"), F.max("data_day")).first()
    return first_day and Period(first_day, last_day).shifted(1)


def _build_result_documents(
    log_df: DataFrame, watch_list: DataFrame, period: Period
) -> DataFrame:
    evaluated_df = stored(
        verdicts.evaluate_checks(
            verdicts.aggregate_table_days(parse_checks(log_df)), watch_list
        )
    )
    calendar_df = period.calendar(log_df.sparkSession).withColumn(
        "has_file", F.lit(True)
    )
    expected_gaps_df = (
        evaluated_df.filter(is_alertable() & F.col("gap_expected"))
        .groupBy("check_day")
        .agg(F.sort_array(F.collect_list("tbl_name")).alias("excused_tables"))
    )
    return (
        results.result_documents(
            results.build_daily_outcomes(evaluated_df, calendar_df)
        )
        .join(expected_gaps_df, "check_day", "left")
        .withColumn("excused_tables", F.coalesce("excused_tables", F.array()))
    )
