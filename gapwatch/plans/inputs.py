"""Input readers shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.jobs.inputs import AlertInputs
from gapwatch.operators import verdicts
from gapwatch.operators.checks import parse_checks
from gapwatch.period import Period
from gapwatch.sources.datasets import CHECK_LOG, WATCH_LIST


def get_alert_inputs(data_dir: str) -> AlertInputs:
    return AlertInputs(
        CHECK_LOG.path(data_dir), WATCH_LIST.path(data_dir), file_format="parquet"
    )


def read_checks(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    return parse_checks(CHECK_LOG.read(spark, data_dir), period)


def read_checks_and_watch_list(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    return read_checks(spark, data_dir, period), WATCH_LIST.read(spark, data_dir)


def judged_days(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Evaluate the daily alert rule for each watched table on every day it was checked."""
    checks, watch_list = read_checks_and_watch_list(spark, data_dir, period)
    return verdicts.evaluate_checks(verdicts.aggregate_table_days(checks), watch_list)
