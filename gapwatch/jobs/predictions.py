"""Periodic training of the failure risk model and daily scoring with its latest version."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gapwatch.models import ModelRun, failure_risk
from gapwatch.operators.checks import filter_log_until, parse_checks
from gapwatch.period import Period
from gapwatch.sources.tables import Table


def risk_table(spark: SparkSession, folder: str) -> Table:
    schema = "tbl_name string, check_day date, probability double"
    return Table(spark, f"{folder}/failure_risk", schema)


def train_failure_risk(
    log: DataFrame, watch_list: DataFrame, period: Period, folder: str
) -> ModelRun:
    """Train on the days before `period` and save the model with its holdout error on `period`."""
    checks = parse_checks(filter_log_until(log, period.last))
    return failure_risk.train_and_score(checks, watch_list, period, folder)


def predict_failure_risk(
    log: DataFrame, watch_list: DataFrame, run_day: date, folder: str
) -> DataFrame:
    """Write each watched table's failure probability for the day after `run_day`."""
    spark = log.sparkSession
    next_day = run_day + timedelta(days=1)
    checks = parse_checks(filter_log_until(log, run_day))
    model = failure_risk.load_latest_model(spark, folder)
    table = risk_table(spark, folder)
    table.replace(failure_risk.risk_on(next_day, checks, watch_list, model), [next_day])
    return table.read([next_day])
