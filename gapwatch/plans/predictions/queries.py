"""Queries that train models on the check history and return their predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapwatch.jobs import predictions
from gapwatch.models import note_status, volume_forecast, weekly_profiles
from gapwatch.period import Period
from gapwatch.plans.defaults import (
    FORECAST_DAYS,
    FORECAST_TRAINING_DAYS,
    MODEL_TEST_DAYS,
    RUN_DAY,
)
from gapwatch.plans.inputs import read_checks_and_watch_list, read_checks
from gapwatch.sources.datasets import CHECK_LOG, WATCH_LIST
from gapwatch.workspace import create_scratch_dir


def next_day_failure_model(
    spark: SparkSession, data_dir: str, *, period: Period = MODEL_TEST_DAYS
) -> DataFrame:
    """Predict the failure probability for each watched table and checked day in `period`."""
    log = CHECK_LOG.read(spark, data_dir)
    watch_list = WATCH_LIST.read(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "failure-risk")
    return predictions.train_failure_risk(
        log, watch_list, period, scratch_dir
    ).predictions


def coming_day_failure_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MODEL_TEST_DAYS,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Predict each watched table's failure probability for the day after `run_day`."""
    log = CHECK_LOG.read(spark, data_dir)
    watch_list = WATCH_LIST.read(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "coming-day-risk")
    predictions.train_failure_risk(log, watch_list, period, scratch_dir)
    return predictions.predict_failure_risk(log, watch_list, run_day, scratch_dir)


def failure_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster watched tables by their weekly failure pattern."""
    profiles = weekly_profiles.build_weekly_profiles(
        *read_checks_and_watch_list(spark, data_dir)
    )
    return weekly_profiles.cluster_profiles(profiles)


def note_status_model(
    spark: SparkSession, data_dir: str, *, period: Period = MODEL_TEST_DAYS
) -> DataFrame:
    """Predict a status from each note, using a model trained on checks before `period`."""
    return note_status.impute_statuses(
        read_checks(spark, data_dir), period.first
    ).predictions


def failure_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = FORECAST_TRAINING_DAYS,
    period: Period = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual counts of failing tables per schema and day in `period`."""
    return volume_forecast.forecast_failures(
        *read_checks_and_watch_list(spark, data_dir), training, period
    )
