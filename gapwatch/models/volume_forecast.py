"""Forecast the daily number of failing tables per schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapwatch.functions.times import weekday
from gapwatch.operators.checks import SCHEMA_DAY
from gapwatch.operators.relational import fill_missing_days
from gapwatch.operators.trends import compute_failure_volumes
from gapwatch.period import Period


def forecast_failures(
    checks: DataFrame,
    watch_list: DataFrame,
    training_period: Period,
    horizon: Period,
    half_life_days: int = 56,
) -> DataFrame:
    """Return `forecast` and `actual` per horizon day for each schema checked during training.

    Failures have weekly seasonality with rare large incidents, so the forecast uses a median,
    which is robust to outliers. It is taken over all training days of the same weekday, with
    weights that halve every `half_life_days`. Days on which the schema was not checked carry no
    information and are excluded. If a weekday has no observations, all weekdays are used instead.
    """
    if horizon.first <= training_period.last:
        raise ValueError("the horizon must begin after the training days")
    day = F.col("check_day")
    volumes = compute_failure_volumes(checks, watch_list).withColumn(
        "checked", F.lit(1)
    )
    is_observed = training_period.contains(day) & (F.col("checked") == 1)
    weight = F.when(
        is_observed,
        F.pow(0.5, F.datediff(F.lit(training_period.last), day) / half_life_days),
    )
    daily = fill_missing_days(
        volumes, "schema_name", Period(training_period.first, horizon.last)
    )
    daily = daily.withColumn("weight", weight)
    daily = _with_weighted_median(
        daily, "of_weekday", Window.partitionBy("schema_name", weekday(day))
    )
    daily = _with_weighted_median(daily, "of_schema", Window.partitionBy("schema_name"))
    return daily.filter(F.col("of_schema").isNotNull() & horizon.contains(day)).select(
        *SCHEMA_DAY,
        F.col("failing_tables").alias("actual"),
        F.coalesce("of_weekday", "of_schema").cast("double").alias("forecast"),
    )


def _with_weighted_median(
    df: DataFrame, output_col: str, window: WindowSpec
) -> DataFrame:
    """Add the lower median of `failing_tables` per window partition, weighted by `weight`."""
    cumulative_weight = F.sum("weight").over(window.orderBy("failing_tables"))
    upper_half = F.when(
        2 * cumulative_weight >= F.sum("weight").over(window), F.col("failing_tables")
    )
    return df.withColumn(output_col, upper_half).withColumn(
        output_col, F.min(output_col).over(window)
    )
