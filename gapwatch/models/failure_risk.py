"""Next-day failure prediction for tables on the watch list."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.functions.schedules import matches_day
from gapwatch.functions.statuses import is_failing
from gapwatch.functions.times import is_weekend, weekday
from gapwatch.models import ModelRun
from gapwatch.operators.checks import TABLE_DAY
from gapwatch.operators.day_sets import explode_days, aggregate_table_months
from gapwatch.operators.relational import spread_by
from gapwatch.operators.watch_list import get_min_schedule_entries, get_watched_names
from gapwatch.period import Period
from gapwatch.sources.folders import Folder
from gapwatch.workspace import checkpoint_eagerly

logger = logging.getLogger(__name__)

FEATURES = (
    "gap_listed",
    "weekend_data",
    "failed_last_time",
    "overall_odds",
    "weekday_odds",
    "gap_odds",
)


def build_risk_features(checks: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Build one row per watched table and check day, with the `failed` label and the `FEATURES`.

    Features use only the calendar, the watch list and the table's prior days. The odds features are
    the log odds of failure over all prior days, over those on the same weekday, and over those with
    the same schedule expectation (`gap_listed`).
    """
    table_months = spread_by(
        aggregate_table_months(checks, failed=is_failing()), "tbl_name"
    )
    data_day = F.date_sub("check_day", 1)
    table_window = Window.partitionBy("tbl_name").orderBy("check_day")
    return (
        explode_days(
            table_months.join(get_min_schedule_entries(watch_list), "tbl_name"),
            "failed",
        )
        .select(
            *TABLE_DAY,
            "failed",
            matches_day(F.col("listed_masks"), data_day).alias("gap_listed"),
            is_weekend(data_day).alias("weekend_data"),
        )
        .withColumns(
            {
                "failed_last_time": F.lag("failed", 1, False).over(table_window),
                "overall_odds": _smoothed_log_odds(),
            }
        )
        .withColumn("weekday_odds", _smoothed_log_odds(weekday(F.col("check_day"))))
        .withColumn("gap_odds", _smoothed_log_odds(F.col("gap_listed")))
    )


def train_and_score(
    checks: DataFrame, watch_list: DataFrame, test_period: Period, folder: str
) -> ModelRun:
    """Train on the days before `test_period`, save the model, then reload it to score the period.

    The metrics are the mean squared error (Brier score) of the model and of a baseline that always
    predicts the training failure rate. They are written last, alongside the model, and serve as its
    completion marker.
    """
    examples = checkpoint_eagerly(
        build_risk_features(
            checks.filter(F.col("check_day") <= test_period.last), watch_list
        )
    )
    is_test = test_period.contains(F.col("check_day"))
    # Features have low cardinality, so fit on their distinct combinations, weighted by count.
    training = checkpoint_eagerly(
        examples.filter(~is_test).groupBy(*FEATURES, "failed").count()
    )

    spark = checks.sparkSession
    model_folder = _get_models_folder(spark, folder).child(
        f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    _fit(training).save(model_folder.path)
    scored = _score_examples(
        examples.filter(is_test), LogisticRegressionModel.load(model_folder.path)
    )
    metrics_df = _compute_error_metrics(scored, training)
    metrics_path = model_folder.child("metrics").path
    metrics_df.write.json(metrics_path)
    metrics = spark.read.json(metrics_path, metrics_df.schema).first().asDict()
    logger.info(
        "Saved the failure model at %s; on the test days: %s",
        model_folder.path,
        metrics,
    )
    return ModelRun(scored, metrics)


def load_latest_model(spark: SparkSession, folder: str) -> LogisticRegressionModel:
    """Load the latest complete model that `train_and_score` saved under `folder`."""
    models_root = _get_models_folder(spark, folder)
    for model_folder in map(
        models_root.child, sorted(models_root.names(), reverse=True)
    ):
        if model_folder.child("metrics/part-*").exists():
            return LogisticRegressionModel.load(model_folder.path)
    raise FileNotFoundError(f"{models_root.path} holds no model; train one first")


def risk_on(
    day: date, checks: DataFrame, watch_list: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Predict each watched table's failure `probability` on `day`, using only earlier checks."""
    pending_checks = get_watched_names(watch_list).withColumn("check_day", F.lit(day))
    history = checks.filter(F.col("check_day") < day)
    examples = build_risk_features(
        history.unionByName(pending_checks, allowMissingColumns=True), watch_list
    )
    return _score_examples(examples.filter(F.col("check_day") == day), model).drop(
        "failed"
    )


def _get_models_folder(spark: SparkSession, folder: str) -> Folder:
    return Folder.at(spark, f"{folder}/failure_risk_models")


def _score_examples(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    return model.transform(examples.withColumn("features", _feature_vector())).select(
        *TABLE_DAY,
        "failed",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )


def _smoothed_log_odds(*partition_columns: Column) -> Column:
    """Return the smoothed log odds of failure on prior days, rounded to the nearest 0.25.

    Computed per table and `partition_columns`.
    """
    history_window = (
        Window.partitionBy("tbl_name", *partition_columns)
        .orderBy("check_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_days = F.count("*").over(history_window)
    n_failures = F.count_if("failed").over(history_window)
    return F.rint(4 * F.log((n_failures + 0.25) / (n_days - n_failures + 0.75))) / 4


def _feature_vector() -> Column:
    return array_to_vector(F.array(*(F.col(name).cast("double") for name in FEATURES)))


def _fit(training: DataFrame) -> LogisticRegressionModel:
    examples = training.select(
        _feature_vector().alias("features"),
        F.col("failed").cast("double").alias("label"),
        "count",
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-3
    )
    return estimator.fit(
        examples.unionByName(_build_prior_examples(training.sparkSession))
    )


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build a weak prior that keeps the fit defined when the history is empty or lacks a class."""
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES)))
    return spark.range(0, 2, numPartitions=1).select(
        zeros.alias("features"),
        F.col("id").cast("double").alias("label"),
        F.lit(1).alias("count"),
    )


def _compute_error_metrics(scored: DataFrame, training: DataFrame) -> DataFrame:
    label = F.col("failed").cast("double")
    failure_rate = F.try_divide(F.sum(label * F.col("count")), F.sum("count"))
    return scored.withColumn("baseline", training.agg(failure_rate).scalar()).agg(
        F.avg((F.col("probability") - label) ** 2).alias("squared_error"),
        F.avg((F.col("baseline") - label) ** 2).alias("baseline_squared_error"),
    )
