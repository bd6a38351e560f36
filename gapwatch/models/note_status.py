"""Imputation of missing check statuses from note text."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.statuses import KNOWN_STATUSES
from gapwatch.functions.text import normalise_note, mask_numbers
from gapwatch.models import ModelRun
from gapwatch.workspace import checkpoint_eagerly

logger = logging.getLogger(__name__)

_TOKEN_PATTERN = r"[\p{L}\p{M}_]+|\S"


def fit_note_model(checks: DataFrame) -> PipelineModel:
    """Fit Naive Bayes in a single pass on the hashed tokens of notes with a known status.

    Notes that differ only in their numbers are aggregated into one weighted example. An empty
    example per status keeps all three classes in the model, even if the history lacks some.
    """
    label = F.array_position(F.lit(KNOWN_STATUSES), F.col("status")) - 1
    examples = (
        checks.filter(F.col("status").isin(KNOWN_STATUSES) & F.col("note").isNotNull())
        .groupBy(mask_numbers("note").alias("text"), label.alias("label"))
        .count()
    )
    priors = checks.sparkSession.range(0, len(KNOWN_STATUSES), numPartitions=1).select(
        F.lit("").alias("text"), F.col("id").alias("label"), F.lit(1).alias("count")
    )
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=_TOKEN_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=1 << 14, binary=True
        ),
        NaiveBayes(weightCol="count", smoothing=0.1),
    ]
    training = examples.unionByName(priors).withColumn("text", normalise_note("text"))
    return Pipeline(stages=stages).fit(checkpoint_eagerly(training))


def predict_statuses(notes: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `predicted_status` of each non-null `note`."""
    texts = notes.withColumn("text", normalise_note(mask_numbers("note")))
    predicted_status = F.get(F.lit(KNOWN_STATUSES), F.col("prediction").cast("int"))
    return model.transform(texts).select(
        *notes.columns, predicted_status.alias("predicted_status")
    )


def impute_statuses(checks: DataFrame, test_start: date) -> ModelRun:
    """Learn before `test_from`, then predict each note of a test check or a check without status.

    The metrics are the share of test checks predicted right, per logged status.
    """
    is_test = F.col("check_day") >= test_start
    model = fit_note_model(checks.filter(~is_test))
    status = F.col("status")
    notes = (
        checks.filter(F.col("note").isNotNull())
        .filter(status.isNull() | (is_test & status.isin(KNOWN_STATUSES)))
        .groupBy("note")
        .agg(
            F.count_if(status.isNull()).alias("null_status_checks"),
            F.count(status).alias("test_checks"),
            *(
                F.count_if(status == known_status).alias(known_status)
                for known_status in KNOWN_STATUSES
            ),
        )
    )
    predictions = checkpoint_eagerly(predict_statuses(notes, model))
    accuracy = _accuracy_by_status(predictions)
    logger.info(
        "Share of test checks whose status the note model gets right: %s", accuracy
    )
    return ModelRun(predictions.drop(*KNOWN_STATUSES), accuracy)


def _accuracy_by_status(predictions: DataFrame) -> dict[str, float | None]:
    accuracy_exprs = (
        F.try_divide(
            F.sum(
                F.when(F.col("predicted_status") == status, F.col(status)).otherwise(0)
            ),
            F.sum(status),
        ).alias(status)
        for status in KNOWN_STATUSES
    )
    return predictions.agg(*accuracy_exprs).first().asDict()
