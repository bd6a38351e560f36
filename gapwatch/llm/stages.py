"""Run corpus stages in sequence with checkpoints, so an interrupted run can resume."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gapwatch.llm.inputs import read_table
from gapwatch.sources.folders import Folder
from gapwatch.workspace import stored

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

# Readers skip folders whose names start with an underscore.
_SUCCESS_MARKER = "_finished"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Run the stages on the `documents` in `data_dir`, saving each result under `checkpoint_dir`.

    If a previous run completed a stage on the same input, its output is reused. Inputs are
    identified by path, so documents modified in place need a new checkpoint directory. Each attempt
    writes its own Parquet table, and output from interrupted attempts is neither read nor deleted.
    """
    docs = read_table(spark, data_dir, "documents")
    input_path = data_dir
    for name, stage in stages:
        input_id = uuid.uuid5(uuid.NAMESPACE_URL, input_path).hex
        attempts_dir = (
            Folder.at(spark, checkpoint_dir).child(name).child(f"from-{input_id}")
        )
        if table := _find_completed_attempt(attempts_dir):
            docs = spark.read.parquet(table.path)
        else:
            table = attempts_dir.child(f"attempt-{uuid.uuid4().hex}")
            docs = stored(stage(spark, docs, data_dir), table.path)
            table.child(_SUCCESS_MARKER).create()
        logger.info("The result of %s is in %s.", name, table.path)
        input_path = table.path
    return docs


def _find_completed_attempt(attempts_dir: Folder) -> Folder | None:
    tables = map(attempts_dir.child, sorted(attempts_dir.names()))
    return next(
        (table for table in tables if table.child(_SUCCESS_MARKER).exists()), None
    )
