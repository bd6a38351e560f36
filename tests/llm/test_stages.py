"""Tests for checkpointing and resuming a multi-stage pipeline."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.stages import Stage, run_stages
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_df


def corpus(spark: SparkSession, data_dir: Path, *texts: str) -> str:
    make_df(spark, enumerate(texts)).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def make_append_stage(name: str, calls: list[str]) -> Stage:
    def append_name(
        _spark: SparkSession, docs_df: DataFrame, _data_dir: str
    ) -> DataFrame:
        calls.append(name)
        return docs_df.withColumn("text", F.concat_ws(" ", "text", F.lit(name)))

    return name, append_name


def test_resumes_from_stage_that_failed_during_write(spark, tmp_path, folder):
    def fail_on_write(
        _spark: SparkSession, docs_df: DataFrame, _data_dir: str
    ) -> DataFrame:
        return docs_df.filter(F.assert_true(F.col("doc_id") == 0).isNull())

    data_dir = corpus(spark, tmp_path, "a", "b")
    calls = []
    stages = [make_append_stage(name, calls) for name in ("first", "second")]
    with pytest.raises(SparkRuntimeException):
        run_stages(spark, [stages[0], ("second", fail_on_write)], data_dir, folder)
    for _ in range(2):
        result_df = run_stages(spark, stages, data_dir, folder)
        assert_same_rows(result_df, [(0, "a first second"), (1, "b first second")])
    assert calls == ["first", "second"]


def test_checkpoint_is_reused_only_for_same_input(spark, tmp_path, folder):
    first, second = (make_append_stage(name, []) for name in ("first", "second"))
    dir_a = corpus(spark, tmp_path / "one", "a")
    dir_b = corpus(spark, tmp_path / "other", "b")
    assert_same_rows(
        run_stages(spark, [first, second], dir_a, folder), [(0, "a first second")]
    )
    assert_same_rows(
        run_stages(spark, [first, second], dir_b, folder), [(0, "b first second")]
    )
    assert_same_rows(run_stages(spark, [second], dir_a, folder), [(0, "a second")])


def test_resuming_empty_checkpoint_preserves_columns(spark, tmp_path, folder):
    data_dir = corpus(spark, tmp_path)
    for _ in range(2):
        result_df = run_stages(
            spark, [make_append_stage("first", [])], data_dir, folder
        )
        assert (result_df.columns, result_df.collect()) == (["doc_id", "text"], [])
