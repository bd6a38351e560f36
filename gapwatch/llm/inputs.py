"""Locate the input tables and tokenizer files for the built-in corpus queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gapwatch.sources.datasets import parquet_path
from gapwatch.sources.folders import Folder

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

_SMALL_SPLIT_BYTES = 4 << 20
_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning small inputs that would otherwise leave cores idle."""
    path = parquet_path(data_dir, table_name)
    df = spark.read.parquet(path)
    size_bytes = Folder.at(spark, path).size()
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * _TASK_BYTES <= size_bytes < parallelism * _SMALL_SPLIT_BYTES:
        return df.repartition(min(parallelism, size_bytes // _TASK_BYTES))
    return df


def tokenizer_file(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(folder, file_name)
