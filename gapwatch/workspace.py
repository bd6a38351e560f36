"""Helpers for materializing intermediate data so that it survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gapwatch.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors can access.

    Only a local session may leave it unset, in which case a session-scoped temp directory is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = Path(tempfile.gettempdir(), f"gapwatch-{uuid.uuid4().hex}").as_uri()
    Folder.at(spark, temp_dir).create_for_session()
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty subdirectory of the shared directory, kept until the application ends."""
    scratch_dir = Folder.at(spark, get_shared_dir(spark)).child(
        f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.create_for_session()
    return scratch_dir.path


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint in the shared directory, truncating lineage."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared directory, truncating lineage.

    Unlike a checkpoint, it is computed once, compressed and columnar, and Spark knows its size
    when choosing a join strategy. Upstream shuffle files are released as soon as it is written.
    To keep the table after the application ends, pass a `path` that does not exist yet.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_dir(spark, 'stored')}/rows"
    with session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    size_match = re.search(
        r"(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES_KEY).lower()
    )
    return int(size_match[1]) * 1024 ** _SIZE_UNITS.index(size_match[2])


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Read files in 16 MB splits for the actions inside the block.

    A sort or wide shuffle holds its entire split in memory, where log data is roughly 15 times
    its Parquet size.
    """
    return session_setting(spark, _MAX_PARTITION_BYTES_KEY, "16m")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
