"""Streaming sources for files that Spark's built-in file streams handle poorly."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.csv_fields import Reading
from gapwatch.sources import raw_files
from gapwatch.sources.change_tables import BATCH_COLUMN, ChangeTable
from gapwatch.sources.datasets import (
    CHECK_LOG_LINES,
    RESULT_DOCUMENTS,
    Dataset,
    empty_dataframe,
)
from gapwatch.sources.header_csv import read_csv
from gapwatch.sources.tables import HashBucketedTable
from gapwatch.workspace import checkpoint_eagerly


@dataclass(frozen=True)
class Feed:
    """A stream paired with a function that loads input rows from a micro-batch and its batch ID.

    If `rereads` is set, the feed re-emits a file's existing rows whenever the file changes.
    """

    stream: DataFrame
    load: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _batch_id: batch_df
    rereads: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.stream.sparkSession


def stream_files(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    read_files: Callable[[SparkSession, list[str]], DataFrame],
    record: str | None = None,
    pattern: str = "*",
) -> Feed:
    """Stream the files under `path` as they arrive, loading their rows with `read_files`.

    Only file paths are streamed, so a large file can be read in parallel splits. Each path is
    processed once, unless `record` names a state directory, exclusive to this feed, for tracking
    modification times. In that case a file is reread in full whenever it is overwritten.
    """
    if record:
        file_feed = _poll_changed_files(spark, path, pattern, record)
    else:
        file_feed = Feed(raw_files.listing(spark, path, live=True, pattern=pattern))

    def load_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        if paths := raw_files.literal_paths(file_feed.load(batch_df, batch_id)):
            return read_files(batch_df.sparkSession, paths)
        return empty_dataframe(batch_df.sparkSession, dataset.schema)

    return Feed(file_feed.stream, load_batch, rereads=bool(record))


def stream_csv(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    reading: Reading = Reading.FULL,
    options: Mapping[str, str] | None = None,
    record: str | None = None,
) -> Feed:
    """Stream CSV files using `read_csv`; see `stream_files`."""
    read_files = partial(read_csv, dataset=dataset, reading=reading, options=options)
    return stream_files(spark, path, dataset, read_files, record)


def stream_delivered_lines(
    spark: SparkSession, path: str, record: str | None = None
) -> Feed:
    """Stream raw file lines using `read_delivered_lines`; see `stream_files`."""
    return stream_files(
        spark, path, CHECK_LOG_LINES, raw_files.read_delivered_lines, record
    )


def stream_result_files(spark: SparkSession, path: str, job_dir: str) -> Feed:
    """Stream new and overwritten files using `read_result_files`, keeping state under `job_dir`."""

    def read_files(session: SparkSession, paths: list[str]) -> DataFrame:
        return raw_files.read_result_files(session, path, only=paths)

    state_dir = f"{job_dir}/seen_results"
    return stream_files(
        spark, path, RESULT_DOCUMENTS, read_files, state_dir, raw_files.RESULT_FILES
    )


def _poll_changed_files(
    spark: SparkSession, path: str, pattern: str, state_dir: str
) -> Feed:
    """Poll for new or modified files using a rate source, as file streams never revisit a path."""
    schema = f"path string, modified_at timestamp, {BATCH_COLUMN}"

    def load_batch(trigger_df: DataFrame, batch_id: int) -> DataFrame:
        seen_files = ChangeTable(
            HashBucketedTable(trigger_df.sparkSession, state_dir, schema, "path"),
            ["path"],
        )
        current_files = raw_files.listing(
            trigger_df.sparkSession, path, pattern=pattern
        )
        # A replayed batch reprocesses the same files and defers new changes to the next batch.
        attempted_files = seen_files.read(only=F.col("batch") == batch_id)
        if not attempted_files.isEmpty():
            return current_files.join(attempted_files, "path", "left_semi")
        changed_files = checkpoint_eagerly(
            current_files.join(seen_files.read(), current_files.columns, "left_anti")
        )
        if not changed_files.isEmpty():
            seen_files.update(
                changed_files, lambda _existing, changes: changes, batch_id
            )
        return changed_files

    return Feed(
        spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1), load_batch
    )
