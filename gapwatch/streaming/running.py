"""Helpers for building and starting streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gapwatch.sources.feeds import Feed

Stream = DataFrame | Feed

Reloadable = DataFrame | Callable[[], DataFrame]
"""A side input: either a static DataFrame or a function that reloads it for every batch."""


@dataclass(frozen=True)
class LiveJob:
    """A configured stream writer, paired with a function to `read` its current output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, polling for new files at the given trigger interval until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all input that arrived since the last run, stop, and return the stored result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def as_feed(stream: Stream) -> Feed:
    return stream if isinstance(stream, Feed) else Feed(stream)


def current(side_input: Reloadable) -> DataFrame:
    return side_input if isinstance(side_input, DataFrame) else side_input()


def build_foreach_batch_writer(
    feed: Feed, process_batch: Callable[[DataFrame, int], object], output_path: str
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` with each micro-batch and its batch ID.

    The checkpoint is stored next to the output, since neither is valid without the other.
    """
    writer = feed.stream.writeStream.option(
        "checkpointLocation", f"{output_path}_progress"
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(
            feed.load(batch_df, batch_id), batch_id
        )
    )
