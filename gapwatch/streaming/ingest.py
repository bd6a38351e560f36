"""Streaming ingestion of the check log's CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.times import timestamp_literal
from gapwatch.jobs.outputs import line_quarantine_table
from gapwatch.operators import deliveries
from gapwatch.operators.checks import CHECK_COLUMNS, CHECK_SCHEMA, is_valid_check
from gapwatch.sources.tables import Table
from gapwatch.streaming.running import (
    LiveJob,
    Stream,
    as_feed,
    build_foreach_batch_writer,
)
from gapwatch.workspace import cached


def live_checks(log_lines: Stream, folder: str) -> LiveJob:
    """Store deduplicated checks partitioned by day, and quarantine invalid lines.

    Checks are deduplicated against the output table, so a file redelivered months later adds
    nothing and no streaming state accumulates. Each batch is compared only with the existing
    checks in its own time range.
    """
    feed = as_feed(log_lines)
    check_table = Table(feed.spark, f"{folder}/live_checks", CHECK_SCHEMA)
    quarantine = line_quarantine_table(feed.spark, folder, "live_checks")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(deliveries.parse_log_records(batch_df)) as records_df:
            checks_df = records_df.filter(is_valid_check()).select(*CHECK_COLUMNS)
            time_col = F.col("check_time")
            if (
                daily_bounds := checks_df.groupBy("check_day")
                .agg(F.min(time_col), F.max(time_col))
                .collect()
            ):
                days, min_times, max_times = zip(*daily_bounds, strict=True)
                scan_filter = time_col.between(
                    timestamp_literal(min(min_times)), timestamp_literal(max(max_times))
                )
                check_table.add_missing(
                    checks_df.distinct(), CHECK_COLUMNS, days, scan_filter
                )
            quarantine.add_missing(
                deliveries.get_rejected_lines(records_df), deliveries.LINE_COLUMNS
            )

    return LiveJob(
        build_foreach_batch_writer(feed, process_batch, check_table.path),
        check_table.read,
    )
