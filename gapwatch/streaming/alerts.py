"""Streaming jobs that derive alerts and daily results from the check log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.statuses import is_failing
from gapwatch.jobs.outputs import line_quarantine_table
from gapwatch.operators import (
    coverage,
    deliveries,
    merges,
    outages,
    results,
    snapshots,
    verdicts,
)
from gapwatch.operators.checks import TABLE_DAY, parse_checks
from gapwatch.operators.watch_list import filter_watched
from gapwatch.sources.change_tables import BATCH_COLUMN, ChangeTable
from gapwatch.sources.tables import SmallDailyTable, Table
from gapwatch.streaming.running import (
    LiveJob,
    Reloadable,
    Stream,
    as_feed,
    current,
    build_foreach_batch_writer,
)
from gapwatch.workspace import cached


def live_day_results(log: Stream, watch_list: Reloadable, folder: str) -> LiveJob:
    """Maintain the JSON result for each checked day, including late-arriving checks.

    State holds only the failure that determines the verdict for each table and day. A passing
    check can show that the checker ran, but never changes a verdict.
    """
    feed = as_feed(log)
    verdict_table = Table(
        feed.spark, f"{folder}/live_judged_days", merges.EVALUATED_CHECK_SCHEMA
    )
    schema = (
        "check_day date, status string, no_data_tables array<string>, "
        "error_data_tables array<string>"
    )
    result_table = SmallDailyTable(
        feed.spark, f"{folder}/live_results", schema, file_format="json"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        checks_df = parse_checks(batch_df)
        watch_list_df = current(watch_list)
        verdict_table.merge(
            checks_df.filter(is_failing()),
            partial(merges.rejudge, watch_list=watch_list_df),
        )
        with cached(coverage.checked_days(checks_df, watch_list_df)) as days_df:
            verdicts_df = results.with_checked_days(
                verdict_table.read(days_df), days_df
            )
            result_table.replace(results.aggregate_checked_day_outcomes(verdicts_df))

    return LiveJob(
        build_foreach_batch_writer(feed, process_batch, result_table.path),
        result_table.read,
    )


def live_first_alerts(log: Stream, watch_list: Reloadable, folder: str) -> LiveJob:
    """Append one alert per table and day to an outbox, as soon as a check fails unexpectedly.

    Alerts are deduplicated against the outbox itself, so a restart does not emit them again.
    """
    feed = as_feed(log)
    schema = "tbl_name string, check_day date, trigger_time timestamp_ntz, trigger_status string"
    outbox = Table(feed.spark, f"{folder}/first_alert_outbox", schema)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(
            verdicts.get_first_unexpected_failures(
                parse_checks(batch_df), current(watch_list)
            )
        ) as alerts_df:
            outbox.add_missing(alerts_df, TABLE_DAY)

    return LiveJob(
        build_foreach_batch_writer(feed, process_batch, outbox.path), outbox.read
    )


def live_delivery_alerts(
    log_lines: Stream, list_lines: Reloadable, folder: str
) -> LiveJob:
    """Alert on delivered checks, using the watch-list snapshot in effect at delivery time.

    Each alert is written to the outbox once, by the first batch that detects it, and later
    snapshots never retract it. A delivery can span batches, so per-batch triggers are also stored
    separately. Reading the job returns each alert with the earliest trigger of its first delivery.
    """
    feed = as_feed(log_lines)
    schema = (
        "tbl_name string, check_day date, raised_on date, list_date date, "
        "trigger_time timestamp_ntz, trigger_status string"
    )
    outbox = Table(feed.spark, f"{folder}/delivery_alert_outbox", schema)
    trigger_table = Table(
        feed.spark, f"{folder}/delivery_alerts", f"{schema}, {BATCH_COLUMN}"
    )
    alert_table = ChangeTable(trigger_table, TABLE_DAY)
    quarantine = line_quarantine_table(feed.spark, folder, "delivery_alerts")

    def merge_earliest_triggers(
        existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        return snapshots.get_earliest_delivered_triggers(
            existing_df.unionByName(updates_df)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as lines_df:
            quarantine.add_missing(
                deliveries.broken_lines(lines_df), deliveries.LINE_COLUMNS
            )
            with cached(
                snapshots.find_delivery_triggers(lines_df, current(list_lines))
            ) as alerts_df:
                outbox.add_missing(alerts_df, TABLE_DAY)
                alert_table.update(alerts_df, merge_earliest_triggers, batch_id)

    return LiveJob(
        build_foreach_batch_writer(feed, process_batch, outbox.path), alert_table.read
    )


def live_recovery_notices(log: Stream, watch_list: Reloadable, folder: str) -> LiveJob:
    """Maintain a notice for each table and day on which data arrived after the last failure.

    A late-arriving failure can fall between two successes, so the state for each watched table and
    day holds all success timestamps after its last failure. A batch recomputes only the
    (table, day) pairs it has checks for.
    """
    feed = as_feed(log)
    schema = f"{outages.RECOVERY_SCHEMA}, {BATCH_COLUMN}"
    state_table = ChangeTable(
        Table(feed.spark, f"{folder}/recovery_notices", schema), TABLE_DAY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = filter_watched(
            outages.aggregate_recovery_states(parse_checks(batch_df)),
            current(watch_list),
        )
        state_table.update(updates_df, outages.merge_recovery_states, batch_id)

    def read() -> DataFrame:
        # `last_failed_at` never reverts to null, so this filter can run before deduplication.
        failed_df = state_table.read(only=F.col("last_failed_at").isNotNull())
        return failed_df.filter(F.col("recovered_at").isNotNull()).drop("up_times")

    return LiveJob(
        build_foreach_batch_writer(feed, process_batch, state_table.table.path), read
    )
