"""Streaming views of the check log for dashboards. Each batch appends only the rows it changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.statuses import HAS_DATA, KNOWN_STATUSES, has_status
from gapwatch.functions.times import timestamp_literal
from gapwatch.operators import activity, verdicts
from gapwatch.operators.checks import (
    LOGGED_SCHEDULE_COLUMN,
    check_digest,
    parse_checks,
    with_schema_name,
)
from gapwatch.operators.relational import reduce_by, flatten_struct
from gapwatch.operators.watch_list import filter_watched, get_watched_names
from gapwatch.sources.change_tables import BATCH_COLUMN, ChangeTable
from gapwatch.sources.tables import NUM_BUCKETS, HashBucketedTable, Table
from gapwatch.streaming.running import (
    LiveJob,
    Reloadable,
    Stream,
    as_feed,
    current,
    build_foreach_batch_writer,
)
from gapwatch.workspace import cached, checkpoint_eagerly


def live_status_board(
    log: Stream, watch_list: Reloadable, folder: str, buckets: int = NUM_BUCKETS
) -> LiveJob:
    """Maintain one row per watched table with its latest check and the derived `state`.

    The latest checks of unwatched tables are stored with a null state, in case those tables are
    added to the watch list later.
    """
    feed = as_feed(log)
    schema = (
        "tbl_name string, check_time timestamp_ntz, status string, note string, schedule string, "
        f"state string, {LOGGED_SCHEDULE_COLUMN} string, {BATCH_COLUMN}"
    )
    table = HashBucketedTable(
        feed.spark, f"{folder}/status_board", schema, buckets=buckets
    )
    status_table = ChangeTable(table, ["tbl_name"])
    state = (
        F.when(has_status(HAS_DATA), "ok")
        .when(F.col("gap_expected"), "expected_gap")
        .otherwise("failing")
    )

    def get_latest_checks(checks_df: DataFrame) -> DataFrame:
        per_table_df = reduce_by(
            checks_df, ["tbl_name"], verdicts.latest_check().alias("newest")
        )
        return flatten_struct(per_table_df, "newest")

    def merge_and_evaluate(existing_df: DataFrame, checks_df: DataFrame) -> DataFrame:
        latest_df = get_latest_checks(
            checks_df.unionByName(existing_df.select(*checks_df.columns))
        )
        watch_list_df = current(watch_list)
        unwatched_df = latest_df.join(
            get_watched_names(watch_list_df), "tbl_name", "left_anti"
        )
        watched_df = verdicts.evaluate_checks(latest_df, watch_list_df).withColumn(
            "state", state
        )
        return watched_df.unionByName(unwatched_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        status_table.update(
            get_latest_checks(
                parse_checks(batch_df).filter(F.col("status").isNotNull())
            ),
            merge_and_evaluate,
            batch_id,
        )

    def read() -> DataFrame:
        return (
            status_table.read()
            .filter(F.col("state").isNotNull())
            .drop(LOGGED_SCHEDULE_COLUMN)
        )

    return LiveJob(build_foreach_batch_writer(feed, process_batch, table.path), read)


def live_hourly_counts(log: Stream, folder: str) -> LiveJob:
    """Maintain check counts per schema, clock hour and status.

    Each batch adds to the totals from earlier batches only, so a replay does not double-count.
    If the feed rereads files, a check's count is its maximum number of occurrences in any batch.
    """
    feed = as_feed(log)
    seen_schema = f"digest binary, copies bigint, check_day date, {BATCH_COLUMN}"
    seen_table = Table(feed.spark, f"{folder}/hourly_counts_seen", seen_schema)
    schema = (
        "schema_name string, hour_start timestamp_ntz, checks bigint, has_data bigint, "
        f"no_data bigint, error_data bigint, other bigint, check_day date, {BATCH_COLUMN}"
    )
    keys = ["schema_name", "hour_start", "check_day"]
    totals_table = ChangeTable(
        Table(feed.spark, f"{folder}/hourly_counts", schema), keys
    )
    hour_start = F.col("check_day").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour("check_time")
    )
    status_counts = {
        status.lower(): F.count_if(has_status(status)) for status in KNOWN_STATUSES
    }
    count_exprs = {
        "checks": F.count("*"),
        **status_counts,
        "other": F.count("*") - sum(status_counts.values()),
    }

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in count_exprs)
        return existing_df.unionByName(updates_df).groupBy(*keys).agg(*sum_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checks_df = parse_checks(batch_df)
        if feed.rereads:
            checks_df = _deduplicate_across_batches(checks_df, seen_table, batch_id)
        checks_df = with_schema_name(checks_df).withColumn("hour_start", hour_start)
        updates_df = checks_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        totals_table.update(updates_df, merge_counts, batch_id)

    return LiveJob(
        build_foreach_batch_writer(feed, process_batch, totals_table.table.path),
        totals_table.read,
    )


def _deduplicate_across_batches(
    checks_df: DataFrame, seen_table: Table, batch_id: int
) -> DataFrame:
    """Return each check's occurrences in excess of its highest count in any earlier batch.

    The new counts are recorded in `seen_table`.
    """
    dedup_keys = [
        "tbl_name",
        "status",
        "check_day",
        "check_time",
        check_digest().alias("digest"),
    ]
    with cached(
        checks_df.groupBy(*dedup_keys).agg(F.count("*").alias("copies"))
    ) as counts_df:
        prior_df = seen_table.read(counts_df).filter(F.col("batch") < batch_id)
        prior_max_df = prior_df.groupBy("digest").agg(F.max("copies").alias("before"))
        increased_df = checkpoint_eagerly(
            counts_df.join(prior_max_df, "digest", "left")
            .fillna(0)
            .filter("copies > before")
        )
    seen_table.append(increased_df.withColumn("batch", F.lit(batch_id).cast("bigint")))
    return increased_df.withColumn(
        "copy", F.explode(F.sequence(F.col("before") + 1, "copies"))
    )


def live_silences(
    log: Stream,
    watch_list: Reloadable,
    folder: str,
    horizon: datetime | None = None,
    max_pause_hours: int = 36,
    buckets: int = NUM_BUCKETS,
) -> LiveJob:
    """Track every gap longer than `max_pause_hours` in a watched table's checks.

    Each table's row holds its first and last seen times and its closed gaps, which a late-arriving
    check can shorten or split. The open gap since the last check is measured up to `horizon`,
    which defaults to the read time. Checks at or after an explicit `horizon` are ignored.
    """
    feed = as_feed(log)
    max_gap_seconds = max_pause_hours * 3600
    schema = f"{activity.ACTIVITY_HISTORY_SCHEMA}, {BATCH_COLUMN}"
    table = HashBucketedTable(feed.spark, f"{folder}/silences", schema, buckets=buckets)
    history_table = ChangeTable(table, ["tbl_name"])

    def merge_histories(existing_df: DataFrame, spans_df: DataFrame) -> DataFrame:
        combined_df = activity.histories_to_sessions(existing_df).unionByName(spans_df)
        return activity.sessions_to_histories(
            activity.sessionize_spans(combined_df, "tbl_name", max_gap_seconds)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checks_df = parse_checks(batch_df)
        if horizon is not None:
            checks_df = checks_df.filter(
                F.col("check_time") < timestamp_literal(horizon)
            )
        spans_df = activity.aggregate_slot_spans(
            checks_df, "tbl_name", max_gap_seconds
        ).drop("slot")
        history_table.update(
            filter_watched(spans_df, current(watch_list)), merge_histories, batch_id
        )

    def read() -> DataFrame:
        sessions_df = activity.histories_to_sessions(
            filter_watched(history_table.read(), current(watch_list))
        )
        return activity.silences(
            sessions_df, horizon or datetime.now(), max_gap_seconds
        )

    return LiveJob(build_foreach_batch_writer(feed, process_batch, table.path), read)
