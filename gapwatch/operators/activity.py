"""Sessionize checker activity into sequences of checks separated by long gaps.

Checks are pre-aggregated to one span per time slot. A slot is no wider than the maximum allowed
gap, so it cannot contain a session boundary and only the spans need sorting. The number of spans
per key is bounded by the time range rather than by the number of checks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.statuses import is_failing
from gapwatch.functions.text import schema_of
from gapwatch.functions.times import timestamp_literal, seconds_between, time_bucket
from gapwatch.operators.relational import skew_safe_join

ACTIVITY_HISTORY_SCHEMA = (
    "tbl_name string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "silences array<struct<silent_from: timestamp_ntz, resumed_at: timestamp_ntz>>"
)


def aggregate_slot_spans(
    checks: DataFrame, key: str, max_gap_seconds: int
) -> DataFrame:
    """Return the first and last check time per key and `slot` as `started_at` and `ended_at`."""
    slot = time_bucket(F.col("check_time"), max_gap_seconds).alias("slot")
    return checks.groupBy(key, slot).agg(
        F.min("check_time").alias("started_at"), F.max("check_time").alias("ended_at")
    )


def with_session_id(spans: DataFrame, key: str, max_gap_seconds: int) -> DataFrame:
    """Add a per-key session ID, `stretch`, to each span. Spans may overlap."""
    window = Window.partitionBy(key).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(max_previous_end, F.col("started_at")) > max_gap_seconds
    )
    return (
        spans.withColumn("after_pause", is_new_session)
        .withColumn("stretch", F.count_if("after_pause").over(window))
        .drop("after_pause")
    )


def sessionize_spans(spans: DataFrame, key: str, max_gap_seconds: int) -> DataFrame:
    """Merge spans into sessions. Sessions are also spans, which allows incremental merging."""
    return (
        with_session_id(spans, key, max_gap_seconds)
        .groupBy(key, "stretch")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
        .drop("stretch")
    )


def silences(
    table_sessions: DataFrame, horizon: datetime, max_gap_seconds: int
) -> DataFrame:
    """Return gaps after sessions that exceed the limit. A table's last gap ends at `horizon`."""
    resumed_at = F.lead("started_at").over(
        Window.partitionBy("tbl_name").orderBy("started_at")
    )
    gap_seconds = seconds_between(
        F.col("ended_at"), F.coalesce(resumed_at, timestamp_literal(horizon))
    )
    return table_sessions.select(
        "tbl_name",
        F.col("ended_at").alias("silent_from"),
        resumed_at.alias("resumed_at"),
        gap_seconds.alias("silent_seconds"),
    ).filter(F.col("silent_seconds") > max_gap_seconds)


def sessions_to_histories(table_sessions: DataFrame) -> DataFrame:
    """Aggregate each table's sessions into `first_seen`, `last_seen` and the gaps (`silences`)."""
    sorted_sessions = F.sort_array(F.collect_list(F.struct("started_at", "ended_at")))
    num_gaps = F.size(sorted_sessions) - 1
    return table_sessions.groupBy("tbl_name").agg(
        F.min("started_at").alias("first_seen"),
        F.max("ended_at").alias("last_seen"),
        F.arrays_zip(
            F.slice(sorted_sessions["ended_at"], 1, num_gaps).alias("silent_from"),
            F.slice(sorted_sessions["started_at"], 2, num_gaps).alias("resumed_at"),
        ).alias("silences"),
    )


def histories_to_sessions(histories: DataFrame) -> DataFrame:
    """Explode histories into one row per session. The inverse of `sessions_to_histories`."""
    starts = F.concat(F.array("first_seen"), "silences.resumed_at").alias("started_at")
    ends = F.concat("silences.silent_from", F.array("last_seen")).alias("ended_at")
    return histories.select("tbl_name", F.inline(F.arrays_zip(starts, ends)))


def summarize_checker_runs(checks: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Return the checker's runs per schema, with check and distinct table counts for each run."""
    checks = checks.withColumn("schema_name", schema_of("tbl_name"))
    spans = aggregate_slot_spans(checks, "schema_name", max_gap_seconds)
    slot_sessions = with_session_id(spans, "schema_name", max_gap_seconds)
    checks_with_slot = checks.withColumn(
        "slot", time_bucket(F.col("check_time"), max_gap_seconds)
    )
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    return (
        skew_safe_join(checks_with_slot, slot_sessions, ["schema_name", "slot"])
        .groupBy("schema_name", "stretch", "tbl_name")
        .agg(
            *bounds,
            F.count("*").alias("checks"),
            F.bool_or(is_failing()).alias("failed"),
        )
        .groupBy("schema_name", "stretch")
        .agg(
            *bounds,
            F.sum("checks").alias("checks"),
            F.count("*").alias("tables"),
            F.count_if("failed").alias("failing_tables"),
        )
        .drop("stretch")
    )
