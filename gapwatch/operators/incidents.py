"""Incident detection: days on which a large share of a schema's tables have alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.statuses import ERROR_DATA, NO_DATA
from gapwatch.functions.text import mask_numbers
from gapwatch.functions.times import seconds_between
from gapwatch.operators.checks import SCHEMA_DAY, TABLE_DAY, with_schema_name
from gapwatch.operators.day_sets import explode_days, aggregate_watched_months
from gapwatch.operators.log_quality import with_pattern
from gapwatch.operators.relational import skew_safe_join, with_positions
from gapwatch.operators.trends import aggregate_schema_days
from gapwatch.operators.verdicts import get_deciding_checks, is_alerted, evaluate_checks
from gapwatch.workspace import checkpoint_eagerly

ROOT_CAUSE_WEIGHTS = {"timing_score": 0.5, "note_score": 0.2, "history_score": 0.3}

_SCORE_STEPS = 1_000_000


@dataclass(frozen=True)
class IncidentRule:
    """Minimum count and share of a schema's checked tables that must alert for an incident."""

    min_tables: int = 3
    min_share: float = 0.5

    def is_met(self) -> Column:
        alerted = F.col("alerted_tables")
        return (alerted >= self.min_tables) & (
            alerted >= F.col("checked_tables") * self.min_share
        )


def detect_incidents(
    evaluated: DataFrame, rule: IncidentRule = IncidentRule()
) -> DataFrame:
    """Return one row per incident, aggregating all alerts for its schema and day."""
    has_error_data = F.bool_or(F.col("alert_status") == ERROR_DATA)
    return aggregate_schema_days(
        evaluated,
        F.when(has_error_data, ERROR_DATA).otherwise(NO_DATA).alias("status"),
        F.sort_array(F.collect_list(F.when(is_alerted(), F.col("tbl_name")))).alias(
            "tables"
        ),
        F.min(F.when(is_alerted(), F.col("check_time"))).alias("first_alert_time"),
    ).filter(rule.is_met())


def rank_root_causes(
    checks: DataFrame, watch_list: DataFrame, rule: IncidentRule = IncidentRule()
) -> DataFrame:
    """Rank the alerted tables of each incident as root cause candidates.

    Tables with the same score share a `position`. The `score` is a weighted sum of three signals,
    each between 0 and 1:

    * `timing_score`: how early the table first failed, relative to the incident's start and end.
    * `note_score`: how rare its note is within the incident, ignoring numbers, case and whitespace.
      Downstream tables report the same symptom, while the root cause reports a different one.
    * `history_score`: how often its previous alerts came early in an incident rather than alone.
    """
    failures = get_deciding_checks(checks, F.min("check_time").alias("first_failed_at"))
    masked_note = mask_numbers(F.coalesce("note", F.lit(""))).alias("outline")
    alerts = checkpoint_eagerly(
        evaluate_checks(failures, watch_list)
        .filter(is_alerted())
        .select(*TABLE_DAY, "status", "first_failed_at", masked_note)
    )
    incidents = _aggregate_alert_spans(
        alerts, aggregate_watched_months(checks, watch_list)
    ).filter(rule.is_met())

    began_at = F.col("began_at")
    span_seconds = F.greatest(seconds_between(began_at, F.col("ended_at")), F.lit(1))
    timing_score = (
        1 - seconds_between(began_at, F.col("first_failed_at")) / span_seconds
    )
    table_window = Window.partitionBy("tbl_name").orderBy("check_day")
    preceding = table_window.rowsBetween(Window.unboundedPreceding, -1)
    history_score = F.sum("timing_score").over(preceding) / (
        F.count("*").over(preceding) + 1
    )
    candidates = checkpoint_eagerly(
        skew_safe_join(with_schema_name(alerts), incidents, SCHEMA_DAY, "left")
        .select(
            *SCHEMA_DAY,
            "alerted_tables",
            "tbl_name",
            "status",
            "first_failed_at",
            "outline",
            timing_score.alias("timing_score"),
        )
        .withColumn("history_score", F.coalesce(history_score, F.lit(0.0)))
        .filter(F.col("alerted_tables").isNotNull())
    )
    normalised = checkpoint_eagerly(
        with_pattern(candidates).withColumnRenamed("pattern", "note_outline")
    )
    return _rank_candidates(_with_note_score(normalised))


def _aggregate_alert_spans(alerts: DataFrame, months: DataFrame) -> DataFrame:
    """Return checked and alerted table counts and the first-failure time range per schema-day."""
    checked_counts = explode_days(with_schema_name(months)).groupBy(*SCHEMA_DAY).count()
    return (
        with_schema_name(alerts)
        .groupBy(*SCHEMA_DAY)
        .agg(
            F.count("*").alias("alerted_tables"),
            F.min("first_failed_at").alias("began_at"),
            F.max("first_failed_at").alias("ended_at"),
        )
        .join(checked_counts.withColumnRenamed("count", "checked_tables"), SCHEMA_DAY)
    )


def _with_note_score(candidates: DataFrame) -> DataFrame:
    note_keys = [*SCHEMA_DAY, "note_outline"]
    note_counts = candidates.groupBy(*note_keys).agg(F.count("*").alias("note_uses"))
    rarity = 1 - F.col("note_uses") / F.col("alerted_tables")
    return skew_safe_join(candidates, note_counts, note_keys).withColumn(
        "note_score", F.when(F.col("note_outline") != "", rarity).otherwise(0.0)
    )


def _rank_candidates(candidates: DataFrame) -> DataFrame:
    """Rank candidates using a score histogram, to avoid sorting a whole incident in one task."""
    score = sum(F.col(name) * weight for name, weight in ROOT_CAUSE_WEIGHTS.items())
    inverted_score = F.round((1 - score) * _SCORE_STEPS).cast("bigint")
    keys = {"incident": F.struct(*SCHEMA_DAY), "shortfall": inverted_score}
    scored = candidates.withColumns({"score": score, **keys})
    positions = with_positions(scored.groupBy(*keys).count(), *keys)
    return (
        skew_safe_join(scored, positions, list(keys))
        .withColumn("position", F.col("position") - F.col("count") + 1)
        .select(
            *SCHEMA_DAY,
            "position",
            "tbl_name",
            "status",
            "first_failed_at",
            "note_outline",
            "alerted_tables",
            *ROOT_CAUSE_WEIGHTS,
            "score",
        )
    )
