"""Queries on outages, alerts and incidents over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.operators import incidents, outages, trends, verdicts
from gapwatch.period import Period
from gapwatch.plans.defaults import HISTORY, HISTORY_AFTER_FIRST_DAY
from gapwatch.plans.inputs import read_checks_and_watch_list, judged_days


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched table's outages, with start, recovery and whether they were expected."""
    return outages.outages(*read_checks_and_watch_list(spark, data_dir))


def recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-recovery statistics for unexpected outages per schema."""
    return outages.compute_recovery_statistics(outage_episodes(spark, data_dir))


def flapping_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables that alternate between passing and failing within a day."""
    return outages.find_flapping_days(*read_checks_and_watch_list(spark, data_dir))


def alert_streaks(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Return tables alerted on several consecutive days, for escalation."""
    return trends.find_alert_streaks(
        verdicts.alerts(*read_checks_and_watch_list(spark, data_dir, period)), period
    )


def alert_changes(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY_AFTER_FIRST_DAY
) -> DataFrame:
    """Classify alerts as new, ongoing, changed or no longer active relative to the previous day."""
    return trends.detect_alert_changes(
        judged_days(spark, data_dir, period.with_lead_in(1)), period
    )


def monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly availability per table, per schema and overall, excluding expected gaps."""
    return trends.compute_monthly_availability(judged_days(spark, data_dir))


def rolling_alert_rates(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Compute rolling 7-day and 28-day alert rates per schema and day."""
    return trends.compute_rolling_alert_rates(judged_days(spark, data_dir), period)


def noisiest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently alerted tables in each schema."""
    return trends.rank_most_alerted_tables(*read_checks_and_watch_list(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day transition probabilities between end-of-day statuses per schema."""
    return trends.count_status_transitions(*read_checks_and_watch_list(spark, data_dir))


def failure_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a schema's failing table count is far above its weekday baseline."""
    return trends.detect_failure_spikes(
        trends.compute_failure_volumes(*read_checks_and_watch_list(spark, data_dir))
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a table's data arrived at least an hour later than its recent baseline."""
    return trends.find_delayed_arrivals(
        trends.arrivals(*read_checks_and_watch_list(spark, data_dir))
    )


def schema_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group widespread alerts into one incident per schema and day."""
    return incidents.detect_incidents(judged_days(spark, data_dir))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most likely root causes of each incident by timing, notes and history."""
    return incidents.rank_root_causes(*read_checks_and_watch_list(spark, data_dir))
