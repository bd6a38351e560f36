"""Backfill the daily outputs for a period, processing many days per pass over the log.

Unlike a daily run, a backfill fails if the log is missing, so a mistyped path cannot erase a
period's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.jobs.daily import evaluate
from gapwatch.jobs.inputs import AlertInputs
from gapwatch.jobs.outputs import Envelope, audit_table, result_table, text_outbox
from gapwatch.operators import mails, results, verdicts
from gapwatch.period import Period


def backfill_results(
    spark: SparkSession,
    period: Period,
    inputs: AlertInputs,
    folder: str,
    rebuild: bool = False,
    days_per_step: int = 180,
) -> DataFrame:
    """Write the JSON result for each day that lacks one, or for every day if `rebuild` is set.

    Each batch is written before the next starts, so an interrupted run loses at most one batch.
    """
    inputs.require_log(spark)
    table = result_table(spark, folder)
    completed_days = set() if rebuild else set(table.partitions())
    pending_days = [
        day for day in period.days() if day.isoformat() not in completed_days
    ]
    for start in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[start : start + days_per_step]
        batch_period = Period(batch_days[0], batch_days[-1])
        outcomes = evaluate(spark, batch_period, inputs).outcomes
        if len(batch_days) < len(batch_period):
            outcomes = outcomes.filter(F.col("check_day").isin(batch_days))
        table.replace(results.result_documents(outcomes))
    return table.read(period.days())


def backfill_outbox(
    spark: SparkSession,
    period: Period,
    inputs: AlertInputs,
    folder: str,
    envelope: Envelope,
    quiet_weekends: bool = False,
) -> DataFrame:
    """Rebuild a period's plain-text emails, withdrawing those that are no longer due."""
    inputs.require_log(spark)
    outcomes = evaluate(spark, period, inputs).outcomes
    outbox = text_outbox(spark, folder)
    outbox.replace(envelope.address(mails.build_text_mails(outcomes, quiet_weekends)))
    return outbox.read(period.days()).filter("due")


def backfill_audit(
    spark: SparkSession, inputs: AlertInputs, folder: str, period: Period | None = None
) -> DataFrame:
    """Rebuild the audit trail for a period, or for every day with checks in the log."""
    inputs.require_log(spark)
    checks = inputs.read_checks(spark, period)
    evaluated = verdicts.evaluate_checks(
        verdicts.get_deciding_checks(checks), inputs.read_watch_list(spark)
    )
    table = audit_table(spark, folder)
    days = None if period is None else period.days()
    table.replace(
        verdicts.build_audit_lines(evaluated), checks if days is None else days
    )
    return table.read(days)
