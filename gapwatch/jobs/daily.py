"""Daily alert jobs. A rerun overwrites only the output for its run day."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.jobs.inputs import AlertInputs
from gapwatch.jobs.outputs import (
    ENVELOPE_SCHEMA,
    Envelope,
    audit_table,
    result_table,
    text_outbox,
)
from gapwatch.operators import coverage, mails, results, unresolved, verdicts
from gapwatch.period import Period
from gapwatch.sources.tables import SmallDailyTable, Table
from gapwatch.workspace import cached


@dataclass(frozen=True)
class Evaluation:
    """Results of the daily alert rule for a period: evaluated table-days and daily outcomes."""

    judged: DataFrame
    outcomes: DataFrame


def evaluate(spark: SparkSession, period: Period, inputs: AlertInputs) -> Evaluation:
    """Apply the daily alert rule to a period.

    Without a log, every day is `no_file`. Without a watch list, all tables are evaluated.
    """
    checks = inputs.read_checks(spark, period)
    watch_list = inputs.read_watch_list(spark)
    if inputs.is_columnar and len(period) > 1:
        # Rescanning two columns is cheaper than including the passing checks in the sort.
        failures = verdicts.evaluate_checks(
            verdicts.get_deciding_checks(checks), watch_list
        )
        evaluated = results.with_checked_days(
            failures, coverage.checked_days(checks, watch_list)
        )
    else:
        evaluated = verdicts.evaluate_checks(
            verdicts.aggregate_table_days(checks), watch_list
        )
    calendar = period.calendar(spark).withColumn(
        "has_file", F.lit(inputs.has_log(spark))
    )
    return Evaluation(evaluated, results.build_daily_outcomes(evaluated, calendar))


def run_text_alert(
    spark: SparkSession,
    run_day: date,
    inputs: AlertInputs,
    folder: str,
    envelope: Envelope,
    quiet_weekends: bool = False,
) -> DataFrame:
    """Evaluate a day, write its audit trail and queue the plain-text email if one is due."""
    evaluation = evaluate(spark, Period.of_day(run_day), inputs)
    outbox = text_outbox(spark, folder)
    with cached(evaluation.judged) as evaluated:
        audit_table(spark, folder).replace(
            verdicts.build_audit_lines(evaluated), [run_day]
        )
        outbox.replace(
            envelope.address(
                mails.build_text_mails(evaluation.outcomes, quiet_weekends)
            )
        )
    return outbox.read([run_day]).filter("due")


def run_schema_alerts(
    spark: SparkSession,
    run_day: date,
    inputs: AlertInputs,
    folder: str,
    envelope: Envelope,
    quiet_weekends: bool = False,
    tables_per_mail: int = 200,
) -> DataFrame:
    """Queue a day's plain-text alert as size-limited emails per schema.

    Use this for large warehouses, as it never collects all of a day's alerted table names in one
    place. A day without checks gets the usual single email.
    """
    period = Period.of_day(run_day)
    checks = inputs.read_checks(spark, period)
    watch_list = inputs.read_watch_list(spark)
    due_mails = mails.split_alert_mails(
        verdicts.alerts(checks, watch_list), tables_per_mail
    )
    if inputs.has_log(spark):
        unchecked_days = coverage.find_unchecked_days(checks, watch_list, period)
        missing_check_mails = mails.build_missing_check_mails(
            unchecked_days, quiet_weekends
        )
        due_mails = due_mails.unionByName(missing_check_mails, allowMissingColumns=True)
    outbox = schema_outbox(spark, folder)
    outbox.replace(
        envelope.address(due_mails.withColumn("due", F.lit(True))), [run_day]
    )
    return outbox.read([run_day])


def run_check_stage(
    spark: SparkSession, run_day: date, inputs: AlertInputs, folder: str
) -> DataFrame:
    """Evaluate a day and write its JSON result for the notifier."""
    table = result_table(spark, folder)
    outcomes = evaluate(spark, Period.of_day(run_day), inputs).outcomes
    table.replace(results.result_documents(outcomes))
    return table.read([run_day])


def run_mail_stage(
    spark: SparkSession,
    run_day: date,
    folder: str,
    envelope: Envelope,
    escape: bool = False,
) -> DataFrame:
    """Queue the HTML email for a day's stored result, without reading the log."""
    if not _has_result(spark, run_day, folder):
        raise FileNotFoundError(
            f"{folder} holds no result for {run_day}; run the check stage"
        )
    stored_result = result_table(spark, folder).read([run_day])
    outbox = html_outbox(spark, folder)
    outbox.replace(envelope.address(mails.with_daily_mail(stored_result, escape)))
    return outbox.read([run_day])


def run_html_alert(
    spark: SparkSession,
    run_day: date,
    inputs: AlertInputs,
    folder: str,
    envelope: Envelope,
    escape: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Run the check stage, then the mail stage. If `resume` is set, reuse any stored result."""
    if not (resume and _has_result(spark, run_day, folder)):
        run_check_stage(spark, run_day, inputs, folder)
    return run_mail_stage(spark, run_day, folder, envelope, escape)


def run_unresolved_alert(
    spark: SparkSession,
    run_day: date,
    inputs: AlertInputs,
    folder: str,
    envelope: Envelope,
) -> DataFrame:
    """Queue an email listing tables whose latest check failed, or record a notice if none did."""
    rows = inputs.read_dated_rows(spark, run_day)
    alert = unresolved.unresolved_alert(rows, inputs.require_watch_list(spark), run_day)
    outbox = unresolved_outbox(spark, folder)
    is_due = ~results.has_outcome(unresolved.COMPLETE)
    outbox.replace(envelope.address(alert.withColumn("due", is_due)))
    return outbox.read([run_day])


def schema_outbox(spark: SparkSession, folder: str) -> Table:
    schema = (
        "check_day date, schema_name string, first_table string, tables bigint, due boolean, "
        f"subject string, body string, {ENVELOPE_SCHEMA}"
    )
    return Table(spark, f"{folder}/schema_outbox", schema)


def html_outbox(spark: SparkSession, folder: str) -> Table:
    schema = "check_day date, route string, due boolean, subject string, html string"
    return SmallDailyTable(
        spark, f"{folder}/html_outbox", f"{schema}, {ENVELOPE_SCHEMA}"
    )


def unresolved_outbox(spark: SparkSession, folder: str) -> Table:
    """Return the outbox with one row per day: an email if `due`, otherwise a completion notice."""
    schema = "check_day date, outcome string, due boolean, subject string, body string"
    return SmallDailyTable(
        spark, f"{folder}/unresolved_outbox", f"{schema}, {ENVELOPE_SCHEMA}"
    )


def _has_result(spark: SparkSession, day: date, folder: str) -> bool:
    return day.isoformat() in result_table(spark, folder).partitions()
