"""Build alert emails. Sending them is left to the outbox consumer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions import messages
from gapwatch.functions.documents import is_no_checks_marker
from gapwatch.functions.messages import format_template
from gapwatch.functions.statuses import ERROR_DATA, NO_DATA
from gapwatch.functions.text import schema_of
from gapwatch.functions.times import is_weekend
from gapwatch.operators.relational import skew_safe_join
from gapwatch.operators.results import (
    NO_CHECKS,
    TABLE_LISTS,
    collect_alerted_tables,
    has_outcome,
    has_alerted_tables,
)
from gapwatch.workspace import checkpoint_eagerly

# Routing targets for a result document.
SEND_MAIL = "prepare_combined_email"
FINISH = "finish_ok"
UNREADABLE = "unreadable"

_MAILS_PER_BUCKET = 10


def build_text_mails(outcomes: DataFrame, quiet_weekends: bool = False) -> DataFrame:
    """Build each day's plain-text email; `subject` and `body` are null if none is `due`.

    `quiet_weekends` suppresses the email for a Saturday or Sunday without checks.
    """
    day = F.col("check_day")
    is_unchecked = has_outcome(NO_CHECKS)
    if quiet_weekends:
        is_unchecked &= ~is_weekend(day)
    subject = F.when(
        is_unchecked, format_template(messages.TEXT_NO_CHECKS_SUBJECT, day)
    ).when(has_alerted_tables(), format_template(messages.TEXT_ALERT_SUBJECT, day))
    body = F.when(
        is_unchecked, format_template(messages.TEXT_NO_CHECKS_BODY, day)
    ).when(
        has_alerted_tables(), messages.text_alert_body(day, *map(F.col, TABLE_LISTS))
    )
    return outcomes.select(
        "check_day",
        (is_unchecked | has_alerted_tables()).alias("due"),
        subject.alias("subject"),
        body.alias("body"),
    )


def build_missing_check_mails(
    unchecked_days: DataFrame, quiet_weekends: bool = False
) -> DataFrame:
    """Build plain-text emails for days that are already known to have no checks."""
    empty_array = F.array().cast("array<string>")
    outcomes = unchecked_days.withColumns(
        {"outcome": F.lit(NO_CHECKS), **dict.fromkeys(TABLE_LISTS, empty_array)}
    )
    return build_text_mails(outcomes, quiet_weekends).filter("due").drop("due")


def html_subject(is_unchecked: Column | None = None) -> Column:
    """Return the email subject for a result with a `report_date`, or null if it lists nothing.

    By default, `is_unchecked` is true if `no_data_tables` contains only the no-checks marker.
    """
    report_date = F.col("report_date")
    return F.when(
        _resolve_unchecked_flag(is_unchecked),
        format_template(messages.HTML_NO_CHECKS_SUBJECT, report_date),
    ).when(
        has_alerted_tables(), format_template(messages.HTML_ALERT_SUBJECT, report_date)
    )


def with_daily_mail(results: DataFrame, escape: bool = False) -> DataFrame:
    """Apply `with_html_mail` to results produced by this library.

    Unchecked days are detected from `message`, so a table name can't be mistaken for the marker.
    """
    day = F.col("check_day")
    is_unchecked = F.col("message") == format_template(messages.RESULT_NO_CHECKS, day)
    dated_results = results.withColumn("report_date", day.cast("string"))
    return with_html_mail(dated_results, escape, is_unchecked)


def with_html_mail(
    results: DataFrame, escape: bool = False, is_unchecked: Column | None = None
) -> DataFrame:
    """Add `route`, `due`, `subject` and `html` to results that have a `report_date`.

    The route depends only on the table lists; null lists mean the result was unreadable. HTML in
    table names and messages is passed through unless `escape` is set.
    """
    route = (
        F.when(F.col("no_data_tables").isNull(), UNREADABLE)
        .when(has_alerted_tables(), SEND_MAIL)
        .otherwise(FINISH)
    )
    headline = messages.html_headline(F.col("message"), escape)
    sections = messages.html_sections(*map(F.col, TABLE_LISTS), escape)
    is_unchecked = _resolve_unchecked_flag(is_unchecked)
    html = F.when(is_unchecked, headline).when(
        has_alerted_tables(), F.concat(headline, sections)
    )
    subject = html_subject(is_unchecked)
    return results.withColumns(
        {"route": route, "due": route == SEND_MAIL, "subject": subject, "html": html}
    )


def split_alert_mails(alerts: DataFrame, tables_per_mail: int = 200) -> DataFrame:
    """Split alerts into plain-text emails per schema and day, of at most `tables_per_mail` tables.

    A single email for a whole warehouse is too large to read or to build in one task. Large
    schemas are hashed into buckets of about ten emails, and each bucket is split into parts. Every
    alerted table appears in exactly one part, which is identified by its `first_table`.
    """
    schema_day = ["schema_name", "check_day"]
    schema_name = schema_of("tbl_name").alias("schema_name")
    schema_alerts = checkpoint_eagerly(
        alerts.select(schema_name, "check_day", "tbl_name", "alert_status")
    )
    bucket_counts = schema_alerts.groupBy(*schema_day).agg(
        F.ceil(F.count("*") / (_MAILS_PER_BUCKET * tables_per_mail)).alias("shares")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*schema_day, "share").orderBy("tbl_name")
    )
    day = F.col("check_day")
    subject = F.concat_ws(
        " ", format_template(messages.TEXT_ALERT_SUBJECT, day), "schema_name"
    )
    body = messages.text_alert_body(
        day, collect_alerted_tables(NO_DATA), collect_alerted_tables(ERROR_DATA)
    )
    return (
        skew_safe_join(schema_alerts, bucket_counts, schema_day)
        .withColumn("share", F.pmod(F.xxhash64("tbl_name"), "shares"))
        .withColumn("part", F.ceil(row_number / tables_per_mail))
        .groupBy(*schema_day, "share", "part")
        .agg(
            F.min("tbl_name").alias("first_table"),
            F.count("*").alias("tables"),
            subject.alias("subject"),
            body.alias("body"),
        )
        .drop("share", "part")
    )


def _resolve_unchecked_flag(is_unchecked: Column | None) -> Column:
    return (
        is_no_checks_marker(F.col("no_data_tables"))
        if is_unchecked is None
        else is_unchecked
    )
