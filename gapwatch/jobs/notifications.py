"""Notifier job that builds HTML emails from the result documents of multiple sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.jobs.outputs import ENVELOPE_SCHEMA, Envelope, document_quarantine_table
from gapwatch.operators.documents import decode_documents
from gapwatch.operators.mails import with_html_mail
from gapwatch.sources.tables import Table
from gapwatch.workspace import cached


def notification_outbox(spark: SparkSession, folder: str) -> Table:
    """Return the outbox: one row per run, with its route. Rows marked `due` are emails to send."""
    schema = (
        "run_id bigint, site string, route string, due boolean, subject string, html string, "
        f"{ENVELOPE_SCHEMA}, written_on date"
    )
    return Table(spark, f"{folder}/notification_outbox", schema, "written_on")


def run_notifications(
    documents: DataFrame, folder: str, envelope: Envelope, escape: bool = False
) -> DataFrame:
    """Route each document, queue due emails and quarantine unparseable documents."""
    spark = documents.sparkSession
    outbox = notification_outbox(spark, folder)
    quarantine = document_quarantine_table(spark, folder, "notification_outbox")
    with cached(decode_documents(documents)) as decoded:
        outbox.upsert(envelope.address(with_html_mail(decoded, escape)), ["run_id"])
        quarantine.add_missing(decoded.filter(~F.col("readable")), ["run_id"])
    return outbox.read()
