"""Output tables shared by multiple jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.sources.datasets import CHECK_LOG, RESULT_DOCUMENTS
from gapwatch.sources.tables import SmallDailyTable, Table

ENVELOPE_SCHEMA = "sender string, recipient string, charset string"
RESULT_SCHEMA = (
    "check_day date, status string, message string, no_data_tables array<string>, "
    "error_data_tables array<string>, timestamp string"
)


@dataclass(frozen=True)
class Envelope:
    """Sender and recipient for the emails in an outbox. A mailer sends the rows marked `due`."""

    sender: str
    recipient: str

    def address(self, mails: DataFrame) -> DataFrame:
        fields = {
            "sender": self.sender,
            "recipient": self.recipient,
            "charset": "utf-8",
        }
        return mails.withColumns({name: F.lit(value) for name, value in fields.items()})


def result_table(spark: SparkSession, folder: str) -> Table:
    """Return the results table: one JSON document per day, in the notifier's input format."""
    return SmallDailyTable(
        spark, f"{folder}/results", RESULT_SCHEMA, file_format="json"
    )


def text_outbox(spark: SparkSession, folder: str) -> Table:
    """Return the plain-text outbox, with one row per day.

    Days with no email due also get a row, which overwrites any stale email.
    """
    schema = (
        f"check_day date, due boolean, subject string, body string, {ENVELOPE_SCHEMA}"
    )
    return SmallDailyTable(spark, f"{folder}/text_outbox", schema)


def audit_table(spark: SparkSession, folder: str) -> Table:
    schema = (
        "tbl_name string, check_day date, status string, verdict string, reason string"
    )
    return Table(spark, f"{folder}/audit", schema)


def line_quarantine_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return the quarantine for CSV lines rejected from table `name`, partitioned by file date."""
    schema = (
        "file_name string, file_date date, line_no bigint, line string, reason string, "
        "field_count int"
    )
    return Table(spark, f"{folder}/{name}_quarantine", schema, "file_date")


def rejected_row_table(spark: SparkSession, table_path: str) -> Table:
    """Return the quarantine for rejected log rows, partitioned by reason as many have no date."""
    schema = f"{CHECK_LOG.schema}, reason string"
    return Table(spark, f"{table_path.rstrip('/')}_quarantine", schema, "reason")


def document_quarantine_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return the quarantine of unparseable result documents for table `name`."""
    schema = f"{RESULT_DOCUMENTS.schema}, written_on date"
    return Table(spark, f"{folder}/{name}_quarantine", schema, "written_on")
