"""Parse and aggregate the result documents that per-site alert jobs write for a shared notifier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions import documents as decode
from gapwatch.functions.messages import NO_CHECKS_MARKER
from gapwatch.functions.statuses import ERROR_DATA, NO_DATA, OK, worst_status
from gapwatch.functions.times import parse_iso_time
from gapwatch.operators.relational import (
    with_column_computed_once,
    reduce_by,
    flatten_struct,
)
from gapwatch.operators.results import TABLE_LISTS

SITE_DAY = ["site", "report_date"]

_UNCHECKED = "UNCHECKED"


def decode_documents(documents: DataFrame) -> DataFrame:
    """Add `written_on` and `readable`, and parse readable bodies into typed columns.

    The columns are `status`, `message`, the two table lists, `completed_at`, `report_date` and
    `consistent`, which is true if the status matches the one implied by the lists.
    """
    members = F.col("_members")
    parsed = with_column_computed_once(
        documents, "_members", decode.parse_object(F.col("body"))
    )
    content_cols = {
        "status": decode.as_text(members["status"]),
        "message": decode.as_text(members["message"]),
        **{name: decode.as_list(members[name]) for name in TABLE_LISTS},
        "completed_at": parse_iso_time(decode.as_text(members["timestamp"])),
    }
    derived_cols = {
        "report_date": decode.report_date(F.col("message"), F.col("written_at")),
        "consistent": F.col("status").eqNullSafe(
            worst_status(*map(F.col, TABLE_LISTS))
        ),
    }

    def null_if_unreadable(columns: dict[str, Column]) -> dict[str, Column]:
        return {
            name: F.when(F.col("readable"), value) for name, value in columns.items()
        }

    return (
        with_column_computed_once(parsed, "readable", decode.has_valid_types(members))
        .withColumn("written_on", F.col("written_at").cast("date"))
        .withColumns(null_if_unreadable(content_cols))
        .withColumns(null_if_unreadable(derived_cols))
        .drop("_members")
    )


def get_latest_runs(readable_documents: DataFrame, *columns: Column) -> DataFrame:
    """Return `columns` from the latest run and the number of `runs` per site and report date.

    Only the selected values are shuffled, not the table lists they are derived from.
    """
    latest_run = F.max(F.struct("written_at", "run_id", *columns)).alias("last")
    runs = reduce_by(
        readable_documents, SITE_DAY, latest_run, F.count("*").alias("runs")
    )
    return flatten_struct(runs, "last")


def digest(decoded: DataFrame) -> DataFrame:
    """Count the sites in each final state and the tables they list, per report date."""
    table_lists = [F.col(name) for name in TABLE_LISTS]
    has_no_checks = decode.is_no_checks_marker(F.col("no_data_tables"))
    state = F.when(has_no_checks, _UNCHECKED).otherwise(worst_status(*table_lists))
    tables = F.filter(
        F.array_union(*table_lists), lambda entry: ~entry.contains(NO_CHECKS_MARKER)
    )
    is_checked = F.col("state") != _UNCHECKED
    return (
        get_latest_runs(
            decoded.filter("readable"),
            state.alias("state"),
            F.size(tables).alias("tables"),
        )
        .groupBy("report_date")
        .agg(
            F.count_if(~is_checked).alias("unchecked_sites"),
            F.count_if(F.col("state") == ERROR_DATA).alias("error_sites"),
            F.count_if(F.col("state") == NO_DATA).alias("no_data_sites"),
            F.count_if(F.col("state") == OK).alias("ok_sites"),
            F.sum(F.when(is_checked, F.col("tables")).otherwise(0)).alias(
                "listed_tables"
            ),
            F.sum(F.col("runs") - 1).alias("superseded_runs"),
        )
    )


def find_reporting_gaps(decoded: DataFrame, end_date: date) -> DataFrame:
    """Return the date ranges up to `end_date` in which a site wrote no readable result.

    A site is expected to report daily from the date of its first document, readable or not.
    """
    site_days = (
        decoded.filter(F.col("written_on") <= end_date)
        .groupBy("site", "written_on")
        .agg(F.bool_or("readable").alias("reported"))
    )
    window = Window.partitionBy("site").orderBy("written_on")
    first_day = F.date_add("written_on", F.col("reported").cast("int"))
    last_day = F.coalesce(
        F.date_sub(F.lead("written_on").over(window), 1), F.lit(end_date)
    )
    return (
        site_days.withColumn("place", F.row_number().over(window))
        .filter(F.col("reported") | (F.col("place") == 1))
        .select("site", first_day.alias("first_day"), last_day.alias("last_day"))
        .withColumns(
            {
                "days": F.datediff("last_day", "first_day") + 1,
                "ongoing": F.col("last_day") == end_date,
            }
        )
        .filter(F.col("days") > 0)
    )
