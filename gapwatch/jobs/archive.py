"""Archive log files that are overwritten in place at fixed paths.

A file's *path* is its base name, and each new delivery to that path is its next *version*.
A version's checks, digests and rejected lines are inserted only if missing, and its ledger row is
written last, so a run that fails at any point is safe to retry.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.jobs.outputs import line_quarantine_table
from gapwatch.operators import deliveries
from gapwatch.operators.checks import (
    CHECK_COLUMNS,
    CHECK_SCHEMA,
    check_digest,
    is_valid_check,
)
from gapwatch.operators.relational import skew_safe_join
from gapwatch.sources.tables import HashBucketedTable, Table
from gapwatch.workspace import stored


def version_ledger(spark: SparkSession, folder: str) -> Table:
    """Return the ledger: one row per version, with counts of total, new and removed checks."""
    schema = (
        "path string, file_date date, version int, checks bigint, new_checks bigint, "
        "vanished_checks bigint, archived_checks bigint, rejected_lines bigint, content string"
    )
    return HashBucketedTable(spark, f"{folder}/log_versions", schema, "path", buckets=1)


def archive_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of distinct checks per path and day, with their first-seen `version`."""
    schema = f"path string, version int, digest binary, {CHECK_SCHEMA}"
    return Table(spark, f"{folder}/log_archive", schema)


def _content_digest_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of all check digests in each version."""
    schema = "path string, version int, digest binary, file_date date"
    return Table(spark, f"{folder}/log_version_contents", schema, "file_date")


def archive_versions(log_lines: DataFrame, folder: str) -> DataFrame:
    """Archive the files that are new or overwritten since the last run, and return the ledger."""
    ledger = version_ledger(log_lines.sparkSession, folder)
    files = _with_path(log_lines).groupBy("path", "file_date")
    files = files.agg(deliveries.file_fingerprint().alias("content"))
    pending = stored(files.join(ledger.read(), files.columns, "left_anti"))
    for day in deliveries.get_delivery_dates(pending):
        day_filter = F.col("file_date") == day
        versions = stored(_assign_versions(pending.filter(day_filter), ledger.read()))
        ledger.append(_archive_day(log_lines.filter(day_filter), day, versions, folder))
    return ledger.read().drop("content")


def _with_path(lines: DataFrame) -> DataFrame:
    return lines.withColumn("path", F.substring_index("file_name", "/", -1))


def _assign_versions(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each file's next `version` number and its latest ledger entry as `previous`."""
    latest = F.max(F.struct("version", "file_date", "archived_checks")).alias(
        "previous"
    )
    joined = files.join(ledger.groupBy("path").agg(latest), "path", "left")
    return joined.withColumn("version", F.coalesce("previous.version", F.lit(0)) + 1)


def _archive_day(
    lines: DataFrame, day: date, versions: DataFrame, folder: str
) -> DataFrame:
    """Archive one day's versions and return the rows to append to the ledger."""
    spark = lines.sparkSession
    archive = archive_table(spark, folder)
    digest_table = _content_digest_table(spark, folder)
    version_keys = versions.select("path", "version")
    records = skew_safe_join(
        _with_path(deliveries.parse_log_records(lines)), version_keys, ["path"]
    )
    records = stored(records.withColumn("digest", check_digest()))

    rejected = deliveries.get_rejected_lines(records)
    quarantine = line_quarantine_table(spark, folder, "log_archive")
    quarantine.add_missing(rejected, deliveries.LINE_COLUMNS, [day])
    checks = records.filter(is_valid_check()).select(
        "path", "version", "digest", *CHECK_COLUMNS
    )
    days = archive.partitions_of(checks)
    archive.add_missing(checks.distinct(), ["path", "digest"], days)
    digests = (
        records.filter(is_valid_check())
        .select("path", "version", "digest", "file_date")
        .distinct()
    )
    digest_table.add_missing(digests, digests.columns, [day])

    previous = versions.select(
        "path", "previous.version", "previous.file_date"
    ).dropna()
    digests_by_kind = {
        "present": digests,
        "first": archive.read(days).join(
            version_keys, version_keys.columns, "left_semi"
        ),
        "before": digest_table.read(previous).join(
            previous, version_keys.columns, "left_semi"
        ),
    }
    rejected_counts = (
        _with_path(rejected).groupBy("path").agg(F.count("*").alias("rejected_lines"))
    )
    previous_total = F.coalesce("previous.archived_checks", F.lit(0))
    return (
        versions.join(_count_check_changes(digests_by_kind), "path", "left")
        .join(rejected_counts, "path", "left")
        .fillna(0)
        .withColumn("archived_checks", previous_total + F.col("new_checks"))
    )


def _count_check_changes(digests_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Count the current, first-seen and removed checks for each path."""
    current, first_seen, previous = (
        df.select("path", "digest", F.lit(kind).alias("kind"))
        for kind, df in digests_by_kind.items()
    )
    return (
        current.union(first_seen)
        .union(previous)
        .groupBy("path", "digest")
        .agg(
            *(F.bool_or(F.col("kind") == kind).alias(kind) for kind in digests_by_kind)
        )
        .groupBy("path")
        .agg(
            F.count_if("present").alias("checks"),
            F.count_if("first").alias("new_checks"),
            F.count_if(F.col("before") & ~F.col("present")).alias("vanished_checks"),
        )
    )
