"""Data quality reports for the check log: defects, failure note patterns and delivered files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.statuses import KNOWN_STATUSES, is_failing
from gapwatch.functions.text import normalise_note, note_outline, trim_whitespace
from gapwatch.functions.times import parse_check_time
from gapwatch.operators.checks import is_valid_check, with_schema_name
from gapwatch.operators.deliveries import (
    file_fingerprint,
    is_malformed,
    parse_log_records,
)
from gapwatch.operators.relational import range_partition, skew_safe_join
from gapwatch.workspace import checkpoint_eagerly


def count_defects_by_schema(log: DataFrame) -> DataFrame:
    """Count the rows in each schema that the alert jobs would drop or misread.

    The log is range-partitioned by table name and time in a single shuffle, then rolled up by
    distinct row, time, table and schema. A hot table spans many partitions. Rows without a name or
    a valid time can't conflict, so they are also salted with a hash of their content.
    """

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    name, status = F.col("tbl_name"), F.col("status")
    # Compare statuses by hash, because min/max over strings forces a sort-based aggregation.
    status_hash = F.when(status.isNotNull(), F.xxhash64(status))
    has_valid_time = parse_check_time(F.col("check_date")).isNotNull()
    salted = log.withColumn(
        "salt", F.when(name.isNull() | ~has_valid_time, F.xxhash64(*log.columns))
    )
    partition_keys = ["tbl_name", "check_date", "salt"]
    counts_by_time = (
        range_partition(salted, partition_keys)
        .groupBy(*salted.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*partition_keys)
        .agg(
            F.sum("copies").alias("log_rows"),
            sum_if("copies", status.isNull()).alias("null_statuses"),
            sum_if("copies", ~status.isin(KNOWN_STATUSES)).alias("other_statuses"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            (F.min(status_hash) != F.max(status_hash)).alias("conflicting"),
        )
        .withColumn("valid", has_valid_time)
    )
    metrics = {
        "log_rows": F.sum("log_rows"),
        "tables": name.isNotNull().cast("bigint"),
        "bad_times": sum_if("log_rows", ~F.col("valid")),
        "null_statuses": F.sum("null_statuses"),
        "other_statuses": F.sum("other_statuses"),
        "padded_names": F.when(
            name != trim_whitespace(name), F.sum("log_rows")
        ).otherwise(0),
        "repeated_rows": F.sum("repeated_rows"),
        "conflicting_times": F.count_if(
            F.col("conflicting") & F.col("valid") & name.isNotNull()
        ),
    }
    counts_by_table = counts_by_time.groupBy(name).agg(
        *(expr.alias(label) for label, expr in metrics.items())
    )
    return (
        with_schema_name(counts_by_table)
        .groupBy("schema_name")
        .agg(*(F.sum(label).alias(label) for label in metrics))
    )


def summarize_note_patterns(checks: DataFrame) -> DataFrame:
    """Aggregate failing checks by status and note, ignoring the note's numbers, case and spacing."""
    outlines = (
        checks.filter(is_failing())
        .groupBy("status", note_outline("note").alias("outline"), "tbl_name")
        .agg(
            F.count("*").alias("checks"),
            F.min("check_day").alias("first_day"),
            F.max("check_day").alias("last_day"),
        )
    )
    return (
        with_pattern(outlines)
        .groupBy("status", "pattern")
        .agg(
            F.sum("checks").alias("checks"),
            F.count_distinct("tbl_name").alias("tables"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )


def with_pattern(df: DataFrame) -> DataFrame:
    """Add the normalised `outline` as `pattern`, computed once per distinct value as it is slow."""
    patterns = (
        df.select("outline").distinct().withColumn("pattern", normalise_note("outline"))
    )
    return skew_safe_join(df, patterns, ["outline"])


def build_file_report(lines: DataFrame) -> DataFrame:
    """Count the malformed and repaired lines and the valid and late checks in each delivered file.

    For a duplicate file, `copy_of` names the earliest delivered file with the same data lines.
    Files are compared by an order-independent 128-bit fingerprint of their lines.
    """
    file_keys = ["file_name", "file_date"]
    file_stats = checkpoint_eagerly(
        parse_log_records(lines)
        .groupBy(*file_keys)
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(is_malformed()).alias("broken_lines"),
            F.count_if("repaired").alias("repaired_lines"),
            F.count_if(is_valid_check()).alias("checks"),
            F.count_if(
                is_valid_check() & (F.col("check_day") < F.col("file_date"))
            ).alias("late_checks"),
            file_fingerprint().alias("content"),
        )
    )
    originals = file_stats.groupBy("content").agg(
        F.min(F.struct("file_date", "file_name"))["file_name"].alias("copy_of")
    )
    stats_with_original = skew_safe_join(file_stats, originals, ["content"]).drop(
        "content"
    )
    return (
        lines.select(*file_keys)
        .distinct()
        .join(stats_with_original, file_keys, "left")
        .fillna(0)
        .withColumn("copy_of", F.nullif("copy_of", "file_name"))
    )
