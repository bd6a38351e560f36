"""Parse the raw log's string columns into typed checks.

A *check* is a log row with a table name and a valid timestamp. Check DataFrames have the columns
`tbl_name`, `status`, `check_time`, `check_day`, `note` and `data_non_exists_time`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.reuse import built_once
from gapwatch.functions.text import schema_of
from gapwatch.functions.times import parse_check_time
from gapwatch.operators.relational import with_column_computed_once, range_partition
from gapwatch.period import Period

LOGGED_SCHEDULE_COLUMN = "data_non_exists_time"
"""The table schedule logged by the checker, used as a fallback when the watch list has none."""

CHECK_COLUMNS = (
    "check_day",
    "tbl_name",
    "status",
    "check_time",
    "note",
    LOGGED_SCHEDULE_COLUMN,
)
CHECK_SCHEMA = (
    "check_day date, tbl_name string, status string, check_time timestamp_ntz, note string, "
    "data_non_exists_time string"
)
TABLE_DAY = ["tbl_name", "check_day"]
SCHEMA_DAY = ["schema_name", "check_day"]

NO_NAME = "no_name"
BAD_TIME = "bad_time"


def filter_log_since(log: DataFrame, day: date) -> DataFrame:
    """Filter the log to rows on or after `day` without parsing timestamps.

    Valid timestamps sort lexicographically, so the filter is exact for checks and is pushed down
    to the file scan.
    """
    return log.filter(F.col("check_date") >= day.isoformat())


def filter_log_until(log: DataFrame, day: date) -> DataFrame:
    """Filter the log to rows on or before `day`; see `filter_log_since`."""
    return log.filter(F.col("check_date") <= f"{day.isoformat()} 23:59:59")


def filter_log_by_period(log: DataFrame, period: Period) -> DataFrame:
    return filter_log_until(filter_log_since(log, period.first), period.last)


def with_check_time(log: DataFrame) -> DataFrame:
    """Add `check_time` and `check_day`. Both are null if the timestamp is invalid."""
    parsed = with_column_computed_once(log, "check_time", _parsed_check_time())
    return parsed.withColumn("check_day", F.col("check_time").cast("date"))


def filter_dated_rows(log: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp. Even without a table name, they show the checker ran."""
    return with_check_time(log).filter(F.col("check_time").isNotNull())


def is_valid_check() -> Column:
    return F.col("tbl_name").isNotNull() & F.col("check_time").isNotNull()


def check_rejection_reason() -> Column:
    """Return the first applicable rejection reason, or null for a valid check."""
    return F.when(F.col("tbl_name").isNull(), NO_NAME).when(
        F.col("check_time").isNull(), BAD_TIME
    )


def parse_checks(log: DataFrame, period: Period | None = None) -> DataFrame:
    """Parse valid checks from the log, optionally limited to `period`. Duplicates are kept."""
    filtered_log = log if period is None else filter_log_by_period(log, period)
    return with_check_time(filtered_log).filter(is_valid_check()).select(*CHECK_COLUMNS)


def get_rejected_rows(log: DataFrame) -> DataFrame:
    """Return log rows that are not valid checks, with the rejection `reason`."""
    rejected = with_check_time(log).filter(~is_valid_check())
    return rejected.select(*log.columns, check_rejection_reason().alias("reason"))


def deduplicate_checks(
    checks: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Deduplicate checks and count their `copies`, range-partitioned and sorted by day and table.

    An `earlier` result is merged in if given. A check present in both keeps the higher count.
    """
    combined = checks.select(*CHECK_COLUMNS, F.lit(None).cast("bigint").alias("copies"))
    if earlier is not None:
        combined = combined.unionByName(earlier)
    copies = F.greatest(F.count_if(F.col("copies").isNull()), F.max("copies"))
    deduplicated = (
        range_partition(combined, CHECK_COLUMNS)
        .groupBy(*CHECK_COLUMNS)
        .agg(copies.alias("copies"))
    )
    return deduplicated.sortWithinPartitions("check_day", "tbl_name")


def check_digest() -> Column:
    """Return a null-safe SHA-256 hash of all check columns."""
    return F.unhex(F.sha2(F.to_json(F.struct(*CHECK_COLUMNS)), 256))


def with_schema_name(df: DataFrame) -> DataFrame:
    return df.withColumn("schema_name", schema_of("tbl_name"))


@built_once
def _parsed_check_time() -> Column:
    return parse_check_time(F.col("check_date"))
