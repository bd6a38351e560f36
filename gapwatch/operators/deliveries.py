"""Parse delivered CSV lines into log and watch list records.

Line DataFrames have `file_name`, `file_date`, `line_no` and `line`. A *data line* is a non-empty
line after the header. It is *malformed* if its CSV quoting is invalid.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.csv_fields import (
    Reading,
    field_value,
    is_well_formed,
    last_column,
    split_line,
)
from gapwatch.functions.reuse import built_once
from gapwatch.operators.checks import (
    is_valid_check,
    check_rejection_reason,
    with_check_time,
)
from gapwatch.operators.relational import with_column_computed_once
from gapwatch.period import Period

FILE_KEY = ("file_name", "file_date")
# A file can be redelivered under the same name, so all these columns are needed to identify a line.
LINE_COLUMNS = (*FILE_KEY, "line_no", "line")

MALFORMED = "broken"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"

_LOG_FIELDS = ("tbl_name", "status", "check_date", "note", "data_non_exists_time")
_LIST_FIELDS = ("full_tbl_schema_name", "data_non_exists_time")


def parse_log_records(lines: DataFrame, reading: Reading = Reading.FULL) -> DataFrame:
    """Parse log data lines into fields and a check time. All are null for a malformed line."""
    return with_check_time(_parse_records(lines, _LOG_FIELDS, reading))


def parse_watch_list_records(
    lines: DataFrame, reading: Reading = Reading.FULL
) -> DataFrame:
    """Parse watch list data lines into their two fields. Both are null for a malformed line."""
    return _parse_records(lines, _LIST_FIELDS, reading)


def parse_delivered_checks(
    lines: DataFrame, reading: Reading = Reading.FULL
) -> DataFrame:
    """Parse valid checks from log lines, keeping the source file and line of each."""
    return parse_log_records(lines, reading).filter(is_valid_check())


def is_malformed() -> Column:
    return F.col("field_count").isNull()


def broken_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that cannot be split into fields, using the quarantine schema."""
    malformed = _filter_data_lines(lines).filter(~is_well_formed(F.col("line")))
    return malformed.withColumns(
        {"reason": F.lit(MALFORMED), "field_count": F.lit(None).cast("int")}
    )


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return log lines that are malformed or lack a table name or a valid timestamp."""
    return _select_rejected(
        records, F.when(is_malformed(), MALFORMED).otherwise(check_rejection_reason())
    )


def strict_rejection_reason() -> Column:
    """Return the first rejection reason, or null for a valid check with exactly five fields."""
    return (
        F.when(is_malformed(), MALFORMED)
        .when(F.col("field_count") < len(_LOG_FIELDS), TOO_FEW_FIELDS)
        .when(F.col("field_count") > len(_LOG_FIELDS), TOO_MANY_FIELDS)
        .otherwise(check_rejection_reason())
    )


def get_strictly_rejected_lines(records: DataFrame) -> DataFrame:
    return _select_rejected(records, strict_rejection_reason())


def file_fingerprint() -> Column:
    """Aggregate a file's numbered lines into a 128-bit fingerprint independent of row order."""
    line_hashes = (F.xxhash64(F.lit(seed), "line_no", "line") for seed in range(2))
    return F.concat_ws(
        ":", *(F.sum(line_hash.cast("decimal(20, 0)")) for line_hash in line_hashes)
    )


def get_delivery_dates(lines: DataFrame) -> list[date]:
    """Return the sorted, distinct delivery dates, including those of header-only files."""
    return sorted(day for (day,) in lines.select("file_date").distinct().collect())


def build_delivery_calendar(lines: DataFrame, period: Period) -> DataFrame:
    """Return each `check_day` in the period with a `has_file` flag. Header-only files count."""
    delivered = lines.select(
        F.col("file_date").alias("check_day"), F.lit(True).alias("has_file")
    )
    calendar = period.calendar(lines.sparkSession).join(
        delivered.distinct(), "check_day", "left"
    )
    return calendar.fillna({"has_file": False})


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def _parse_records(
    lines: DataFrame, names: tuple[str, ...], reading: Reading
) -> DataFrame:
    parsed = with_column_computed_once(
        _filter_data_lines(lines), "fields", split_line(F.col("line"))
    )
    return parsed.select(*LINE_COLUMNS, *_record_columns(names, reading))


@built_once
def _record_columns(names: tuple[str, ...], reading: Reading) -> tuple[Column, ...]:
    """Build the named field columns, the last field in CUT mode, `field_count` and `repaired`."""
    fields = F.col("fields")
    last_index = len(names) - 1
    return (
        *(
            field_value(fields, position).alias(name)
            for position, name in enumerate(names[:last_index])
        ),
        last_column(fields, last_index, reading).alias(names[last_index]),
        last_column(fields, last_index, Reading.CUT).alias("cut_schedule"),
        F.array_size(fields).alias("field_count"),
        (F.array_size(fields) > len(names)).alias("repaired"),
    )


def _select_rejected(records: DataFrame, reason: Column) -> DataFrame:
    rejected = records.filter(reason.isNotNull())
    return rejected.select(*LINE_COLUMNS, reason.alias("reason"), "field_count")
