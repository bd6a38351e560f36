"""Parsing and arithmetic for check timestamps.

All timestamps are wall-clock `timestamp_ntz` values and are never converted to a timezone-aware
type, so results are independent of the session time zone, even within a daylight saving gap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: `2024-03-25 07:50:00`, `2024-03-25T07:50:00.123456` and
# `25-MAR-24 07.50.00.123456 AM`. A plain cast would also accept partial timestamps and time zones.
CHECK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
EXPORT_TIME_PATTERN = (
    r"(?i)\A\d\d-[a-z]{3}-\d\d (0[1-9]|1[0-2])\.\d\d\.[0-5]\d\.\d{6} [ap]m\z"
)
MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"

# Weekday numbers used by schedules; Monday is 2 and Friday is 6.
SATURDAY = 0
SUNDAY = 1

_EPOCH = datetime(1970, 1, 1)


def parse_check_time(text: Column) -> Column:
    """Parse a timestamp formatted exactly as `yyyy-MM-dd HH:mm:ss`. Return null if invalid.

    This runs on every log row, so it avoids a regex. Once the separators and the first and last
    digits are validated, the cast accepts only digits in the remaining positions.
    """
    raw_bytes = text.cast("binary")
    expected_length = len(CHECK_TIME_FORMAT)
    matches_format = (
        (F.length(raw_bytes) == expected_length)
        & (text >= "0001")
        & raw_bytes.substr(-1, 1).between(b"0", b"9")
    )
    for position, character in enumerate(CHECK_TIME_FORMAT, 1):
        if not character.isalpha():
            matches_format &= raw_bytes.substr(position, 1) == character.encode()
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with up to six fractional digits. Return null if invalid."""
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_export_time(text: Column) -> Column:
    """Parse the database's 12-hour export format or the log format. Return null if invalid."""

    def parse_two_digits(position: int) -> Column:
        return F.substring(text, position, 2).cast("int")

    is_pm = F.upper(F.substring(text, 27, 2)) == "PM"
    export_timestamp = F.try_make_timestamp_ntz(
        parse_two_digits(8) + 2000,
        F.find_in_set(F.upper(F.substring(text, 4, 3)), F.lit(MONTH_NAMES)),
        parse_two_digits(1),
        parse_two_digits(11) % 12 + is_pm.cast("int") * 12,
        parse_two_digits(14),
        F.substring(text, 17, 9).cast("decimal(8,6)"),
    )
    return F.when(text.rlike(EXPORT_TIME_PATTERN), export_timestamp).otherwise(
        parse_check_time(text)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_iso_time(timestamp: Column) -> Column:
    return F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))


def data_time(check_time: Column) -> Column:
    """Return the timestamp of the data being checked, one day before `check_time`."""
    return check_time - F.expr("INTERVAL 1 DAY")


def weekday(timestamp: Column) -> Column:
    """Return the weekday in schedule numbering: Saturday is 0, Sunday is 1 and Friday is 6."""
    return F.dayofweek(timestamp) % 7


def is_weekend(day: Column) -> Column:
    return weekday(day).isin(SATURDAY, SUNDAY)


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def second_of_day(timestamp: Column) -> Column:
    return seconds_between(
        timestamp.cast("date").cast("timestamp_ntz"), timestamp
    ).cast("int")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp) % 1
    )


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.floor(
        seconds_between(timestamp_literal(_EPOCH), timestamp) / bucket_seconds
    )


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that orders later timestamps first."""
    return timestamp_literal(_EPOCH) - timestamp


def date_range(start: Column, end: Column) -> Column:
    """Return dates from `start` to `end` inclusive, or null (explodes to no rows) if empty."""
    return F.when(start <= end, F.sequence(start, end))
