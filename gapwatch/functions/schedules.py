"""Cron-like schedules that define when a table is expected to receive no data.

A schedule has five whitespace-separated fields: minute, hour, day of month, month and weekday. Each
field is `*` or a comma-separated list of numbers and `low-high` ranges. Differences from cron:

* Saturday is 0, Sunday is 1 and Friday is 6.
* Day of month and weekday must both match.
* Wraparound ranges, steps and names are unsupported. Such items match nothing.

A schedule is compiled to five bitmasks, one per field. Matching a timestamp then takes five bit
lookups, and schedules can be compared and intersected with integer operations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapwatch.functions.reuse import built_once
from gapwatch.functions.times import weekday

NUMBER_OR_RANGE = r"\A[0-9]+(-[0-9]+)?\z"

# Above every field's maximum, but still a valid shift amount for a 64-bit mask.
_OUT_OF_RANGE = 61


@dataclass(frozen=True)
class CronField:
    """The position and valid value range of a schedule field."""

    name: str
    position: int
    low: int
    high: int

    @property
    def full_mask(self) -> int:
        return (1 << self.high + 1) - (1 << self.low)


MINUTES = CronField("minutes", 0, 0, 59)
HOURS = CronField("hours", 1, 0, 23)
DAYS = CronField("days", 2, 1, 31)
MONTHS = CronField("months", 3, 1, 12)
WEEKDAYS = CronField("weekdays", 4, 0, 6)
FIELDS = (MINUTES, HOURS, DAYS, MONTHS, WEEKDAYS)

_CRON_WEEKDAYS = CronField("weekdays", 4, 0, 7)


class WeekdayNumbering(Enum):
    """Numbering convention for the weekday field."""

    SATURDAY_ZERO = "saturday-zero"
    CRON = "cron"


def split_fields(schedule: Column) -> Column:
    return F.regexp_extract_all(schedule, F.lit(r"\S+"), 0)


def has_five_fields(schedule: Column) -> Column:
    return schedule.rlike(r"\A\s*+\S++(?:\s++\S++){4}\s*+\z")


def compile_schedule(
    schedule: Column, numbering: WeekdayNumbering = WeekdayNumbering.SATURDAY_ZERO
) -> Column:
    """Compile a schedule to five bitmasks, or null if it is null or has the wrong field count.

    Bit `v` of a mask is set if the field matches `v`. Weekday bits always start at Saturday,
    regardless of the input numbering.
    """
    uses_cron_numbering = numbering is WeekdayNumbering.CRON
    fields = (*FIELDS[:-1], _CRON_WEEKDAYS) if uses_cron_numbering else FIELDS
    masks = F.zip_with(split_fields(schedule), _full_masks(fields), _field_mask)
    if uses_cron_numbering:
        masks = F.transform(masks, _renumber_cron_weekdays)
    return F.when(has_five_fields(schedule), masks)


@built_once
def masks_of(
    column: str, numbering: WeekdayNumbering = WeekdayNumbering.SATURDAY_ZERO
) -> Column:
    """Apply `compile_schedule` to the named column."""
    return compile_schedule(F.col(column), numbering)


def matches_field(masks: Column, field: CronField, value: Column) -> Column:
    return F.bit_get(masks[field.position], value) == 1


def matches_day(masks: Column, day: Column) -> Column:
    """Check whether a date matches all three date fields. Return false for null masks."""
    return (
        masks.isNotNull()
        & matches_field(masks, WEEKDAYS, weekday(day))
        & matches_field(masks, DAYS, F.dayofmonth(day))
        & matches_field(masks, MONTHS, F.month(day))
    )


def matches_timestamp(
    masks: Column, timestamp: Column, days_later: Column | int = 0
) -> Column:
    """Check whether a timestamp, offset by `days_later` days, matches all five fields.

    Return false for null masks. Seconds are ignored. `masks` is evaluated five times, so pass a
    precomputed column rather than an inline `compile_schedule` expression.
    """
    return (
        matches_day(masks, F.date_add(timestamp.cast("date"), days_later))
        & matches_field(masks, HOURS, F.hour(timestamp))
        & matches_field(masks, MINUTES, F.minute(timestamp))
    )


def is_gap_expected(masks: Column, check_time: Column) -> Column:
    """Check whether a schedule matches the data timestamp, one day before `check_time`."""
    return matches_timestamp(masks, check_time, days_later=-1)


@built_once
def gap_expected_by(masks: str) -> Column:
    """Apply `is_gap_expected` to the named masks column and the row's `check_time`."""
    return is_gap_expected(F.col(masks), F.col("check_time"))


def intersection(masks: Column, condition: Column) -> Column:
    """Aggregate the masks of a group's rows that satisfy `condition` into their intersection.

    A malformed schedule matches nothing. If no row qualifies, the result matches every timestamp.
    """
    return F.array(
        *(
            F.bit_and(
                F.when(
                    condition, F.coalesce(masks[field.position], F.lit(0))
                ).otherwise(field.full_mask)
            )
            for field in FIELDS
        )
    )


def allowed_values(masks: Column, field: CronField) -> Column:
    """Return the values a field matches in ascending order, or null for null masks."""
    candidates = F.sequence(F.lit(field.low), F.lit(field.high))
    return F.when(
        masks.isNotNull(),
        F.filter(candidates, lambda v: matches_field(masks, field, v)),
    )


def never_matches(masks: Column) -> Column:
    """Check whether any field matches no values."""
    return F.array_min(masks) == 0


def always_matches(masks: Column) -> Column:
    return reduce(and_, (masks[field.position] == field.full_mask for field in FIELDS))


def has_invalid_item(schedule: Column) -> Column:
    """Check whether any item is neither a number nor a range. Empty items are invalid."""
    return _any_item(schedule, lambda item, _: ~item.rlike(NUMBER_OR_RANGE))


def has_reversed_range(schedule: Column) -> Column:
    """Check whether any range's start exceeds its end. Exact for numbers of any length."""

    def is_reversed(item: Column, _: Column) -> Column:
        low, high = (
            F.lpad(bound, F.length(item), "0") for bound in _range_bounds(item)
        )
        return item.rlike(NUMBER_OR_RANGE) & (low > high)

    return _any_item(schedule, is_reversed)


def has_number_out_of_range(schedule: Column) -> Column:
    """Check whether any number or range bound is outside its field's valid range."""

    def is_out_of_range(item: Column, full_mask: Column) -> Column:
        low_bit, high_bit = (
            F.bit_get(full_mask, _parse_clamped_int(bound))
            for bound in _range_bounds(item)
        )
        return F.when(
            item.rlike(NUMBER_OR_RANGE), (low_bit == 0) | (high_bit == 0)
        ).otherwise(False)

    return _any_item(schedule, is_out_of_range)


def _any_item(
    schedule: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    def has_matching_item(text: Column, full_mask: Column) -> Column:
        return (text != "*") & F.exists(
            F.split(text, ","), lambda item: predicate(item, full_mask)
        )

    return F.array_max(
        F.zip_with(split_fields(schedule), _full_masks(FIELDS), has_matching_item)
    )


def _full_masks(fields: tuple[CronField, ...]) -> Column:
    return F.lit([field.full_mask for field in fields])


def _field_mask(text: Column, full_mask: Column) -> Column:
    combined_mask = F.aggregate(
        F.filter(F.split(text, ","), lambda item: item.rlike(NUMBER_OR_RANGE)),
        F.lit(0).cast("bigint"),
        lambda mask, item: mask.bitwiseOR(_item_mask(item)),
    )
    return F.when(text == "*", full_mask).otherwise(combined_mask.bitwiseAND(full_mask))


def _item_mask(item: Column) -> Column:
    low, high = (_parse_clamped_int(bound) for bound in _range_bounds(item))
    return _bits_from(low).bitwiseAND(F.bitwise_not(_bits_from(high + 1)))


def _range_bounds(item: Column) -> tuple[Column, Column]:
    """Return a range's start and end as strings. A single number is used for both bounds."""
    return F.substring_index(item, "-", 1), F.substring_index(item, "-", -1)


def _parse_clamped_int(digits: Column) -> Column:
    # A number that overflows an int casts to null, which `least` skips.
    return F.least(digits.try_cast("int"), F.lit(_OUT_OF_RANGE))


def _bits_from(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(-1).cast("bigint"), position)


def _renumber_cron_weekdays(mask: Column, position: Column) -> Column:
    """Rotate the weekday mask left by one, mapping cron's 6 to Saturday (0) and 7 to Sunday (1)."""
    rotated = (
        F.shiftleft(mask, 1)
        .bitwiseOR(F.shiftright(mask, 6))
        .bitwiseAND(WEEKDAYS.full_mask)
    )
    return F.when(position == WEEKDAYS.position, rotated).otherwise(mask)
