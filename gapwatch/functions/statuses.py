"""Check status constants and predicates. The checker may log statuses beyond the known three."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapwatch.functions.reuse import built_once

# Statuses logged by the checker.
HAS_DATA = "HAS_DATA"
NO_DATA = "NO_DATA"
ERROR_DATA = "ERROR_DATA"
KNOWN_STATUSES = [HAS_DATA, NO_DATA, ERROR_DATA]

# A failure that is logged but does not trigger an alert.
WARNING = "WARNING"

# Status of a day without alerts.
OK = "OK"

# Whether a failure falls within an expected gap in the table's schedule.
MATCH = "MATCH"
UNMATCH = "UNMATCH"


@built_once
def has_status(status: str) -> Column:
    """Check whether the `status` column equals the given value. Never returns null."""
    return F.col("status").eqNullSafe(status)


@built_once
def is_failing() -> Column:
    """Check for any non-null `status` other than HAS_DATA, known or not. Never returns null."""
    return F.col("status").isNotNull() & (F.col("status") != HAS_DATA)


@built_once
def is_alertable() -> Column:
    """Check whether the row's `status` is reported in the daily alert. Never returns null."""
    return has_status(NO_DATA) | has_status(ERROR_DATA)


def verdict(gap_expected: Column) -> Column:
    return F.when(gap_expected, MATCH).otherwise(UNMATCH)


def worst_status(no_data_tables: Column, error_data_tables: Column) -> Column:
    """Return the most severe status for the alerted tables: ERROR_DATA, then NO_DATA, then OK."""
    return (
        F.when(F.size(error_data_tables) > 0, ERROR_DATA)
        .when(F.size(no_data_tables) > 0, NO_DATA)
        .otherwise(OK)
    )
