"""The date range that a job run or rerun processes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before its first day {self.first}"
            )

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(len(self))]

    def with_lead_in(self, days: int) -> Period:
        """Return a copy with the start date moved back by `days`."""
        return Period(self.first - timedelta(days=days), self.last)

    def shifted(self, days: int) -> Period:
        return Period(
            self.first + timedelta(days=days), self.last + timedelta(days=days)
        )

    def contains(self, day: Column) -> Column:
        return day.between(F.lit(self.first), F.lit(self.last))

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per `check_day`, to supply days missing from the log."""
        day = F.date_add(F.lit(self.first), F.col("id").cast("int"))
        return spark.range(0, len(self), numPartitions=1).select(day.alias("check_day"))
