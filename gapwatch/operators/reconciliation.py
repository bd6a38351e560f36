"""Referential integrity checks that find orphaned rows, such as those left by a partial load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.statuses import ERROR_DATA, HAS_DATA
from gapwatch.operators.relational import skew_safe_join
from gapwatch.period import Period


@dataclass(frozen=True)
class Link:
    """Every non-null `column` value of `table` must occur in `target_column` of `target_table`."""

    table: str
    date_column: str
    column: str
    target_table: str
    target_column: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column} in {self.target_table}.{self.target_column}"


def check_foreign_key(
    fk: Link, source: DataFrame, target: DataFrame, period: Period | None = None
) -> DataFrame:
    """Count source `rows` by `data_day` and `missing_key`, which is null for valid rows.

    The target is not filtered by date. Source rows with a null date are included in every period.
    """
    day = F.col(fk.date_column).cast("date")
    if period:
        source = source.filter(period.shifted(-1).contains(day) | day.isNull())
    source_keys = source.select(fk.column)
    target_keys = target.select(fk.target_column)
    common_type = source_keys.union(target_keys).schema[0].dataType
    key_counts = source.groupBy(
        day.alias("data_day"), F.col(fk.column).cast(common_type).alias("value")
    ).count()
    target_keys = target_keys.select(
        target_keys[0].cast(common_type).alias("value"), F.lit(True).alias("found")
    )
    missing_key = F.when(F.col("found").isNull(), F.col("value").cast("string"))
    metadata = {"link": fk.name, "tbl_name": fk.table, "target_table": fk.target_table}
    return (
        skew_safe_join(key_counts, target_keys.distinct(), ["value"], "left")
        .groupBy("data_day", missing_key.alias("missing_key"))
        .agg(F.sum("count").alias("rows"))
        .withColumns({name: F.lit(value) for name, value in metadata.items()})
    )


def summarize_daily_reconciliation(findings: DataFrame) -> DataFrame:
    """Count unmatched rows and keys per foreign key and day, with status ERROR_DATA if any."""
    unmatched = F.sum(
        F.when(F.col("missing_key").isNotNull(), F.col("rows")).otherwise(0)
    )
    note = F.format_string(
        "%s: %d of %d rows unmatched", "link", unmatched, F.sum("rows")
    )
    return (
        findings.groupBy("tbl_name", "target_table", "data_day", "link")
        .agg(
            F.date_add("data_day", 1).alias("check_day"),
            F.sum("rows").alias("row_count"),
            unmatched.alias("unmatched_rows"),
            F.count("missing_key").alias("missing_keys"),
            F.when(unmatched > 0, ERROR_DATA).otherwise(HAS_DATA).alias("status"),
            note.alias("note"),
        )
        .drop("link")
    )
