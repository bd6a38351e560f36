"""Data quality checks on warehouse tables, whose results populate the check log.

Each check covers a table's full history or a given `period` of check days. A check validates the
previous day's rows. When a period is given, other days are filtered out in the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.statuses import ERROR_DATA, HAS_DATA, NO_DATA, WARNING
from gapwatch.operators.checks import LOGGED_SCHEDULE_COLUMN
from gapwatch.operators.relational import skew_safe_join
from gapwatch.period import Period

DUPLICATE_KEY = "repeated key"


@dataclass(frozen=True)
class TableSpec:
    """A monitored warehouse table and its data quality constraints.

    `required` lists the non-nullable columns (`*` for all), and the `key` columns form a unique
    key. `rules` maps a violation name to a SQL condition that valid rows satisfy. As with a SQL
    CHECK constraint, a row passes if the condition is null. `references` maps a foreign key column
    to the `table.column` that must contain each of its non-null values.
    """

    name: str
    date_column: str
    key: Sequence[str] = ()
    required: Sequence[str] = ()
    rules: Mapping[str, str] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)

    def data_day(self) -> Column:
        return F.col(self.date_column).cast("date").alias("data_day")

    def is_dated_in(self, data_days: Period | None) -> Column:
        day = F.col(self.date_column).cast("date")
        return day.isNotNull() if data_days is None else data_days.contains(day)

    def row_defects(self, columns: Sequence[str]) -> dict[str, Column]:
        """Map each row-level violation name to a predicate that detects it and is never null."""
        required = columns if "*" in self.required else self.required
        null_violations = {f"missing {name}": F.col(name).isNull() for name in required}
        rule_violations = {
            name: F.expr(rule).eqNullSafe(False) for name, rule in self.rules.items()
        }
        return null_violations | rule_violations


Warehouse = Sequence[tuple[TableSpec, DataFrame]]


def daily_presence(warehouse: Warehouse, period: Period | None = None) -> DataFrame:
    """Return the `row_count` and presence `status` per table and day.

    Without a period, the range spans each table's earliest to latest date. Rows with a null date
    are ignored. Gaps are filled by expanding each counted day to include the empty days after it.
    """
    data_days = period and period.shifted(-1)
    counts = row_counts(warehouse, data_days)
    if data_days:
        counts = _with_boundary_days(
            counts, [spec.name for spec, _ in warehouse], data_days
        )
    next_day = F.lead("data_day").over(
        Window.partitionBy("tbl_name").orderBy("data_day")
    )
    date_range = F.sequence("data_day", F.coalesce(F.date_sub(next_day, 1), "data_day"))
    row_count = F.when(F.col("offset") == 0, F.col("row_count")).otherwise(0)
    return (
        counts.withColumn("stretch", date_range)
        .select(
            "tbl_name", "row_count", F.posexplode("stretch").alias("offset", "data_day")
        )
        .select(
            "tbl_name",
            "data_day",
            F.date_add("data_day", 1).alias("check_day"),
            row_count.alias("row_count"),
            F.when(row_count > 0, HAS_DATA).otherwise(NO_DATA).alias("status"),
            _row_count_note(row_count).alias("note"),
        )
    )


def daily_content(
    warehouse: Warehouse,
    open_table: Callable[[str], DataFrame],
    period: Period | None = None,
) -> DataFrame:
    """Count `bad_rows` per table and non-empty day, with counts per violation in `note`.

    The `status` is ERROR_DATA if any row is invalid, otherwise HAS_DATA. Rows with a null date are
    reported under a null day, regardless of the period. All rows with a duplicate key are invalid,
    even across days, as the correct one can't be determined. `open_table` loads referenced tables.
    """
    data_days = period and period.shifted(-1)
    return _union(
        _check_table_content(spec, df, open_table, data_days) for spec, df in warehouse
    )


def daily_volume(
    warehouse: Warehouse,
    period: Period | None = None,
    look_back: int = 28,
    min_history: int = 7,
    tolerance: float = 2.0,
) -> DataFrame:
    """Check row counts per table and non-empty day: WARNING if anomalous, otherwise HAS_DATA.

    Partial and duplicate loads pass the presence check. They are flagged here if the row count
    differs by more than a factor of `tolerance` from the rolling median of non-empty days in the
    previous `look_back` days.
    """
    table_window = Window.partitionBy("tbl_name").orderBy(F.unix_date("data_day"))
    lookback_window = table_window.rangeBetween(-look_back, -1)
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    median = F.when(
        F.count("*").over(lookback_window) >= min_history,
        F.percentile(row_count, 0.5).over(lookback_window),
    )
    is_anomaly = (row_count * tolerance < baseline) | (row_count > baseline * tolerance)
    baseline_note = F.when(is_anomaly, F.concat(F.lit("usually "), F.floor(baseline)))
    counts = row_counts(
        warehouse, period and period.shifted(-1).with_lead_in(look_back)
    )
    results = counts.withColumn("usual_rows", median).select(
        "tbl_name",
        "data_day",
        F.date_add("data_day", 1).alias("check_day"),
        row_count,
        baseline,
        F.when(is_anomaly, WARNING).otherwise(HAS_DATA).alias("status"),
        F.concat_ws(", ", _row_count_note(row_count), baseline_note).alias("note"),
    )
    return results.filter(period.contains(F.col("check_day"))) if period else results


def as_log_rows(results: DataFrame, time_of_day: str = "06:00:00") -> DataFrame:
    """Convert check results to the check log's five string columns, plus `check_day`."""
    return results.select(
        "tbl_name",
        "status",
        F.concat_ws(" ", F.col("check_day").cast("string"), F.lit(time_of_day)).alias(
            "check_date"
        ),
        "note",
        F.lit(None).cast("string").alias(LOGGED_SCHEDULE_COLUMN),
        "check_day",
    )


def row_counts(warehouse: Warehouse, data_days: Period | None = None) -> DataFrame:
    """Return the `row_count` for each table and non-empty `data_day`."""
    dated_rows = _union(
        df.filter(spec.is_dated_in(data_days)).select(
            F.lit(spec.name).alias("tbl_name"), spec.data_day()
        )
        for spec, df in warehouse
    )
    return dated_rows.groupBy("tbl_name", "data_day").agg(
        F.count("*").alias("row_count")
    )


def _with_boundary_days(
    counts: DataFrame, table_names: Sequence[str], data_days: Period
) -> DataFrame:
    """Ensure every table, even an empty one, has a count for the period's first and last day."""
    boundary_rows = [
        (name, day, 0)
        for name in table_names
        for day in (data_days.first, data_days.last)
    ]
    padded_counts = counts.union(
        counts.sparkSession.createDataFrame(boundary_rows, counts.schema)
    )
    return padded_counts.groupBy("tbl_name", "data_day").agg(
        F.sum("row_count").alias("row_count")
    )


def _check_table_content(
    spec: TableSpec,
    table: DataFrame,
    open_table: Callable[[str], DataFrame],
    data_days: Period | None,
) -> DataFrame:
    df = table.filter(spec.is_dated_in(data_days) | ~spec.is_dated_in(None))
    violations = spec.row_defects(table.columns)
    for column, target in spec.references.items():
        ref_table, _, key = target.rpartition(".")
        match_column = f"_found_{column}"
        ref_value = F.col(key).try_cast(df.schema[column].dataType)
        ref_keys = (
            open_table(ref_table)
            .select(ref_value.alias(column), F.lit(True).alias(match_column))
            .distinct()
        )
        df = skew_safe_join(df, ref_keys, [column], "left")
        violations[f"{column} not in {ref_table}"] = (
            F.col(column).isNotNull() & F.col(match_column).isNull()
        )
    if spec.key:
        key = F.struct(*spec.key)
        key_counts = table.groupBy(key.alias("_key")).agg(F.count("*").alias("_uses"))
        duplicate_keys = key_counts.filter(F.col("_uses") > 1)
        df = skew_safe_join(
            df.withColumn("_key", key), duplicate_keys, ["_key"], "left"
        )
        violations[DUPLICATE_KEY] = F.col("_uses").isNotNull()

    violation_notes = (
        F.when(
            F.count_if(predicate) > 0,
            F.concat(F.lit(f"{name}: "), _row_count_note(F.count_if(predicate))),
        )
        for name, predicate in violations.items()
    )
    row_count = F.count("*")
    bad_rows = F.count_if(reduce(or_, violations.values(), F.lit(False)))
    note = F.when(bad_rows > 0, F.concat_ws("; ", *violation_notes)).otherwise(
        _row_count_note(row_count)
    )
    results = df.groupBy(spec.data_day()).agg(
        row_count.alias("row_count"),
        bad_rows.alias("bad_rows"),
        F.when(bad_rows > 0, ERROR_DATA).otherwise(HAS_DATA).alias("status"),
        note.alias("note"),
    )
    check_day = F.date_add("data_day", 1).alias("check_day")
    return results.select(
        F.lit(spec.name).alias("tbl_name"), "data_day", check_day, *results.columns[1:]
    )


def _row_count_note(count: Column) -> Column:
    return F.concat(count.cast("string"), F.lit(" rows"))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
