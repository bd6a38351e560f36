"""Run data quality checks on warehouse tables and write the outcomes to a shared check log.

Run each job once without a `period` to cover the full history, then daily for the run day. The log
is partitioned by check kind and day, and a run replaces only its own checks for the days it covers.
Tables are checked in batches of `tables_per_step` to keep the query plan size bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.operators import reconciliation, warehouse_checks
from gapwatch.operators.reconciliation import Link
from gapwatch.operators.warehouse_checks import TableSpec, Warehouse
from gapwatch.period import Period
from gapwatch.sources.datasets import CHECK_LOG, parquet_path
from gapwatch.sources.tables import HashBucketedTable, SmallDailyTable, Table
from gapwatch.workspace import create_scratch_dir

PRESENCE = "presence"
CONTENT = "content"
VOLUME = "volume"
RECONCILIATION = "reconciliation"

TABLES_PER_BATCH = 25

_UNDATED = "undated"


def log_path(folder: str) -> str:
    """Return the path of the combined check log, which the alert jobs can read as Parquet."""
    return f"{folder}/check_log"


def outcome_log(spark: SparkSession, folder: str, kind: str) -> Table:
    """Return the log partition for one kind of check."""
    schema = f"{CHECK_LOG.schema}, check_day date"
    return SmallDailyTable(spark, f"{log_path(folder)}/kind={kind}", schema)


def read_log(spark: SparkSession, folder: str, period: Period) -> DataFrame:
    """Read the log rows for all check kinds, scanning only the period's partitions."""
    kinds = (PRESENCE, CONTENT, VOLUME, RECONCILIATION)
    logs = (outcome_log(spark, folder, kind).read(period.days()) for kind in kinds)
    return reduce(DataFrame.union, logs).drop("check_day")


def undated_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of content check outcomes for undated rows, which can't be logged by day."""
    schema = (
        "tbl_name string, row_count bigint, bad_rows bigint, status string, note string"
    )
    return HashBucketedTable(spark, f"{folder}/undated_rows", schema, buckets=1)


def missing_key_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of orphaned foreign key values, with referencing row counts per day."""
    schema = (
        "link string, data_day date, missing_key string, rows bigint, data_month string"
    )
    return Table(spark, f"{folder}/missing_keys", schema, "data_month")


def check_presence(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    folder: str,
    period: Period | None = None,
    tables_per_step: int = TABLES_PER_BATCH,
) -> DataFrame:
    """For each day, log whether each table has rows for the previous day."""
    check_fn = partial(warehouse_checks.daily_presence, period=period)
    outcomes = run_table_checks(spark, data_dir, specs, check_fn, tables_per_step)
    return _log_outcomes(
        outcomes,
        outcome_log(spark, folder, PRESENCE),
        _table_name_filter(specs),
        period,
    )


def check_content(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    folder: str,
    period: Period | None = None,
    tables_per_step: int = TABLES_PER_BATCH,
) -> DataFrame:
    """For each day with rows, log whether they satisfy the table's rules and any violations."""
    read_table = _make_table_reader(spark, data_dir)
    check_fn = partial(
        warehouse_checks.daily_content, period=period, open_table=read_table
    )
    outcomes = run_table_checks(spark, data_dir, specs, check_fn, tables_per_step)
    undated = undated_table(spark, folder)
    undated.supersede(
        outcomes.filter(F.isnull("data_day")),
        _table_name_filter(specs),
        undated.partitions(),
    )
    return _log_outcomes(
        outcomes, outcome_log(spark, folder, CONTENT), _table_name_filter(specs), period
    )


def check_volume(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    folder: str,
    period: Period | None = None,
    tables_per_step: int = TABLES_PER_BATCH,
) -> DataFrame:
    """For each day with rows, log whether the row count is within the usual range."""
    check_fn = partial(warehouse_checks.daily_volume, period=period)
    outcomes = run_table_checks(spark, data_dir, specs, check_fn, tables_per_step)
    return _log_outcomes(
        outcomes, outcome_log(spark, folder, VOLUME), _table_name_filter(specs), period
    )


def check_links(
    spark: SparkSession,
    data_dir: str,
    links: Sequence[Link],
    folder: str,
    period: Period | None = None,
    tables_per_step: int = TABLES_PER_BATCH,
) -> DataFrame:
    """For each day with rows, log whether all foreign key values exist in their target tables."""
    read_table = _make_table_reader(spark, data_dir)

    def check_link(link: Link) -> DataFrame:
        source = read_table(link.table)
        target = read_table(link.target_table)
        return reconciliation.check_foreign_key(link, source, target, period)

    batches = _split_into_batches(links, tables_per_step)
    findings = _materialize_batches(
        spark, (reduce(DataFrame.union, map(check_link, batch)) for batch in batches)
    )
    link_names = [link.name for link in links]

    key_table = missing_key_table(spark, folder)
    month = F.coalesce(F.trunc("data_day", "month").cast("string"), F.lit(_UNDATED))
    missing_keys = findings.filter(F.col("missing_key").isNotNull()).withColumn(
        "data_month", month
    )
    is_stale = F.col("link").isin(link_names)
    months = key_table.partitions()
    if period:
        is_stale &= F.isnull("data_day") | period.shifted(-1).contains(
            F.col("data_day")
        )
        months = {_UNDATED, *(day.replace(day=1) for day in period.shifted(-1).days())}
    key_table.supersede(missing_keys, is_stale, months)

    outcomes = reconciliation.summarize_daily_reconciliation(findings)
    replace_where = F.substring_index("note", ": ", 1).isin(link_names)
    return _log_outcomes(
        outcomes, outcome_log(spark, folder, RECONCILIATION), replace_where, period
    )


def run_table_checks(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    check_fn: Callable[[Warehouse], DataFrame],
    tables_per_step: int = TABLES_PER_BATCH,
) -> DataFrame:
    """Apply `check_fn` to the tables in batches and return the combined results."""
    read_table = _make_table_reader(spark, data_dir)
    batches = _split_into_batches(specs, tables_per_step)
    return _materialize_batches(
        spark, (check_fn([(s, read_table(s.name)) for s in batch]) for batch in batches)
    )


def _make_table_reader(
    spark: SparkSession, data_dir: str
) -> Callable[[str], DataFrame]:
    return cache(lambda name: spark.read.parquet(parquet_path(data_dir, name)))


def _split_into_batches(items: Sequence, batch_size: int) -> list[Sequence]:
    if not items:
        raise ValueError("there is nothing to check")
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]


def _materialize_batches(
    spark: SparkSession, batches: Iterable[DataFrame]
) -> DataFrame:
    path = create_scratch_dir(spark, "outcomes")
    for batch in batches:
        batch.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _table_name_filter(specs: Sequence[TableSpec]) -> Column:
    return F.col("tbl_name").isin([spec.name for spec in specs])


def _log_outcomes(
    outcomes: DataFrame, log: Table, replace_where: Column, period: Period | None
) -> DataFrame:
    log_rows = warehouse_checks.as_log_rows(
        outcomes.filter(F.col("check_day").isNotNull())
    )
    log.supersede(
        log_rows, replace_where, period.days() if period else log.partitions()
    )
    return outcomes
