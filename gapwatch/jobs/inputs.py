"""Input configuration and readers for the alert jobs' check log and watch list."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapwatch.functions.csv_fields import Reading
from gapwatch.jobs.outputs import rejected_row_table
from gapwatch.operators.checks import (
    CHECK_SCHEMA,
    NO_NAME,
    filter_dated_rows,
    filter_log_since,
    parse_checks,
)
from gapwatch.period import Period
from gapwatch.sources.datasets import CHECK_LOG, WATCH_LIST, Dataset, empty_dataframe
from gapwatch.sources.folders import Folder
from gapwatch.sources.header_csv import read_csv
from gapwatch.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AlertInputs:
    """Paths and read options for the check log and watch list. Either input may be missing.

    `csv_options` are passed to Spark's CSV reader, e.g. `multiLine` for notes with line breaks.
    If `log_by_day` is set, `log_path` points to a typed checks table partitioned by day, such as
    the output of `ingest.load_log`, and a run reads only the partitions it needs.
    """

    log_path: str
    watch_list_path: str | None = None
    file_format: str = "csv"
    reading: Reading = Reading.FULL
    csv_options: Mapping[str, str] = field(default_factory=dict)
    log_by_day: bool = False

    @property
    def is_columnar(self) -> bool:
        return self.log_by_day or self.file_format in ("parquet", "orc")

    def has_log(self, spark: SparkSession) -> bool:
        return Folder.at(spark, self.log_path).exists()

    def require_log(self, spark: SparkSession) -> None:
        if not self.has_log(spark):
            raise FileNotFoundError(
                f"this job needs a check log, but {self.log_path} is absent"
            )

    def read_log(self, spark: SparkSession) -> DataFrame:
        """Read the raw log as string columns, or return an empty DataFrame if it is missing."""
        if self.log_by_day:
            raise ValueError("this job reads the raw log, not a store of checks by day")
        if self.has_log(spark):
            return self._read(spark, self.log_path, CHECK_LOG)
        logger.warning(
            "There is no check log at %s; nothing can be judged.", self.log_path
        )
        return empty_dataframe(spark, CHECK_LOG.schema)

    def read_checks(
        self, spark: SparkSession, period: Period | None = None
    ) -> DataFrame:
        """Read the checks for a period or the whole log. Return no rows if the log is missing."""
        if not self.log_by_day:
            return parse_checks(_prune_partitions(self.read_log(spark), period), period)
        return Table(spark, self.log_path, CHECK_SCHEMA).read(period and period.days())

    def read_dated_rows(self, spark: SparkSession, since: date) -> DataFrame:
        """Read rows with a valid timestamp on or after `since`, with or without a table name."""
        if not self.log_by_day:
            log = _prune_partitions(self.read_log(spark), Period(since, date.max))
            return filter_dated_rows(filter_log_since(log, since))
        table = Table(spark, self.log_path, CHECK_SCHEMA)
        named_rows = table.read(
            day for day in table.partitions() if day >= since.isoformat()
        )
        unnamed_rows = filter_log_since(
            rejected_row_table(spark, self.log_path).read([NO_NAME]), since
        )
        return named_rows.unionByName(
            filter_dated_rows(unnamed_rows), allowMissingColumns=True
        )

    def read_watch_list(self, spark: SparkSession) -> DataFrame | None:
        """Read the watch list, or return None if it is missing."""
        if self._has_watch_list(spark):
            return self._read(spark, self.watch_list_path, WATCH_LIST)
        logger.warning(
            "There is no watch list at %s; every logged table counts, with its own schedule.",
            self.watch_list_path,
        )
        return None

    def require_watch_list(self, spark: SparkSession) -> DataFrame:
        if not self._has_watch_list(spark):
            raise FileNotFoundError(
                f"this job needs a watch list at {self.watch_list_path}"
            )
        return self._read(spark, self.watch_list_path, WATCH_LIST)

    def _has_watch_list(self, spark: SparkSession) -> bool:
        return (
            self.watch_list_path is not None
            and Folder.at(spark, self.watch_list_path).exists()
        )

    def _read(self, spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
        if self.file_format == "csv":
            return read_csv(spark, path, dataset, self.reading, self.csv_options)
        return spark.read.load(path, self.file_format, dataset.schema)


def _prune_partitions(log: DataFrame, period: Period | None) -> DataFrame:
    """Prune a raw log to `period` if it is partitioned by day, as the checker's log is."""
    can_prune = period is not None and ("check_day", "date") in log.dtypes
    return log.filter(period.contains(log["check_day"])) if can_prune else log
