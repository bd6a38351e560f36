"""Helpers for building DataFrames and input files from inline test rows."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.jobs.inputs import AlertInputs
from gapwatch.jobs.outputs import Envelope
from gapwatch.operators.checks import parse_checks
from gapwatch.sources.datasets import CHECK_LOG, CHECK_LOG_LINES, WATCH_LIST
from tests.awkward import WATCH_LIST_HEADER, LOG_HEADER, to_arrow_table

ENVELOPE = Envelope("alerts@example.com", "on-call@example.com")
WEEKENDS = "* * * * 0,1"


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def make_check(
    name: str | None,
    status: str | None,
    time: str | None,
    note: str | None = None,
    schedule: str | None = None,
) -> tuple:
    return name, status, time, note, schedule


def log(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, CHECK_LOG.schema, rows)


def checks(spark: SparkSession, *rows: tuple) -> DataFrame:
    return parse_checks(log(spark, *rows))


def watch_list(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, WATCH_LIST.schema, rows)


def delivered(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    """Build a log lines DataFrame, adding a header per file. File names must start with a date."""
    rows = [
        (file_name, date.fromisoformat(file_name[:10]), line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(["header", *lines], 1)
    ]
    return make_df(spark, CHECK_LOG_LINES.schema, rows)


def evaluated(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression over a `text` column and return the results in input order."""
    df = make_df(spark, "place bigint, text string", enumerate(texts))
    return [value for _, value in sorted(df.select("place", expression).collect())]


def write_csv_inputs(
    input_dir: Path, log_rows: Iterable[tuple], watch_list_rows: Iterable[tuple]
) -> AlertInputs:
    """Write a check log and a watch list as well-formed CSV files with headers."""
    input_dir.mkdir(parents=True, exist_ok=True)
    files = {
        "log.csv": (LOG_HEADER, log_rows),
        "list.csv": (WATCH_LIST_HEADER, watch_list_rows),
    }
    for file_name, (header, rows) in files.items():
        with (input_dir / file_name).open("w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([header.split(","), *rows])
    return AlertInputs(str(input_dir / "log.csv"), str(input_dir / "list.csv"))


def list_data_files(table_dir: str | Path) -> dict[str, set[str]]:
    """Return data file names by partition value. Every write generates new file names."""
    return {
        partition.name.partition("=")[2]: {
            file.name for file in partition.glob("part-*")
        }
        for partition in Path(table_dir).glob("*=*")
    }


def find_rewritten_partitions(
    before: Mapping[str, set[str]], table_dir: str | Path
) -> list[str]:
    """Return the partitions whose files changed since an earlier `list_data_files` snapshot."""
    after = list_data_files(table_dir)
    return sorted(
        value for value in {*before, *after} if before.get(value) != after.get(value)
    )


def text() -> Column:
    """Return the input column populated by `evaluated`."""
    return F.col("text")
