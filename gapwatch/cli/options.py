"""Command-line options derived from job parameter names.

Parameter names are consistent across jobs, so this module maps each name to its options once.
"""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gapwatch.functions.csv_fields import Reading
from gapwatch.jobs.inputs import AlertInputs
from gapwatch.jobs.outputs import Envelope
from gapwatch.operators.reconciliation import Link
from gapwatch.operators.warehouse_checks import TableSpec
from gapwatch.period import Period
from gapwatch.sources import datasets, feeds, raw_files
from gapwatch.sources.header_csv import read_csv
from gapwatch.streaming.running import Stream

INPUT_DATASETS = {
    "log": datasets.CHECK_LOG,
    "export": datasets.CHECK_EXPORT,
    "watch_list": datasets.WATCH_LIST,
    "log_lines": datasets.CHECK_LOG_LINES,
    "list_lines": datasets.WATCH_LIST_LINES,
    "documents": datasets.RESULT_DOCUMENTS,
}


def period(text: str) -> Period:
    start, _, end = text.partition("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end or start))


def table_specs(path: str) -> list[TableSpec]:
    return [
        TableSpec(**fields)
        for fields in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def links(path: str) -> list[Link]:
    return [
        Link(**fields) for fields in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


_PERIOD = {"type": period, "metavar": "FIRST..LAST"}
_SPECS = {
    "type": table_specs,
    "metavar": "FILE",
    "help": "JSON list of the tables and their rules",
}
_OPTIONS = {
    "folder": {"metavar": "PATH", "help": "where the job keeps its tables"},
    "data_dir": {
        "metavar": "PATH",
        "help": "the folder with one NAME.parquet per input",
    },
    "run_day": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "the day to judge",
    },
    "horizon": {
        "type": datetime.fromisoformat,
        "help": "measure open silences up to this moment",
    },
    "period": {**_PERIOD, "help": "the days to cover, both included"},
    "training": {**_PERIOD, "help": "the days to learn from, both included"},
    "specs": _SPECS,
    "tables": _SPECS,
    "links": {
        "type": links,
        "metavar": "FILE",
        "help": "JSON list of the links between tables",
    },
    "files": {"metavar": "PATH", "help": "the folder with the CSV files"},
    "buckets": {
        "type": int,
        "metavar": "N",
        "help": "folders to spread a new table over",
    },
    "tables_per_step": {
        "type": int,
        "metavar": "N",
        "help": "tables to test at a time",
    },
    "quiet_weekends": {
        "action": "store_true",
        "help": "no mail for a weekend day without checks",
    },
    "escape": {"action": "store_true", "help": "escape markup in names and messages"},
    "resume": {
        "action": "store_true",
        "help": "reuse the day's stored result if there is one",
    },
    "rebuild": {
        "action": "store_true",
        "help": "also redo the days that are already stored",
    },
    "tables_per_mail": {
        "type": int,
        "metavar": "N",
        "help": "most tables that one mail names",
    },
    "days_per_step": {"type": int, "metavar": "N", "help": "days to store at a time"},
    "deliveries_per_step": {
        "type": int,
        "metavar": "N",
        "help": "deliveries to apply at a time",
    },
    "max_pause_hours": {
        "type": int,
        "metavar": "N",
        "help": "longest pause that is no silence",
    },
}


def add_function_options(
    parser: ArgumentParser, function: Callable[..., object]
) -> None:
    """Add the CLI options that correspond to a function's parameters."""
    parameters = inspect.signature(function).parameters
    for name, parameter in parameters.items():
        if name == "inputs":
            parser.add_argument("--log", required=True, metavar="PATH")
            parser.add_argument(
                "--log-by-day",
                action="store_true",
                help="the log is a store written by load-log",
            )
            parser.add_argument(
                "--watch-list", metavar="PATH", help="without it, all tables count"
            )
        elif name == "envelope":
            parser.add_argument("--sender", required=True, metavar="ADDRESS")
            parser.add_argument("--recipient", required=True, metavar="ADDRESS")
        elif name in INPUT_DATASETS:
            parser.add_argument(_to_cli_flag(name), required=True, metavar="PATH")
        elif name == "run_day" and parameter.default is parameter.empty:
            overrides = {
                "default": date.today(),
                "help": "the day to judge, by default today",
            }
            parser.add_argument(_to_cli_flag(name), **(_OPTIONS[name] | overrides))
        elif name not in ("spark", "reading"):
            required = parameter.default is parameter.empty
            parser.add_argument(_to_cli_flag(name), required=required, **_OPTIONS[name])
    if parameters.keys() & {"inputs", *INPUT_DATASETS}:
        _add_file_options(parser)


def build_kwargs(
    function: Callable[..., object],
    spark: SparkSession,
    args: Namespace,
    live: bool = False,
) -> dict[str, object]:
    """Build a function's keyword arguments from the parsed CLI arguments.

    If `live` is set, the first input is a stream and the others are re-read for every micro-batch.
    """
    param_names = list(inspect.signature(function).parameters)

    def resolve_argument(name: str) -> object:
        if name == "spark":
            return spark
        if name == "inputs":
            return AlertInputs(
                log_path=args.log,
                watch_list_path=args.watch_list,
                file_format="parquet" if args.parquet else "csv",
                reading=args.reading,
                csv_options=_csv_options(args),
                log_by_day=args.log_by_day,
            )
        if name == "envelope":
            return Envelope(args.sender, args.recipient)
        if live and name == param_names[0]:
            return _read_input_stream(spark, args, name)
        if name in INPUT_DATASETS:
            return (
                partial(_read, spark, args, name) if live else _read(spark, args, name)
            )
        return getattr(args, name)

    kwargs = {name: resolve_argument(name) for name in param_names}
    return {name: value for name, value in kwargs.items() if value is not None}


def _add_file_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--parquet",
        action="store_true",
        help="the inputs are Parquet, not CSV or JSON files",
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    parser.add_argument(
        "--cut-schedules",
        dest="reading",
        action="store_const",
        const=Reading.CUT,
        default=Reading.FULL,
        help="end an unquoted schedule at its first comma, as a plain CSV reader does",
    )


def _read(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    dataset = INPUT_DATASETS[name]
    path = getattr(args, name)
    if args.parquet:
        return spark.read.schema(dataset.schema).parquet(path).select(*dataset.columns)
    if name == "documents":
        return raw_files.read_result_files(spark, path)
    if name.endswith("_lines"):
        return raw_files.read_delivered_lines(spark, path)
    return read_csv(spark, path, dataset, args.reading, _csv_options(args))


def _read_input_stream(spark: SparkSession, args: Namespace, name: str) -> Stream:
    dataset = INPUT_DATASETS[name]
    path = getattr(args, name)
    if args.parquet and args.overwritten:
        raise ValueError(
            "--overwritten is for text files; Parquet files need new names"
        )
    if args.parquet:
        return (
            datasets.file_reader(spark, live=True).schema(dataset.schema).parquet(path)
        )
    if name == "documents":
        return feeds.stream_result_files(spark, path, args.folder)
    seen_files_path = (
        f"{args.folder}/seen_by_{args.function.__name__}" if args.overwritten else None
    )
    if name.endswith("_lines"):
        return feeds.stream_delivered_lines(spark, path, seen_files_path)
    return feeds.stream_csv(
        spark, path, dataset, args.reading, _csv_options(args), seen_files_path
    )


def _csv_options(args: Namespace) -> dict[str, str]:
    return {"multiLine": str(args.multi_line)}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
