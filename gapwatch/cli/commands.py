"""CLI subcommand registration and dispatch."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gapwatch.cli import options
from gapwatch.jobs import (
    archive,
    backfill,
    checker,
    csv_results,
    daily,
    ingest,
    late_deliveries,
    mixed_files,
    notifications,
    predictions,
    summaries,
    warehouse_alert,
    watch_list_upkeep,
)
from gapwatch.plans.catalog import all_queries
from gapwatch.session import build_session
from gapwatch.streaming.alerts import (
    live_day_results,
    live_delivery_alerts,
    live_first_alerts,
    live_recovery_notices,
)
from gapwatch.streaming.ingest import live_checks
from gapwatch.streaming.monitoring import (
    live_hourly_counts,
    live_silences,
    live_status_board,
)
from gapwatch.streaming.notifications import live_notifications

BATCH_JOBS = {
    "text-alert": daily.run_text_alert,
    "schema-alerts": daily.run_schema_alerts,
    "html-alert": daily.run_html_alert,
    "check-stage": daily.run_check_stage,
    "mail-stage": daily.run_mail_stage,
    "unresolved-alert": daily.run_unresolved_alert,
    "notify": notifications.run_notifications,
    "delivery-results": csv_results.run_delivery_results,
    "backfill-results": backfill.backfill_results,
    "backfill-outbox": backfill.backfill_outbox,
    "backfill-audit": backfill.backfill_audit,
    "load-log": ingest.load_log,
    "load-log-lines": ingest.load_log_lines,
    "validate-log-lines": ingest.validate_log_lines,
    "load-list-lines": ingest.load_list_lines,
    "load-log-files": mixed_files.load_log_files,
    "load-list-files": mixed_files.load_list_files,
    "archive-log": archive.archive_versions,
    "load-export": ingest.load_export,
    "load-documents": ingest.load_documents,
    "seed-merged-log": late_deliveries.seed_merged_log,
    "merge-into-log": late_deliveries.merge_into_log,
    "seed-table-status": late_deliveries.seed_table_status,
    "upsert-table-status": late_deliveries.upsert_table_status,
    "seed-judged-days": late_deliveries.seed_judged_days,
    "restate-alerts": late_deliveries.restate_alerts,
    "seed-watch-list": watch_list_upkeep.seed_watch_list,
    "sync-watch-list": watch_list_upkeep.sync_watch_list,
    "record-list-history": watch_list_upkeep.record_history,
    "summarise-failures": summaries.summarise_failures,
    "train-failure-risk": predictions.train_failure_risk,
    "predict-failure-risk": predictions.predict_failure_risk,
    "check-presence": checker.check_presence,
    "check-content": checker.check_content,
    "check-volume": checker.check_volume,
    "check-links": checker.check_links,
    "warehouse-alert": warehouse_alert.run_warehouse_alert,
}

LIVE_JOBS = {
    "live-checks": live_checks,
    "live-results": live_day_results,
    "live-first-alerts": live_first_alerts,
    "live-delivery-alerts": live_delivery_alerts,
    "live-recovery-notices": live_recovery_notices,
    "live-status-board": live_status_board,
    "live-hourly-counts": live_hourly_counts,
    "live-silences": live_silences,
    "live-notifications": live_notifications,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gapwatch").setLevel(logging.INFO)
    args.run(build_session(f"gapwatch {args.function.__name__}"), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="gapwatch", description="Data-availability alerting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in BATCH_JOBS.items():
        _add_subcommand(subparsers.add_parser, name, job, _run_batch)
    for name, job in LIVE_JOBS.items():
        _add_live_options(
            _add_subcommand(subparsers.add_parser, name, job, _run_live), job
        )
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of datasets."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in all_queries().items():
        _add_subcommand(
            query_subparsers.add_parser, name, function, _run_query
        ).add_argument(
            "--save", metavar="PATH", help="write all rows to this new Parquet folder"
        )
    return parser


def _add_subcommand(
    add_parser: Callable[..., ArgumentParser],
    name: str,
    function: Callable[..., object],
    runner: Callable[[SparkSession, Namespace], None],
) -> ArgumentParser:
    description = inspect.getdoc(function)
    parser = add_parser(name, help=description.splitlines()[0], description=description)
    options.add_function_options(parser, function)
    parser.set_defaults(function=function, run=runner)
    return parser


def _add_live_options(parser: ArgumentParser, job: Callable[..., object]) -> None:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running with a batch every INTERVAL, such as '1 minute'; "
        "without it the job catches up and stops",
    )
    parser.set_defaults(overwritten=False)
    # Overwritten result files are always re-read, so the notifications job needs no flag.
    if job is not live_notifications:
        parser.add_argument(
            "--overwritten",
            action="store_true",
            help="read a log file again when it has changed",
        )


def _run_batch(spark: SparkSession, args: Namespace) -> None:
    args.function(**options.build_kwargs(args.function, spark, args))


def _run_live(spark: SparkSession, args: Namespace) -> None:
    job = args.function(**options.build_kwargs(args.function, spark, args, live=True))
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result_df = args.function(**options.build_kwargs(args.function, spark, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)
