"""End-to-end CLI tests, from argument parsing to persisted output."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from gapwatch.cli.commands import BATCH_JOBS, LIVE_JOBS, build_parser
from gapwatch.jobs import checker
from gapwatch.jobs.outputs import text_outbox
from gapwatch.plans.catalog import all_queries
from tests import awkward
from tests.builders import make_check, write_csv_inputs
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark):
    def parse_and_run(*argv: object) -> None:
        args = build_parser().parse_args(list(map(str, argv)))
        args.run(spark, args)

    return parse_and_run


@pytest.fixture
def files(tmp_path):
    rows = [make_check("A", "NO_DATA", "2024-03-25 07:00:00", "two\nlines")]
    return write_csv_inputs(tmp_path / "in", rows, [("A", None)])


def test_every_command_prints_help(capsys):
    commands = [[name] for name in (*BATCH_JOBS, *LIVE_JOBS)]
    parser = build_parser()
    for argv in [[], *commands, *(["query", name] for name in all_queries())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*argv, "--help"])
        assert "usage: gapwatch" in capsys.readouterr().out


def test_run_day_defaults_to_today():
    before = date.today()
    args = build_parser().parse_args(
        ["check-stage", "--log", "log.csv", "--folder", "out"]
    )
    assert before <= args.run_day <= date.today()


def test_daily_job_reads_csv_inputs(spark, run, files, folder):
    run(
        *("text-alert", "--run-day", "2024-03-25", "--folder", folder, "--multi-line"),
        *("--log", files.log_path, "--watch-list", files.watch_list_path),
        *("--sender", "alerts@example.com", "--recipient", "on-call@example.com"),
    )
    email = text_outbox(spark, folder).read().first()
    assert (email.body.splitlines()[-1], email.recipient) == (
        "A",
        "on-call@example.com",
    )


def test_streaming_job_processes_existing_csv_files(spark, run, files, folder):
    log_glob = Path(files.log_path).with_name("log*.csv")
    run(
        *("live-first-alerts", "--folder", folder, "--multi-line"),
        *("--log", log_glob, "--watch-list", files.watch_list_path),
    )
    outbox_df = spark.read.parquet(f"{folder}/first_alert_outbox")
    assert_same_rows(outbox_df.select("tbl_name", "trigger_status"), [("A", "NO_DATA")])


def test_streaming_jobs_sharing_output_dir_each_track_overwritten_log(
    spark, run, files, folder
):
    common_args = (
        "--log",
        files.log_path,
        "--watch-list",
        files.watch_list_path,
        "--folder",
        folder,
    )
    days = [date(2024, 3, 25), date(2024, 3, 26)]
    for day in days:
        Path(files.log_path).write_text(
            f"{awkward.LOG_HEADER}\nA,NO_DATA,{day} 07:00:00,,\n"
        )
        for job in ("live-first-alerts", "live-results"):
            run(job, *common_args, "--overwritten")
        run(
            "live-hourly-counts",
            "--log",
            files.log_path,
            "--folder",
            folder,
            "--overwritten",
        )
    outbox_df = spark.read.parquet(f"{folder}/first_alert_outbox")
    results_df = spark.read.json(f"{folder}/live_results")
    assert_same_rows(
        outbox_df.select("check_day", "tbl_name"), [(day, "A") for day in days]
    )
    assert_same_rows(
        results_df.select("check_day", "status"), [(day, "NO_DATA") for day in days]
    )
    counts_df = spark.read.parquet(f"{folder}/hourly_counts")
    assert_same_rows(
        counts_df.select("check_day", "checks"), [(day, 1) for day in days]
    )


def test_checker_loads_table_specs_from_file(spark, run, awkward_dir, tmp_path, folder):
    specs_path = tmp_path / "tables.json"
    specs_path.write_text(
        json.dumps([{"name": "orders", "date_column": "o_orderdate"}])
    )
    run(
        "check-presence",
        "--data-dir",
        awkward_dir,
        "--specs",
        specs_path,
        "--folder",
        folder,
    )
    log_df = checker.outcome_log(spark, folder, checker.PRESENCE).read()
    assert_same_rows(log_df.select("status").distinct(), [("HAS_DATA",), ("NO_DATA",)])


def test_query_saves_results_for_requested_period(spark, run, awkward_dir, folder):
    period_args = ("--period", "2024-03-01..2024-03-10")
    run(
        "query",
        "day_coverage",
        "--data-dir",
        awkward_dir,
        *period_args,
        "--save",
        folder,
    )
    assert spark.read.parquet(folder).count() == 10


def test_daily_pipeline_from_warehouse_table_to_email(
    spark, run, awkward_dir, tmp_path, folder
):
    specs_path = tmp_path / "tables.json"
    watch_list_path = tmp_path / "watch_list.csv"
    specs_path.write_text(
        json.dumps([{"name": "orders", "date_column": "o_orderdate"}])
    )
    watch_list_path.write_text(
        "full_tbl_schema_name,data_non_exists_time\norders,* * * * 0,1\n"
    )
    period_args = ("--period", "2024-03-26", "--folder", folder)
    run_day_args = ("--run-day", "2024-03-26", "--folder", folder)
    run(
        "check-presence", "--data-dir", awkward_dir, "--specs", specs_path, *period_args
    )
    run("load-log", "--log", f"{folder}/check_log", "--parquet", *period_args)
    log_args = ("--log", f"{folder}/checks", "--log-by-day")
    run("check-stage", *log_args, "--watch-list", watch_list_path, *run_day_args)
    run(
        "mail-stage",
        "--sender",
        "a@example.com",
        "--recipient",
        "b@example.com",
        *run_day_args,
    )
    assert (
        spark.read.parquet(f"{folder}/html_outbox")
        .first()
        .html.endswith("<li>orders</li></ul>")
    )


def test_all_check_types_are_combined_into_one_email(spark, run, tmp_path, folder):
    for name, day in (("stale", 20), ("dirty", 24)):
        rows = [(date(2024, 3, day), None)]
        awkward.write_parquet(
            tmp_path / f"{name}.parquet", "day date, amount double", rows
        )
    specs_path = tmp_path / "tables.json"
    specs = [
        {"name": n, "date_column": "day", "required": ["*"]} for n in ("stale", "dirty")
    ]
    specs_path.write_text(json.dumps(specs))
    for check_type in ("presence", "content", "volume"):
        common_args = (
            "--data-dir",
            tmp_path,
            "--specs",
            specs_path,
            "--period",
            "2024-03-25",
        )
        run(f"check-{check_type}", *common_args, "--folder", folder)
    run(
        *(
            "html-alert",
            "--run-day",
            "2024-03-25",
            "--log",
            f"{folder}/check_log",
            "--parquet",
        ),
        *(
            "--folder",
            folder,
            "--sender",
            "a@example.com",
            "--recipient",
            "b@example.com",
        ),
    )
    (email,) = spark.read.parquet(f"{folder}/html_outbox").collect()
    no_data_section, error_data_section = email.html.split("ERROR_DATA")
    assert "<li>stale" in no_data_section and "<li>dirty" in error_data_section


def test_creates_one_notification_per_site(spark, run, files, tmp_path, folder):
    for site in ("north", "south east"):
        common_args = (
            "--run-day",
            "2024-03-25",
            "--log",
            files.log_path,
            "--multi-line",
        )
        run("check-stage", *common_args, "--folder", tmp_path / "sites" / site)
    run("live-notifications", "--documents", tmp_path / "sites", "--folder", folder)
    pending_df = spark.read.parquet(f"{folder}/pending_notifications").filter("due")
    assert_same_rows(pending_df.select("site"), [("north",), ("south east",)])


@pytest.mark.parametrize(
    ("day", "outcome"), [(24, "alert"), (26, "complete"), (27, "no_checks")]
)
def test_unresolved_alert_matches_for_raw_and_partitioned_logs(
    spark, run, tmp_path, day, outcome
):
    rows = [
        make_check("A", "NO_DATA", "2024-03-25 07:00:00"),
        make_check(None, "X", "2024-03-26 07:00:00"),
    ]
    inputs = write_csv_inputs(tmp_path / "in", rows, [("A", None)])
    period_args = ("--period", "2024-03-24..2024-03-27")
    run("load-log", "--log", inputs.log_path, *period_args, "--folder", tmp_path)
    log_sources = {
        "raw": [inputs.log_path],
        "stored": [tmp_path / "checks", "--log-by-day"],
    }
    for name, log_args in log_sources.items():
        run(
            *(
                "unresolved-alert",
                "--run-day",
                f"2024-03-{day}",
                "--folder",
                tmp_path / name,
            ),
            *("--log", *log_args, "--watch-list", inputs.watch_list_path),
            *("--sender", "a@example.com", "--recipient", "b@example.com"),
        )
    raw_alert, stored_alert = (
        spark.read.parquet(f"{tmp_path}/{n}/unresolved_outbox").first()
        for n in log_sources
    )
    assert raw_alert == stored_alert and stored_alert.outcome == outcome


def test_table_name_matching_no_checks_sentinel_is_not_special_cased(
    spark, run, tmp_path, folder
):
    name = "No data quality check records found"
    timestamp = "2024-03-25 07:00:00"
    inputs = write_csv_inputs(
        tmp_path,
        [
            make_check(name, "NO_DATA", timestamp),
            make_check("B", "ERROR_DATA", timestamp),
        ],
        [],
    )
    run(
        *(
            "html-alert",
            "--run-day",
            "2024-03-25",
            "--log",
            inputs.log_path,
            "--folder",
            folder,
        ),
        *("--sender", "a@example.com", "--recipient", "b@example.com"),
    )
    email = spark.read.parquet(f"{folder}/html_outbox").first()
    assert "Data Quality Alert" in email.subject and email.html.count("<li>") == 2
