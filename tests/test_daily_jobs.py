"""End-to-end tests for the daily jobs and backfills, from CSV input to results and outboxes."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from gapwatch.functions.csv_fields import Reading
from gapwatch.jobs import backfill, daily, ingest
from gapwatch.jobs.inputs import AlertInputs
from gapwatch.jobs.outputs import audit_table, result_table, text_outbox
from gapwatch.period import Period
from tests.awkward import WATCH_LIST_HEADER
from tests.builders import (
    ENVELOPE,
    WEEKENDS,
    make_check,
    write_csv_inputs,
    list_data_files,
    log,
    find_rewritten_partitions,
)
from tests.comparing import assert_same_rows

FRIDAY, SATURDAY, SUNDAY, MONDAY, TUESDAY = (
    date(2024, 3, day) for day in range(22, 27)
)
FIVE_DAYS = Period(FRIDAY, TUESDAY)

WATCH_LIST_ROWS = [("DWH.ORDERS", WEEKENDS), ("DWH.KHO_Đ", None), ("DWH.<R&D>", None)]
LOG_ROWS = [
    make_check("DWH.ORDERS", "HAS_DATA", f"{FRIDAY} 07:50:00"),
    make_check("NOT.LISTED", "NO_DATA", f"{SATURDAY} 07:50:00"),
    make_check("DWH.ORDERS", "NO_DATA", f"{SUNDAY} 07:50:00"),
    make_check("DWH.ORDERS", "NO_DATA", f"{MONDAY} 07:50:00"),
    make_check("DWH.KHO_Đ", "NO_DATA", f"{MONDAY} 07:51:00", "thiếu, 0 dòng"),
    make_check("DWH.<R&D>", "ERROR_DATA", f"{MONDAY} 07:52:00"),
    make_check("DWH.ORDERS", "NO_DATA", f"{TUESDAY} 07:50:00"),
]
ALL_CLEAR_ON_MONDAY = [
    row for row in LOG_ROWS if not row[2].startswith(str(MONDAY))
] + [make_check("DWH.ORDERS", "HAS_DATA", f"{MONDAY} 07:50:00")]


@pytest.fixture
def inputs(tmp_path) -> AlertInputs:
    return write_csv_inputs(tmp_path / "in", LOG_ROWS, WATCH_LIST_ROWS)


@pytest.fixture
def corrected(tmp_path) -> AlertInputs:
    return write_csv_inputs(
        tmp_path / "corrected", ALL_CLEAR_ON_MONDAY, WATCH_LIST_ROWS
    )


def read_stored_json(folder: str, day: date) -> str:
    (path,) = Path(folder, "results", f"check_day={day}").glob("*.json")
    return path.read_text(encoding="utf-8")


def test_text_alert_writes_email_and_audit_records(spark, inputs, folder):
    (email,) = daily.run_text_alert(spark, MONDAY, inputs, folder, ENVELOPE).collect()
    assert email.subject == "[DWH_ALERT][TH1] Data Quality Alert [2024-03-25]"
    assert email.body == (
        "TH1: Spark phát hiện vấn đề dữ liệu trong ngày 2024-03-25.\n\n"
        "Status = NO_DATA\nDanh sách bảng thiếu dữ liệu:\nDWH.KHO_Đ\n\n"
        "Status = ERROR_DATA\nDanh sách bảng có dữ liệu lỗi:\nDWH.<R&D>"
    )
    assert (email.sender, email.recipient) == (ENVELOPE.sender, ENVELOPE.recipient)
    assert email.charset == "utf-8"
    assert sorted(
        row.reason for row in audit_table(spark, folder).read().collect()
    ) == [
        "MATCH: DWH.ORDERS missing data for 2024-03-24 is allowed by schedule * * * * 0,1",
        "UNMATCH: DWH.<R&D> missing data for 2024-03-24 does not match ",
        "UNMATCH: DWH.KHO_Đ missing data for 2024-03-24 does not match ",
    ]


def test_text_alert_rerun_retracts_email_for_rerun_day_only(
    spark, inputs, corrected, folder
):
    for day in (MONDAY, TUESDAY):
        daily.run_text_alert(spark, day, inputs, folder, ENVELOPE)
    assert daily.run_text_alert(spark, MONDAY, corrected, folder, ENVELOPE).isEmpty()
    emails_df = text_outbox(spark, folder).read()
    audit_df = audit_table(spark, folder).read()
    assert_same_rows(emails_df.filter("due").select("check_day"), [(TUESDAY,)])
    assert_same_rows(audit_df.select("check_day"), [(TUESDAY,)])


def test_schema_alerts_are_chunked_and_retracted_on_rerun(
    spark, inputs, corrected, folder
):
    for day in (TUESDAY, MONDAY, MONDAY):
        emails_df = daily.run_schema_alerts(
            spark, day, inputs, folder, ENVELOPE, tables_per_mail=1
        )
    expected = [(name, 1, ENVELOPE.recipient) for name in ("DWH.<R&D>", "DWH.KHO_Đ")]
    assert_same_rows(emails_df.select("first_table", "tables", "recipient"), expected)
    assert daily.run_schema_alerts(spark, MONDAY, corrected, folder, ENVELOPE).isEmpty()
    assert_same_rows(
        daily.schema_outbox(spark, folder).read().select("check_day"), [(TUESDAY,)]
    )


@pytest.mark.parametrize("job", [daily.run_text_alert, daily.run_schema_alerts])
def test_no_checks_alert_can_be_suppressed_on_weekends(spark, inputs, folder, job):
    (email,) = job(spark, SATURDAY, inputs, folder, ENVELOPE).collect()
    assert (
        email.subject
        == "[DWH_ALERT][TH1] Chưa có dữ liệu kiểm tra table trong ngày 2024-03-23"
    )
    assert job(spark, SATURDAY, inputs, folder, ENVELOPE, True).isEmpty()


def test_missing_log_produces_ok_result_and_no_email(spark, inputs, folder):
    missing_log_inputs = replace(inputs, log_path=f"{folder}/absent.csv")
    assert daily.run_text_alert(
        spark, MONDAY, missing_log_inputs, folder, ENVELOPE
    ).isEmpty()
    daily.run_check_stage(spark, MONDAY, missing_log_inputs, folder)
    assert json.loads(read_stored_json(folder, MONDAY)) == {
        "status": "OK",
        "message": "No data file",
        "no_data_tables": [],
        "error_data_tables": [],
    }


def test_missing_watch_list_is_logged_and_all_tables_are_evaluated(
    spark, inputs, folder, caplog
):
    missing_list_inputs = replace(inputs, watch_list_path=f"{folder}/absent.csv")
    result = daily.run_check_stage(spark, SATURDAY, missing_list_inputs, folder).first()
    assert result.no_data_tables == ["NOT.LISTED"]
    assert "no watch list" in caplog.text


def test_result_is_unescaped_json_with_completion_timestamp(spark, inputs, folder):
    daily.run_check_stage(spark, MONDAY, inputs, folder)
    assert "DWH.KHO_Đ" in read_stored_json(folder, MONDAY)
    document = json.loads(read_stored_json(folder, MONDAY))
    assert (
        abs(datetime.fromisoformat(document.pop("timestamp")) - datetime.now()).days < 2
    )
    assert document == {
        "status": "ERROR_DATA",
        "message": "TH2: Spark phát hiện vấn đề dữ liệu trong ngày 2024-03-25",
        "no_data_tables": ["DWH.KHO_Đ"],
        "error_data_tables": ["DWH.<R&D>"],
    }


def test_unquoted_schedule_allows_missing_sunday_data_unless_truncated(
    spark, inputs, folder
):
    Path(inputs.watch_list_path).write_text(
        f"{WATCH_LIST_HEADER}\nDWH.ORDERS,* * * * 0,1"
    )
    assert daily.run_check_stage(spark, MONDAY, inputs, folder).first().status == "OK"
    truncated_inputs = replace(inputs, reading=Reading.CUT)
    assert (
        daily.run_check_stage(spark, MONDAY, truncated_inputs, folder).first().status
        == "NO_DATA"
    )


def test_daily_run_prunes_other_day_partitions(spark, inputs, folder):
    ingest.load_log(log(spark, *LOG_ROWS), folder)
    store_path = ingest.day_store(spark, folder).path
    for path in Path(store_path, f"check_day={TUESDAY}").glob("part-*"):
        path.write_text("made up: not Parquet")
    partitioned_inputs = replace(inputs, log_path=store_path, log_by_day=True)
    result = daily.run_check_stage(spark, MONDAY, partitioned_inputs, folder).first()
    assert (result.no_data_tables, result.error_data_tables) == (
        ["DWH.KHO_Đ"],
        ["DWH.<R&D>"],
    )


def test_mail_stage_requires_only_stored_result(spark, inputs, folder):
    with pytest.raises(FileNotFoundError):
        daily.run_mail_stage(spark, MONDAY, folder, ENVELOPE)
    daily.run_check_stage(spark, MONDAY, inputs, folder)
    Path(inputs.log_path).unlink()
    email = daily.run_html_alert(
        spark, MONDAY, inputs, folder, ENVELOPE, resume=True
    ).first()
    assert (email.route, email.due) == ("prepare_combined_email", True)
    assert email.html.endswith("<ul><li>DWH.<R&D></li></ul>")
    daily.run_mail_stage(spark, MONDAY, folder, ENVELOPE, escape=True)
    (email,) = daily.html_outbox(spark, folder).read().collect()
    assert email.html.endswith("<ul><li>DWH.&lt;R&amp;D&gt;</li></ul>")


def test_html_alert_routes(spark, inputs, folder):
    no_checks, allowed_gap = (
        daily.run_html_alert(spark, day, inputs, folder, ENVELOPE).first()
        for day in (SATURDAY, SUNDAY)
    )
    message = "chưa có dữ liệu kiểm tra table trong ngày 2024-03-23"
    assert no_checks.subject == f"[DWH_ALERT][TH2] {message.capitalize()}"
    assert no_checks.html == f"<h1>Spark phát hiện {message}</h1>"
    assert (allowed_gap.route, allowed_gap.due, allowed_gap.html) == (
        "finish_ok",
        False,
        None,
    )


def test_unresolved_alert_queues_email_unless_day_is_complete(
    spark, inputs, folder, tmp_path
):
    recovered = write_csv_inputs(tmp_path / "recovered", LOG_ROWS[:1], WATCH_LIST_ROWS)
    runs = [
        (FRIDAY, inputs),
        (FRIDAY, recovered),
        (MONDAY, inputs),
        (TUESDAY, recovered),
    ]
    for day, run_inputs in runs:
        daily.run_unresolved_alert(spark, day, run_inputs, folder, ENVELOPE)
    outbox_df = daily.unresolved_outbox(spark, folder).read()
    assert_same_rows(
        outbox_df.select("outcome", "due", "subject"),
        [
            ("complete", False, "Dữ liệu trong ngày đã đủ - 2024-03-22"),
            ("alert", True, "[DWH_ALERT] Thiếu dữ liệu trong ngày 2024-03-25"),
            ("no_checks", True, "Chưa có dữ liệu kiểm tra table trong ngày 2024-03-26"),
        ],
    )


def test_result_backfill_fills_missing_days_and_rebuilds_on_request(
    spark, inputs, corrected, folder
):
    path = result_table(spark, folder).path
    backfill.backfill_results(spark, Period(SATURDAY, SUNDAY), inputs, folder)
    files_before = list_data_files(path)
    results_df = backfill.backfill_results(
        spark, FIVE_DAYS, inputs, folder, days_per_step=2
    )
    assert find_rewritten_partitions(files_before, path) == [
        str(FRIDAY),
        str(MONDAY),
        str(TUESDAY),
    ]
    statuses = [row.status for row in results_df.orderBy("check_day").collect()]
    assert statuses == ["OK", "NO_DATA", "OK", "ERROR_DATA", "NO_DATA"]

    files_before = list_data_files(path)
    rebuilt_df = backfill.backfill_results(
        spark, Period.of_day(MONDAY), corrected, folder, True
    )
    assert (
        rebuilt_df.first().message,
        find_rewritten_partitions(files_before, path),
    ) == ("Data OK", [str(MONDAY)])


def test_outbox_backfill_leaves_no_duplicate_or_stale_emails(
    spark, inputs, corrected, folder
):
    backfill.backfill_outbox(spark, FIVE_DAYS, inputs, folder, ENVELOPE)
    outbox = text_outbox(spark, folder)
    files_before = list_data_files(outbox.path)
    backfill.backfill_outbox(
        spark, Period(SATURDAY, MONDAY), corrected, folder, ENVELOPE
    )
    assert_same_rows(
        outbox.read().filter("due").select("check_day"), [(SATURDAY,), (TUESDAY,)]
    )
    assert find_rewritten_partitions(files_before, outbox.path) == [
        str(SATURDAY),
        str(SUNDAY),
        str(MONDAY),
    ]


def test_audit_backfill_overwrites_covered_days(spark, inputs, corrected, folder):
    assert backfill.backfill_audit(spark, inputs, folder).count() == 5
    audit_df = backfill.backfill_audit(spark, corrected, folder)
    expected = [(SUNDAY, "MATCH"), (TUESDAY, "UNMATCH")]
    assert_same_rows(audit_df.select("check_day", "verdict"), expected)


def test_backfill_raises_on_missing_log(spark, inputs, folder):
    with pytest.raises(FileNotFoundError):
        backfill.backfill_results(
            spark, FIVE_DAYS, replace(inputs, log_path=folder), folder
        )
