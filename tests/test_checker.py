"""Tests for the checker jobs, which write the check log consumed by the alert jobs."""

from __future__ import annotations

from datetime import date

import pytest

from gapwatch.jobs import checker, daily, warehouse_alert
from gapwatch.jobs.inputs import AlertInputs
from gapwatch.operators.reconciliation import Link
from gapwatch.operators.warehouse_checks import TableSpec
from gapwatch.period import Period
from tests import awkward
from tests.builders import (
    ENVELOPE,
    list_data_files,
    find_rewritten_partitions,
    watch_list,
)
from tests.comparing import assert_same_rows

PAYMENTS = TableSpec(
    "payments", "paid_on", ["id"], ["amount"], {"negative": "amount >= 0"}
)
ROWS = [
    (1, date(2023, 12, 30), 5.0),
    (2, date(2024, 1, 1), -5.0),
    (3, date(2024, 1, 1), None),
    *[(4, date(2024, 1, 1), 1.0)] * 2,
    (5, date(2024, 1, 1), 1.0),
    (6, None, -1.0),
]


@pytest.fixture
def write_payments(tmp_path):
    def write(rows: list[tuple]) -> str:
        schema = "id bigint, paid_on date, amount double"
        awkward.write_parquet(tmp_path / "payments.parquet", schema, rows)
        return str(tmp_path)

    return write


def test_empty_day_is_logged_once_and_triggers_alert(spark, write_payments, folder):
    log = checker.outcome_log(spark, folder, checker.PRESENCE)
    for _ in range(2):
        checker.check_presence(spark, write_payments(ROWS), [PAYMENTS], folder)
    assert_same_rows(
        log.read().drop("check_day"),
        [
            ("payments", "HAS_DATA", "2023-12-31 06:00:00", "1 rows", None),
            ("payments", "NO_DATA", "2024-01-01 06:00:00", "0 rows", None),
            ("payments", "HAS_DATA", "2024-01-02 06:00:00", "5 rows", None),
        ],
    )
    inputs = AlertInputs(log.path, file_format="parquet")
    result = daily.run_check_stage(spark, date(2024, 1, 1), inputs, folder).first()
    assert result.no_data_tables == ["payments"]


def test_note_reports_row_count_per_violation(spark, write_payments, folder):
    outcomes_df = checker.check_content(spark, write_payments(ROWS), [PAYMENTS], folder)
    note = "missing amount: 1 rows; negative: 1 rows; repeated key: 2 rows"
    expected_dated = [("HAS_DATA", 0, "1 rows"), ("ERROR_DATA", 4, note)]
    expected_undated = [("ERROR_DATA", 1, "negative: 1 rows")]
    assert_same_rows(
        outcomes_df.select("status", "bad_rows", "note"),
        expected_dated + expected_undated,
    )
    undated_df = checker.undated_table(spark, folder).read()
    assert_same_rows(undated_df.select("status", "bad_rows", "note"), expected_undated)


def test_detects_duplicate_keys_across_days(spark, write_payments, folder):
    data_dir = write_payments([(1, date(2024, 1, 1), 1.0), (1, date(2024, 1, 5), 1.0)])
    period = Period.of_day(date(2024, 1, 6))
    outcomes_df = checker.check_content(spark, data_dir, [PAYMENTS], folder, period)
    assert_same_rows(outcomes_df.select("note"), [("repeated key: 1 rows",)])


def test_table_without_rules_or_key_passes_content_check(spark, write_payments, folder):
    specs = [TableSpec("payments", "paid_on")]
    outcomes_df = checker.check_content(spark, write_payments(ROWS), specs, folder)
    assert_same_rows(outcomes_df.select("status"), [("HAS_DATA",)] * 3)


def test_partial_load_triggers_volume_warning(spark, write_payments, folder):
    rows = [(n, date(2024, 1, day), 1.0) for day in range(1, 10) for n in range(10)]
    outcomes_df = checker.check_volume(
        spark, write_payments(rows[:-6]), [PAYMENTS], folder
    )
    warnings_df = outcomes_df.filter("status = 'WARNING'").select("data_day", "note")
    assert_same_rows(warnings_df, [(date(2024, 1, 9), "4 rows, usually 10")])


def test_daily_run_logs_no_data_for_stale_table(spark, write_payments, folder):
    for day in (date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 3)):
        checker.check_presence(
            spark, write_payments(ROWS), [PAYMENTS], folder, Period.of_day(day)
        )
    log_df = checker.outcome_log(spark, folder, checker.PRESENCE).read()
    expected = [("2024-01-02 06:00:00", "HAS_DATA"), ("2024-01-03 06:00:00", "NO_DATA")]
    assert_same_rows(log_df.select("check_date", "status"), expected)


@pytest.mark.parametrize(
    "job", [checker.check_presence, checker.check_content, checker.check_volume]
)
def test_period_run_matches_filtered_full_history(spark, write_payments, folder, job):
    days = [day for day in awkward.days("2024-01-01", 50) if day.day % 6]
    rows = [
        (day.toordinal() * 20 + n % 20, day, 1.0)
        for day in days
        for n in range(day.day)
    ]
    data_dir = write_payments(rows)
    period = Period(date(2024, 1, 31), date(2024, 2, 7))
    full_history = job(spark, data_dir, [PAYMENTS], folder).collect()
    expected = [row for row in full_history if row.check_day in period.days()]
    assert len({row.status for row in expected}) == 2
    assert_same_rows(job(spark, data_dir, [PAYMENTS], folder, period), expected)


def test_foreign_key_violations_count_as_bad_rows(
    spark, write_payments, tmp_path, folder
):
    refunds = [(payment_id, date(2024, 2, 1)) for payment_id in (4, 6, 7, 7, None)]
    awkward.write_parquet(
        tmp_path / "refunds.parquet", "payment bigint, day date", refunds
    )
    specs = [
        PAYMENTS,
        TableSpec("refunds", "day", references={"payment": "payments.id"}),
    ]
    period = Period.of_day(date(2024, 2, 2))
    outcomes_df = checker.check_content(
        spark, write_payments(ROWS), specs, folder, period
    )
    expected = [(5, 2, "payment not in payments: 2 rows")]
    refund_outcomes_df = outcomes_df.filter("tbl_name = 'refunds'")
    assert_same_rows(
        refund_outcomes_df.select("row_count", "bad_rows", "note"), expected
    )


def test_checks_500_tables_in_bounded_batches(spark, tmp_path, folder, monkeypatch):
    specs = [TableSpec(f"t{n}", "day") for n in range(500)]
    for spec in specs:
        awkward.write_parquet(
            tmp_path / f"{spec.name}.parquet", "day date", [(date(2024, 1, 1),)]
        )
    original_daily_presence = checker.warehouse_checks.daily_presence
    batch_sizes = []

    def record_batch_size(warehouse, period):
        batch_sizes.append(len(warehouse))
        return original_daily_presence(warehouse, period)

    monkeypatch.setattr(checker.warehouse_checks, "daily_presence", record_batch_size)
    checker.check_presence(spark, str(tmp_path), specs, folder)
    log_df = checker.outcome_log(spark, folder, checker.PRESENCE).read()
    assert_same_rows(log_df.select("tbl_name"), [(spec.name,) for spec in specs])
    assert max(batch_sizes) == checker.TABLES_PER_BATCH


def test_foreign_key_rerun_updates_results_and_preserves_other_checks(
    spark, write_payments, tmp_path, folder
):
    refunds = [
        (7, date(2024, 2, 1)),
        (7, date(2024, 2, 1)),
        (8, date(2024, 2, 2)),
        (9, None),
    ]
    awkward.write_parquet(
        tmp_path / "refunds.parquet", "payment bigint, day date", refunds
    )
    foreign_keys = [Link("refunds", "day", "payment", "payments", "id")]
    run_day = date(2024, 2, 2)
    checker.check_presence(spark, str(tmp_path), [TableSpec("refunds", "day")], folder)
    checker.check_links(spark, write_payments(ROWS), foreign_keys, folder)
    missing_keys = checker.missing_key_table(spark, folder)
    assert_same_rows(
        missing_keys.read().select("missing_key", "rows"),
        [("7", 2), ("8", 1), ("9", 1)],
    )

    repaired_dir = write_payments([(payment_id, None, 1.0) for payment_id in (7, 8)])
    checker.check_links(
        spark, repaired_dir, foreign_keys, folder, Period.of_day(run_day)
    )
    assert_same_rows(
        missing_keys.read().select("missing_key", "data_day"),
        [("8", run_day), ("9", None)],
    )
    notes = [("2 rows",), ("refunds.payment in payments.id: 0 of 2 rows unmatched",)]
    assert_same_rows(
        checker.read_log(spark, folder, Period.of_day(run_day)).select("note"), notes
    )


def test_single_day_rerun_overwrites_only_its_partitions(spark, write_payments, folder):
    def run_job(rows: list[tuple], period: Period | None = None) -> None:
        inputs = write_payments(rows), [PAYMENTS], watch_list(spark, ("payments", None))
        warehouse_alert.run_warehouse_alert(spark, *inputs, folder, ENVELOPE, period)

    run_job(ROWS)
    results = warehouse_alert.result_table(spark, folder)
    outbox = daily.html_outbox(spark, folder)
    assert_same_rows(
        results.read().select("status"), [("OK",), ("NO_DATA",), ("ERROR_DATA",)]
    )
    check_types = (checker.PRESENCE, checker.CONTENT)
    logs = [
        checker.outcome_log(spark, folder, check_type) for check_type in check_types
    ]
    files_before = {
        table.path: list_data_files(table.path) for table in (results, outbox, *logs)
    }

    run_job(ROWS[:1], Period.of_day(date(2024, 1, 2)))
    assert_same_rows(
        results.read().select("status"), [("OK",), ("NO_DATA",), ("NO_DATA",)]
    )
    assert outbox.read().filter("due AND html NOT LIKE '%ERROR_DATA%'").count() == 2
    assert all(
        find_rewritten_partitions(files, path) == ["2024-01-02"]
        for path, files in files_before.items()
    )
